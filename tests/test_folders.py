"""Importing and exporting folders of CSV files, and checking exports against the ledger. All rows and files are made up."""

import csv
import datetime as dt
import io
import os
import statistics
from decimal import Decimal

import pytest
from ledgerloom.plans import jobs
from ledgerloom.plans.imports import import_transaction_files

HEAD = "timestamp,amount,transaction_type,currency,description_raw,user_id"
UTC = dt.timezone.utc


def table(spark, files):
    return spark.createDataFrame(list(files.items()), "path string, content string")


def test_import_reads_labels_and_reports_bad_files(spark, tmp_dir):
    files = {
        "d/u1.csv": "user_id,timestamp,amount,is_income,merchant,mcc,risk_flag\n"
                    "u1,2025-03-01T10:00:00+01:00,1.005,TRUE,Shop,0411,\n\n   \n"
                    'u1,2025-03-01 10:00,-2,False,"A, ""B""\nC",,gambling\n'
                    "u1,2025-03-01,12;50,maybe,,,\nu1,2025-02-30T10:00:00Z,.5\n",
        "d/u2.csv": "\r\n \r\nuser_id,merchant,merchant_name\r\nu2,x,y\r\n",
        "d/blank.csv": " \n\n", "d/none.csv": "", "d/head.csv": "user_id,amount\n", "d/other.csv": "id,amount\n1,2\n",
        "d/u3.csv.bak": "user_id\nu3\n"}
    out = import_transaction_files(spark, table(spark, files), f"{tmp_dir}/store")
    rows = {(r["path"], r["txn_seq"]): r for r in out["ledger"].collect()}
    assert set(rows) == {("d/u1.csv", k) for k in range(4)} | {("d/u2.csv", 0)}
    a, b, c, d = (rows["d/u1.csv", k] for k in range(4))
    assert (a["timestamp"], a["had_zone"], a["amount"], a["is_income"]) == (dt.datetime(2025, 3, 1, 9), True, Decimal("1.01"), True)
    assert (a["merchant_name"], a["mcc"], a["risk_flag"], a["cast_errors"]) == ("Shop", "0411", None, [])
    assert (b["timestamp"], b["had_zone"], b["merchant_name"]) == (dt.datetime(2025, 3, 1, 10), False, 'A, "B"\nC')
    assert c["cast_errors"] == ["timestamp", "amount", "is_income"] and c["had_zone"] is None
    assert d["cast_errors"] == ["timestamp", "amount"] and d["is_income"] is None
    assert rows["d/u2.csv", 0]["merchant_name"] == "y"
    log = {r["path"]: (r["n_rows"], r["reason"]) for r in out["files"].collect()}
    assert log == {"d/u1.csv": (4, None), "d/u2.csv": (1, None), "d/blank.csv": (0, "blank"), "d/none.csv": (0, "blank"),
                   "d/head.csv": (0, "no_records"), "d/other.csv": (0, "no_user_id")}


def test_import_loads_each_file_once_and_swaps_changed_ones(spark, tmp_dir):
    def amounts(files):
        out = import_transaction_files(spark, table(spark, files), f"{tmp_dir}/store")
        return sorted((r["path"], str(r["amount"])) for r in out["ledger"].collect())

    files = {"a.csv": "user_id,amount\nu,1\nu,2\n", "b.csv": "user_id,amount\nv,3\n"}
    first = amounts(files)
    assert first == amounts(files) == amounts({"b.csv": files["b.csv"]}) == [("a.csv", "1.00"), ("a.csv", "2.00"), ("b.csv", "3.00")]
    # Rows of an import that ended before its log was written are never read.
    spark.read.parquet(f"{tmp_dir}/store/rows").drop("load").write.parquet(f"{tmp_dir}/store/rows/load=99990101-lost")
    assert amounts(files) == first
    assert amounts({"a.csv": "user_id,amount\nu,9\n"}) == [("a.csv", "9.00"), ("b.csv", "3.00")]
    assert amounts({"a.csv": "user_id,amount\n"}) == [("b.csv", "3.00")]
    assert amounts(files) == first


def statement(rows):
    out = io.StringIO()
    csv.writer(out, lineterminator="\n").writerows([HEAD.split(","), *rows])
    return out.getvalue()


def test_income_is_read_off_statements(spark, data_root):
    rows = jobs.income_from_statements(spark, os.path.join(data_root, "sf0.01")).collect()
    errors = [abs(r["error"]) for r in rows if r["error"] is not None]
    assert len(errors) >= 100 and statistics.median(errors) <= 0.08
    assert all(r["estimated_income"] >= 0 for r in rows)
