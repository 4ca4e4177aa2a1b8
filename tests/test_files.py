"""CSV sources and sinks: statement files, persona CSV, per-user transaction CSVs."""

import os
from decimal import Decimal

import pytest
from ledgerloom.sources import statements

HEAD = "timestamp,amount,transaction_type,currency,description_raw,user_id"


def _files(spark, items):
    return spark.createDataFrame(items, "path string, content string")


def test_statement_file_cases(spark):
    # made-up statement files covering header order, quoting, CRLF and bad files
    files = _files(spark, [
        ("a.csv", HEAD + ',mcc\n2025-01-01T00:00:00+00:00,1.00,CREDIT,GBP,"A, ""B""\nC £",u1,0411\n'),
        ("b.csv", "user_id,amount,currency,transaction_type,description_raw,timestamp\r\nu2,-2.00,GBP,DEBIT,X,t\r\n\r\n"),
        ("c.csv", "timestamp,amount,transaction_type,description_raw,user_id\nt,1,CREDIT,X,u3\n"),
        ("d.csv", "\n  \n"),
        ("e.csv", ""),
        ("f.csv", HEAD + "\n"),
        ("g.csv.bak", HEAD + "\nt,1,CREDIT,GBP,X,u4\n"),
        ("h.csv", HEAD + "\nt,,CREDIT,GBP,X\n")])
    recs = {(r["path"], r["record_no"]): r for r in statements.statement_records(files).collect()}
    assert set(recs) == {("a.csv", 1), ("b.csv", 1), ("h.csv", 1)}
    assert recs[("a.csv", 1)]["description_raw"] == 'A, "B"\nC £'
    assert recs[("b.csv", 1)]["user_id"] == "u2" and recs[("b.csv", 1)]["timestamp"] == "t"
    assert recs[("h.csv", 1)]["amount"] is None and recs[("h.csv", 1)]["user_id"] is None
    bad = {r["path"]: (r["reason"], r["missing"]) for r in statements.statement_bad_files(files).collect()}
    assert bad == {"c.csv": ("missing_columns", ["currency"]), "d.csv": ("empty", []), "e.csv": ("empty", []),
                   "g.csv.bak": ("not_csv", [])}
    maps = {(r["path"], r["record_no"]): r["record"] for r in statements.read_statement_files(files).collect()}
    assert maps[("a.csv", 1)]["mcc"] == "0411" and maps[("c.csv", 1)]["user_id"] == "u3"


def test_statement_user_totals(spark):
    files = _files(spark, [("a.csv", HEAD + "\nt,1.50,CREDIT,GBP,X,u1\nt,-0.50,DEBIT,GBP,Y,u1\nt,12;50,DEBIT,GBP,Z,u1\n"),
                           ("b.csv", HEAD + "\nt,2,CREDIT,GBP,X,u1\n")])
    r = statements.statement_user_totals(files).first()
    assert (r["files"], r["n_rows"], r["credits"], r["debits"], r["bad_amounts"]) == (2, 4, Decimal("3.50"),
                                                                                      Decimal("0.50"), 1)
