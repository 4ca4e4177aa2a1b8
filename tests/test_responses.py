"""Answer parsing: fences, strict JSON, explode and conform."""

import datetime as dt
import json
import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

import reference as R
from compare import norm_value
from ledgerloom.operators import responses as P
from ledgerloom.plans import jobs

F3 = "```"

# Made-up answers covering the fence and JSON rules.
CASES = [
    ('[{"a":1}]', "ok", 1),
    (F3 + 'json\n[{"a":1}]\n' + F3, "ok", 1),
    (F3 + '\n[{"a":1}]\n' + F3, "ok", 1),
    (F3 + 'json\n[{"a":1}]', "ok", 1),
    ('[{"a":1}]`', "ok", 1),
    ("[]", "ok", 0),
    (F3 + 'JSON\n[{"a":1}]\n' + F3, "invalid_json", None),
    ('Here you go: [{"a":1}]', "invalid_json", None),
    ('[{"a":1}] Hope this helps', "invalid_json", None),
    ('[{"a":1},{"a"', "invalid_json", None),
    ('[{"a":1},]', "invalid_json", None),
    ("[{'a':1}]", "invalid_json", None),
    ("[NaN]", "invalid_json", None),
    (None, "invalid_json", None),
    ("", "invalid_json", None),
    ('{"a":1}', "not_array", None),
    ("null", "not_array", None),
    ("[1,2]", "not_objects", None),
    ('[{"a":1},null]', "not_objects", None),
    ('["{\\"a\\":1}"]', "not_objects", None),
]


def _responses(spark, contents, error=None):
    rows = [(f"r{i}", "k", c, error, dt.datetime(2025, 1, 1, 0, 0, i), 1, 1) for i, c in enumerate(contents)]
    return spark.createDataFrame(rows, "request_id string, cache_key string, content string, error string, "
                                       "created_at timestamp, prompt_tokens int, completion_tokens int")


def test_status_cases(spark):
    got = P.parse_responses(_responses(spark, [c for c, _, _ in CASES])).orderBy("created_at").collect()
    assert [(r["status"], r["n_elements"]) for r in got] == [(s, n) for _, s, n in CASES]


def test_call_error_wins(spark):
    got = P.parse_responses(_responses(spark, ['[{"a":1}]'], error="timeout")).first()
    assert got["status"] == "call_error" and got["n_elements"] is None


def test_fence_rule(spark):
    texts = ["  " + F3 + "json\n[1]\n" + F3 + "``  \n", "\n\t[2]", "x```", F3 + F3 + "json[3]" + F3, None]
    got = [r["body"] for r in P.strip_fences(_responses(spark, texts)).orderBy("created_at").collect()]
    assert got == [R.strip_fences(t) for t in texts] == ["[1]", "[2]", "x", "```json[3]", ""]


def test_record_values(spark):
    body = '[{"s":"x","i":38,"f":12.5,"b":true,"n":null,"o":{"k":[1,"é"]},"user_id":"u9"}]'
    req = spark.createDataFrame([("q", "transactions", "user_00001")], "request_id string, stage string, user_id string")
    row = P.explode_transactions(req, _responses(spark, [body]).withColumn("request_id", F.lit("q"))).first()
    rec = row["record"]
    assert row["user_id"] == "user_00001" and "user_id" not in rec
    assert rec["s"] == "x" and rec["i"] == "38" and float(rec["f"]) == 12.5 and rec["b"] == "true"
    assert rec["n"] is None and json.loads(rec["o"]) == {"k": [1, "é"]}


def test_persona_ids_and_surplus(spark):
    req = spark.createDataFrame([("q", "personas", 7, 3), ("w", "personas", 123455, 2)],
                                "request_id string, stage string, start long, n int")
    ans = _responses(spark, ['[{"a":1},{"a":2},{"a":3},{"a":4}]', '[{"a":1},{"a":2}]'])
    ans = ans.withColumn("request_id", F.when(F.col("request_id") == "r0", "q").otherwise("w"))
    got = sorted((r["request_id"], r["position"], r["user_id"]) for r in P.explode_personas(req, ans).collect())
    assert got == [("q", 0, "user_00007"), ("q", 1, "user_00008"), ("q", 2, "user_00009"),
                   ("w", 0, "user_123455"), ("w", 1, "user_123456")]


def test_latest_usable_answer_wins(spark):
    req = spark.createDataFrame([("q", "transactions", "u")], "request_id string, stage string, user_id string")
    rows = [("q", "k", '[{"amount":1}]', None, dt.datetime(2025, 1, 1), 1, 1),
            ("q", "k", '[{"amount":2}]', None, dt.datetime(2025, 1, 2), 1, 1),
            ("q", "k", '[{"amount":3}]', None, dt.datetime(2025, 1, 2), 1, 1),
            ("q", "k", '[{"amount":9}', None, dt.datetime(2025, 1, 3), 1, 1),
            ("q", "k", None, "boom", dt.datetime(2025, 1, 4), None, None)]
    ans = spark.createDataFrame(rows, _responses(spark, []).schema)
    got = P.explode_transactions(req, ans).collect()
    assert [r["record"]["amount"] for r in got] == ["3"]


def test_conform_transaction_values(spark):
    recs = [
        {"timestamp": "2025-03-01T10:00:00+01:00", "amount": "12.345", "is_income": "TRUE", "merchant": "M"},
        {"timestamp": "2025-03-01T10:00:00", "amount": "-0.005", "is_income": "false"},
        {"timestamp": "2025-02-30T10:00:00Z", "amount": "12,50", "is_income": "yes"},
        {"timestamp": "yesterday", "amount": "£40.00", "is_income": None},
        {"timestamp": "2025-03-01T10:00Z", "amount": "N/A"},
        {},
    ]
    df = spark.createDataFrame([("u", i, r) for i, r in enumerate(recs)], "user_id string, txn_seq long, record map<string,string>")
    got = {r["txn_seq"]: r for r in P.conform_transactions(df).collect()}
    assert got[0]["timestamp"] == dt.datetime(2025, 3, 1, 9, 0) and got[0]["had_zone"] is True
    assert str(got[0]["amount"]) == "12.35" and got[0]["is_income"] is True and got[0]["merchant_name"] == "M"
    assert got[1]["had_zone"] is False and str(got[1]["amount"]) == "-0.01" and got[1]["cast_errors"] == []
    assert got[2]["timestamp"] is None and got[2]["had_zone"] is None
    assert got[2]["cast_errors"] == ["timestamp", "amount", "is_income"]
    assert got[3]["cast_errors"] == ["timestamp", "amount"]
    assert got[4]["timestamp"] == dt.datetime(2025, 3, 1, 10, 0) and got[4]["cast_errors"] == ["amount"]
    assert got[5]["cast_errors"] == []


def test_conform_persona_variants(spark):
    rec = {"full_name": "A", "age": "38.0", "occupations": '["x","y"]', "persona_summary**": "S",
           "income_streams": json.dumps({"average_monthly_income_gbp": 3000.005, "monthly_income_variance_pct": 12.5,
                                         "monthly_income_std_dev_gbp": "375", "employers_last_6_months": ["E - Town"],
                                         "income_events_last_6_months": [{"date": "2025-01-05", "amount": 10,
                                                                          "type": "BACS", "source": "E"},
                                                                         {"date": "05/01/2025", "amount": 1,
                                                                          "type": "X", "source": "E"}]})}
    bad = {"full_name": "B", "age": "thirty", "occupations": "plumber", "income_streams": None}
    df = spark.createDataFrame([("u1", rec), ("u2", bad)], "user_id string, record map<string,string>")
    got = {r["user_id"]: r for r in P.conform_personas(df).collect()}
    a = got["u1"]
    assert a["age"] == 38 and a["occupations"] == ["x", "y"] and a["persona_summary"] == "S"
    s = a["income_streams"]
    assert str(s["average_monthly_income_in_gbp"]) == "3000.01" and s["monthly_income_variance_in_percent"] == 12.5
    assert str(s["monthly_income_standard_deviation_in_gbp"]) == "375.00"
    assert s["income_events_last_6_months"][0]["date"] == dt.date(2025, 1, 5)
    assert s["income_events_last_6_months"][1]["date"] is None
    b = got["u2"]
    assert b["age"] is None and b["occupations"] is None and b["income_streams"] is None


def _counter(rows):
    return Counter(tuple(norm_value(x) for x in r) for r in rows)


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01"])
def test_parse_matches_python_reference(spark, data_root, folder):
    d = os.path.join(data_root, folder)
    want = []
    for r in R.table(d, "model_responses"):
        st, v = R.parse_status(r["error"], r["content"])
        want.append((r["request_id"], r["created_at"], st, len(v) if st == "ok" else None))
    assert _counter(jobs.parse_responses(spark, d).collect()) == _counter(want)


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01"])
def test_batch_yield_matches_python_reference(spark, data_root, folder):
    d = os.path.join(data_root, folder)
    reqs, resps = R.table(d, "model_requests"), R.table(d, "model_responses")
    ch = R.chosen(reqs, resps, "personas")
    want = []
    for q in reqs:
        if q["stage"] == "personas":
            n_ok = len(ch[q["request_id"]][1]) if q["request_id"] in ch else 0
            want.append((q["request_id"], q["batch_no"], q["n"], n_ok, max(q["n"] - n_ok, 0), max(n_ok - q["n"], 0),
                         q["request_id"] not in ch))
    assert _counter(jobs.batch_yield(spark, d).collect()) == _counter(want)


def test_columns_come_in_first_seen_order(spark):
    rows = spark.createDataFrame([("b", 0, {"z": "1"}), ("a", 1, {"y": "1"}), ("a", 0, {"x": "1"})],
                                 "request_id string, position long, record map<string,string>")
    assert P.union_records(rows, order_by=("request_id", "position")).columns[2:] == ["x", "y", "z"]
