"""Results do not depend on the session time zone: days, weeks, months and the
ledger period are all taken in UTC."""

import os
from collections import Counter

import pytest

from compare import norm_value
from ledgerloom.plans import jobs

NAMES = ["income_reconciliation", "volume_check", "monthly_cashflow", "same_day_duplicates", "income_cadence",
         "conform_transactions"]


@pytest.mark.parametrize("name", NAMES)
def test_same_in_any_session_zone(spark, data_root, name):
    d = os.path.join(data_root, "sf0.001")
    before = spark.conf.get("spark.sql.session.timeZone")
    out = {}
    try:
        for tz in ("UTC", "America/New_York", "Asia/Kolkata"):
            spark.conf.set("spark.sql.session.timeZone", tz)
            out[tz] = Counter(tuple(norm_value(x) for x in r) for r in getattr(jobs, name)(spark, d).collect())
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert out["UTC"] == out["America/New_York"] == out["Asia/Kolkata"]
