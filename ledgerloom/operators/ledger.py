"""Shared ledger and persona building blocks."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.period import PERIOD_MONTHS, PERIOD_START, in_period
from ..functions.text import ptrim

KEY = ["user_id", "txn_seq"]
MONEY = "decimal(18,2)"

SOURCE_TYPES = ("platform", "agency", "tuition", "govt", "refund", "dd", "pos", "atm",
                "cash_deposit", "cheque", "p2p", "fraud_like")
RISK_FLAGS = ("gambling", "unexplained inflow", "synthetic_loop", "fraud_like", "overdraft_fee", "bounced_dd")
CURRENCIES = ("GBP", "USD", "EUR")
EVENT_TYPES = ("BACS", "FPS", "CHQ", "CASH")
SUSPICIOUS = ("unexplained inflow", "fraud_like")
INCOME_SOURCES = ("platform", "agency", "tuition", "govt", "cheque", "cash_deposit")


def once(ledger: DataFrame, *cols: str) -> DataFrame:
    """Ledger rows once per (user_id, txn_seq); rows equal in the key are copies.

    With ``cols``, only the key and those columns are kept and copies are
    removed by a hash aggregation on them, which is cheaper than keeping one
    row per key; without, every column is kept.
    """
    if not cols:
        return ledger.dropDuplicates(KEY)
    return ledger.select(*dict.fromkeys([*KEY, *cols])).distinct()


def is_gbp(c="currency") -> Column:
    return F.upper(ptrim(c)) == "GBP"


def period_income(start: dt.date = PERIOD_START, months: int = PERIOD_MONTHS) -> Column:
    """In-period GBP income row: is_income true, GBP after trim/upper, timestamp in period."""
    return F.coalesce(F.col("is_income") & is_gbp() & in_period("timestamp", start, months),
                      F.lit(False))


def zsum(cond: Column, value: Column | None = None) -> Column:
    """Sum of value (default amount) where cond holds, 0 (not null) when none."""
    v = F.col("amount") if value is None else value
    return F.coalesce(F.sum(F.when(cond, v)), F.lit(0)).cast(MONEY)


def stated(personas: DataFrame, canonical: str = "average_monthly_income_in_gbp",
           variant: str = "average_monthly_income_gbp", name: str = "stated") -> DataFrame:
    """Per distinct user_id, a stated income_streams value (canonical field else
    variant); null when the id's rows disagree or none has one."""
    v = F.coalesce(F.col(f"income_streams.{canonical}"), F.col(f"income_streams.{variant}"))
    return (personas.select("user_id", v.alias("v")).groupBy("user_id")
            .agg(F.when(F.count_distinct("v") == 1, F.min("v")).alias(name)))


def stated_values(personas: DataFrame, fields: list[tuple[str, str, str]]) -> DataFrame:
    """Several stated income_streams values per user in one aggregation:
    fields are (canonical, variant, output name)."""
    vals = [F.coalesce(F.col(f"income_streams.{c}"), F.col(f"income_streams.{v}")).alias(n) for c, v, n in fields]
    x = personas.select("user_id", *vals)
    return x.groupBy("user_id").agg(*[F.when(F.count_distinct(n) == 1, F.min(n)).alias(n) for _, _, n in fields])


def persona_ids(personas: DataFrame) -> DataFrame:
    return personas.select("user_id").distinct()
