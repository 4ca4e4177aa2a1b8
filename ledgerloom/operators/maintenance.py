"""Keyed table maintenance: ledger upsert, quarantine, persona merge."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .audits import transaction_rule_checks
from .ledger import KEY


def latest_per_key(rows: DataFrame, key: list[str] = KEY, order_col: str = "loaded_at") -> DataFrame:
    """One row per key: the one with the greatest ``order_col``.

    An aggregation (max of a struct led by the order column), so it is
    associative: merging loads in any order or grouping, or the same load
    twice, gives the same table.
    """
    rest = [c for c in rows.columns if c not in key]
    m = rows.groupBy(*key).agg(F.max(F.struct(order_col, *[c for c in rest if c != order_col])).alias("__m"))
    return m.select(*key, *[F.col(f"__m.{c}").alias(c) for c in rest])


def ledger_upsert(existing: DataFrame | None, incoming: DataFrame, key: list[str] = KEY,
                  order_col: str = "loaded_at") -> DataFrame:
    """Merge incoming ledger rows into an existing keyed ledger (latest load wins)."""
    rows = incoming if existing is None else existing.unionByName(incoming.select(*existing.columns))
    return latest_per_key(rows, key, order_col)


QUARANTINE_RULES = ("bad_type", "sign_mismatch", "bad_currency", "bad_timestamp", "bad_source_type", "bad_risk_flag")


def quarantine_reasons():
    checks = dict(transaction_rule_checks())
    pairs = [(name, checks[name]) for name in QUARANTINE_RULES] + [("null_amount", F.col("amount").isNull())]
    return F.array_sort(F.array_compact(F.array(*[F.when(c, F.lit(n)) for n, c in sorted(pairs)])))


def ledger_quarantine(ledger: DataFrame) -> DataFrame:
    """Distinct rows with the sorted list of broken rules and a quarantine flag."""
    x = ledger.dropDuplicates(KEY).withColumn("reasons", quarantine_reasons())
    return x.withColumn("quarantined", F.size("reasons") > 0)


def persona_merge(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Stored personas with every row of an incoming id replaced by that id's
    newest incoming row (``created_at`` of its answer; ties on position and
    request id). Other stored rows stay, repeats kept."""
    inc = incoming.groupBy("user_id").agg(F.max(F.struct("created_at", "request_id", "position", *[
        c for c in incoming.columns if c not in ("user_id", "created_at", "request_id", "position")])).alias("m"))
    inc = inc.select("user_id", "m.*").drop("created_at", "request_id", "position")
    keep = stored.join(inc.select("user_id"), "user_id", "left_anti")
    cols = [c for c in stored.columns]
    return (keep.select(*cols, F.lit(False).alias("from_ingest"))
            .unionByName(inc.select(*[F.col(c) if c in inc.columns else F.lit(None).alias(c) for c in cols],
                                    F.lit(True).alias("from_ingest")), allowMissingColumns=True))
