"""Previous row in time order, per group, without one task per group.

A window partitioned by user puts a whole account in one task, and one account
can hold a large share of all rows. Here the window runs per (group, time
bucket); the last row of each earlier bucket comes from a small per-bucket
table whose window has at most one row per bucket of the group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BUCKET_SECONDS = 86_400


def with_previous(df: DataFrame, group_cols: list[str], ts_col: str, tie_col: str,
                  prev_name: str = "prev_ts", bucket_seconds: int = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """Add ``prev_name``: the timestamp of the previous row of the same group in
    (ts_col, tie_col) order, null for the first row. Rows need a non-null ts."""
    b = F.floor(F.unix_micros(ts_col) / F.lit(bucket_seconds * 1_000_000))
    x = df.withColumn("__b", b)
    w = Window.partitionBy(*group_cols, "__b").orderBy(ts_col, tie_col)
    x = x.withColumn("__p", F.lag(ts_col).over(w))
    last = x.groupBy(*group_cols, "__b").agg(F.max(F.struct(ts_col, tie_col)).alias("__m"))
    wb = Window.partitionBy(*group_cols).orderBy("__b")
    last = last.withColumn("__carry", F.lag(F.col("__m")[ts_col]).over(wb)).drop("__m")
    last = last.select(*[F.col(c).alias(f"__k_{c}") for c in group_cols], F.col("__b").alias("__kb"), "__carry")
    cond = [x[c].eqNullSafe(last[f"__k_{c}"]) for c in group_cols] + [x["__b"] == last["__kb"]]
    return (x.join(last, cond, "left")
            .withColumn(prev_name, F.coalesce(F.col("__p"), F.col("__carry")))
            .drop("__b", "__p", "__carry", "__kb", *[f"__k_{c}" for c in group_cols]))
