"""Statement CSV files: per-file parsing by each file's own header, bad-file
reports and label-free export.

Input is a DataFrame of (path, content) — either a table of stored files or a
folder read with
:func:`~ledgerloom.sources.named_files.read_named_files`. Parsing is pure column expressions,
so files are spread over tasks and no Python worker is involved.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.columns import with_evaluated
from ..operators.views import STATEMENT_COLUMNS
from .csv_text import named_fields, parse_csv_texts, record_map

REQUIRED = tuple(STATEMENT_COLUMNS)


def _csv_files(files: DataFrame) -> DataFrame:
    return files.filter(F.col("path").endswith(".csv"))


def parsed_files(files: DataFrame) -> DataFrame:
    """One row per '.csv' file: path, header, data records (raw fields)."""
    return parse_csv_texts(_csv_files(files))


def read_statement_files(files: DataFrame) -> DataFrame:
    """One row per data record of every readable '.csv' file: path, 1-based
    record_no and a header-name -> field-text map (empty fields null)."""
    p = parsed_files(files).filter(F.col("header").isNotNull())
    x = p.select("path", "header", F.posexplode("data").alias("i", "fields"))
    return x.select("path", (F.col("i") + 1).cast("long").alias("record_no"),
                    record_map(F.col("header"), F.col("fields")).alias("record"))


def unreadable_files(files: DataFrame) -> DataFrame:
    """'.csv' files with no non-blank record, with reason 'empty'."""
    return parsed_files(files).filter(F.col("header").isNull()).select("path", F.lit("empty").alias("reason"))


def statement_bad_files(files: DataFrame, required=REQUIRED) -> DataFrame:
    """Files the export skips: not_csv, empty, or missing_columns (listed in order)."""
    not_csv = files.filter(~F.col("path").endswith(".csv")).select(
        "path", F.lit("not_csv").alias("reason"), F.array().cast("array<string>").alias("missing"))
    p = parsed_files(files)
    req = F.array(*[F.lit(c) for c in required])
    missing = F.filter(req, lambda c: ~F.array_contains(F.col("header"), c))
    bad = p.select("path", F.when(F.col("header").isNull(), "empty")
                   .when(F.size(missing) > 0, "missing_columns").alias("reason"),
                   F.when(F.col("header").isNull(), F.array().cast("array<string>")).otherwise(missing).alias("missing"))
    return not_csv.unionByName(bad.filter(F.col("reason").isNotNull()))


def statement_records(files: DataFrame, required=REQUIRED) -> DataFrame:
    """Records of good files: path, record_no and the required fields as text."""
    p = parsed_files(files).filter(F.col("header").isNotNull())
    good = p.filter(F.forall(F.array(*[F.lit(c) for c in required]), lambda c: F.array_contains(F.col("header"), c)))
    x = good.select("path", "header", F.posexplode("data").alias("i", "fields"))
    x = with_evaluated(x, "r", named_fields(F.col("header"), F.col("fields"), list(required)))
    return x.select("path", (F.col("i") + 1).cast("long").alias("record_no"), "r.*")


def statement_user_totals(files: DataFrame) -> DataFrame:
    """Per user_id field text: files, records, credits, debits and unparseable amounts."""
    r = statement_records(files)
    amt = F.when(F.col("amount").rlike(r"^[+-]?(\d+(\.\d*)?|\.\d+)$"),
                 F.col("amount").try_cast("decimal(38,12)"))
    amt = F.when(F.abs(amt) < F.lit(10 ** 16), amt.cast("decimal(18,2)"))
    r = r.withColumn("a", amt)
    money = "decimal(18,2)"
    return r.groupBy("user_id").agg(
        F.count_distinct("path").alias("files"), F.count("*").alias("n_rows"),
        F.coalesce(F.sum(F.when(F.col("a") > 0, F.col("a"))), F.lit(0)).cast(money).alias("credits"),
        F.coalesce(F.sum(F.when(F.col("a") < 0, -F.col("a"))), F.lit(0)).cast(money).alias("debits"),
        F.count_if(F.col("a").isNull()).alias("bad_amounts"))
