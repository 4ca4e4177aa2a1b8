"""Importing folders of transaction CSV files into a ledger table.

The store below one folder has two tables, both written once per import:
``rows`` and ``files``, the log of what each import loaded. A file counts as
loaded once its log entry is written, after its rows. Readers take each file's
rows from the load that its newest entry names, so a changed file replaces its own
rows only, and what a failed import left behind is never read.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators.responses import conform_transaction_record
from ..sources.csv_text import named_fields, parse_csv_texts

LABELLED = ["timestamp", "amount", "transaction_type", "currency", "description_raw", "description_cleaned",
            "merchant_name", "merchant", "mcc", "is_income", "risk_flag", "source_type"]
LOG_SCHEMA = "path string, content_sha256 string, n_rows long, reason string, load string"


def transaction_file_rows(files: DataFrame) -> DataFrame:
    """Typed ledger rows of CSV files (path, content), each read by its own header.

    txn_seq is the record's place in its file, from 0. Timestamps need a date and
    a time, amounts are plain decimal numbers; cast_errors names the fields whose
    text could not be read. Files that are blank or lack a user_id column give no rows.
    """
    parsed = parse_csv_texts(files).where(F.array_contains("header", "user_id"))
    records = parsed.select("path", "header", F.posexplode("data").alias("txn_seq", "fields")).select(
        "path", F.col("txn_seq").cast("long").alias("txn_seq"),
        named_fields(F.col("header"), F.col("fields"), ["user_id", *LABELLED]).alias("r"))
    r = F.col("r")
    timed = F.when(r["timestamp"].rlike(r"^\d{4}-\d{2}-\d{2}[T ]"), r["timestamp"])
    number = F.when(r["amount"].rlike(r"^[+-]?\d+(\.\d+)?\z"), r["amount"])
    return records.select("path", "txn_seq", r["user_id"].alias("user_id"), *conform_transaction_record(r, timed, number))


def _log(spark: SparkSession, store: str) -> DataFrame:
    """The newest log entry of each file."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{store}/files")
    if not path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(path):
        return spark.createDataFrame([], LOG_SCHEMA)
    newest = Window.partitionBy("path").orderBy(F.desc("load"))
    return (spark.read.schema(LOG_SCHEMA).parquet(f"{store}/files/*").withColumn("n", F.row_number().over(newest))
            .where("n = 1").drop("n"))


def import_transaction_files(spark: SparkSession, files: DataFrame, store: str) -> dict[str, DataFrame]:
    """Load the '.csv' files among ``files`` (path, content) that are new or changed into the ledger at ``store``.

    Returns the ledger and the log (path, content_sha256, n_rows, reason, load).
    reason says why a file gave no rows: blank, no_user_id or no_records. Files
    that are no longer among ``files`` keep their rows. Importing the same files
    again changes nothing.
    """
    found = files.where(F.col("path").endswith(".csv")).select(
        "path", "content", F.sha2(F.coalesce("content", F.lit("")), 256).alias("content_sha256"))
    new = found.join(_log(spark, store), ["path", "content_sha256"], "left_anti")
    load = f"{dt.datetime.now(dt.timezone.utc):%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}"
    rows = f"{store}/rows/load={load}"
    transaction_file_rows(new).write.parquet(rows)

    counts = spark.read.parquet(rows).groupBy("path").agg(F.count("*").alias("n_rows"))
    without = parse_csv_texts(new.join(counts, "path", "left_anti")).select(
        "path", F.when(F.col("header").isNull(), "blank").when(~F.array_contains("header", "user_id"), "no_user_id")
        .otherwise("no_records").alias("reason"))
    (new.select("path", "content_sha256").join(counts, "path", "left").join(without, "path", "left")
     .select("path", "content_sha256", F.coalesce("n_rows", F.lit(0)).alias("n_rows"), "reason", F.lit(load).alias("load"))
     .write.parquet(f"{store}/files/{load}"))
    log = _log(spark, store)
    ledger = spark.read.option("basePath", f"{store}/rows").parquet(f"{store}/rows")
    return {"ledger": ledger.join(log.select("path", "load"), ["path", "load"], "left_semi").drop("load"), "files": log}
