"""Loading the project's Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TABLES = ("personas", "ledger", "model_requests", "model_responses", "statement_files", "statement_exports",
          "runs", "prices", "merchants", "payer_aliases", "income_keywords")


def spread(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """Round-robin a scan that yields fewer partitions than the cluster has
    task slots (a small file with one row group is read by one task, which
    then does all the per-row text work alone). Large inputs already split
    into many partitions are returned unchanged, so no shuffle is added."""
    want = min_partitions or df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(want) if df.rdd.getNumPartitions() < want else df


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``; filters and projections push into the scan."""
    return spread(spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet"))


class Tables:
    """Lazy accessor: ``Tables(spark, dir).ledger`` reads ledger.parquet."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark, self.data_dir = spark, data_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return load(self.spark, self.data_dir, name)
