"""Streaming jobs over ledger rows arriving in load order.

None of these jobs drops a late row: repeats are removed with keyed state
that is kept for the life of the stream (RocksDB state store), and results
are maintained in tables that each micro-batch rewrites idempotently under
its own epoch folder, so a restart from the checkpoint never double counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..operators.audits import followup_counts, onward_debits, suspicious_inflows, within
from ..operators.ledger import KEY, MONEY, period_income, stated

ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def use_rocksdb_state(spark: SparkSession) -> None:
    """Keyed state for all-time dedup grows with the data; keep it off-heap."""
    spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB)


def read_arriving(spark: SparkSession, folder: str, schema, files_per_batch: int = 1) -> DataFrame:
    """A folder of Parquet files read as a stream, oldest file first."""
    return (spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch)
            .parquet(folder))


def run(query: StreamingQuery) -> StreamingQuery:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return query


def ledger_dedup(stream: DataFrame, sink: str, checkpoint: str) -> StreamingQuery:
    """Each (user_id, txn_seq) delivered exactly once to an append-only Parquet
    sink, however late a repeat arrives. Runs until the available input is done."""
    q = (stream.dropDuplicates(KEY).writeStream.format("parquet").option("path", sink)
         .option("checkpointLocation", checkpoint).outputMode("append").trigger(availableNow=True).start())
    return run(q)


def _epoch_writer(sink: str, build):
    def write(batch: DataFrame, epoch_id: int) -> None:
        build(batch, epoch_id).write.mode("overwrite").parquet(f"{sink}/epoch={epoch_id}")
    return write


def latest_by_epoch(spark: SparkSession, sink: str, key: list[str]) -> DataFrame:
    """Per key, the row written by the latest micro-batch."""
    t = spark.read.parquet(sink)
    rest = [c for c in t.columns if c not in key and c != "epoch"]
    m = t.groupBy(*key).agg(F.max_by(F.struct(*rest), "epoch").alias("__r"))
    return m.select(*key, "__r.*")


def income_reconciliation_stream(stream: DataFrame, personas: DataFrame, sink: str, checkpoint: str,
                                 tol: float = 0.15, months: int = 6) -> StreamingQuery:
    """Running in-period GBP income per user and its ±15% verdict against the
    stated income, updated as rows arrive. Each micro-batch writes the users it
    changed to ``sink/epoch=<id>``; :func:`latest_by_epoch` gives the table."""
    st = stated(personas)
    totals = (stream.dropDuplicates(KEY).groupBy("user_id")
              .agg(F.sum(F.when(period_income(), F.col("amount"))).alias("income_total")))

    def build(batch: DataFrame, _epoch: int) -> DataFrame:
        b = batch.join(st, "user_id")
        total = F.coalesce(F.col("income_total"), F.lit(0)).cast(MONEY)
        expected = (F.col("stated") * months).cast(MONEY)
        return b.select("user_id", "stated", total.alias("income_total"),
                        F.when(F.col("stated").isNotNull(), within(total, expected, tol)).alias("within"))

    q = (totals.writeStream.outputMode("update").foreachBatch(_epoch_writer(sink, build))
         .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    return run(q)


def risk_followups_stream(stream: DataFrame, store: str, sink: str, checkpoint: str,
                          min_hours: int = 24, max_hours: int = 120) -> StreamingQuery:
    """Per suspicious inflow, the onward debits 1-5 days later, kept current as
    rows arrive out of order.

    New rows (repeats removed by keyed state) are stored per epoch. Each batch
    writes count increments: full counts for its new inflows against every
    stored debit, and the new debits' contribution to earlier inflows.
    :func:`risk_followups_result` sums the increments.
    """
    spark = stream.sparkSession
    cols = [*KEY, "timestamp", "amount", "risk_flag", "source_type"]

    def write(batch: DataFrame, epoch_id: int) -> None:
        new = batch.select(*cols).filter(F.col("timestamp").isNotNull())
        new.write.mode("overwrite").parquet(f"{store}/epoch={epoch_id}")
        stored = spark.read.parquet(store).filter(F.col("epoch") <= epoch_id)
        older = stored.filter(F.col("epoch") < epoch_id)
        fresh = stored.filter(F.col("epoch") == epoch_id)
        a = followup_counts(suspicious_inflows(fresh), onward_debits(stored), min_hours, max_hours, keep=())
        b = followup_counts(suspicious_inflows(older), onward_debits(fresh), min_hours, max_hours, keep=())
        a.unionByName(b.filter(F.col("n_followups") > 0)).write.mode("overwrite").parquet(f"{sink}/epoch={epoch_id}")

    q = (stream.dropDuplicates(KEY).writeStream.outputMode("append").foreachBatch(write)
         .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    return run(q)


def risk_followups_result(spark: SparkSession, sink: str) -> DataFrame:
    r = spark.read.parquet(sink).groupBy(*KEY).agg(F.sum("n_followups").cast("long").alias("n_followups"))
    return r.withColumn("two_to_three", (F.col("n_followups") >= 2) & (F.col("n_followups") <= 3))
