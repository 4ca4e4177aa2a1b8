"""Streaming ingest of model answers as they are stored."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..functions.text import strip_fences
from ..functions.values import to_money
from ..operators.responses import with_status
from .ledger_stream import run


def response_ingest_stream(stream: DataFrame, requests: DataFrame, sink: str, checkpoint: str) -> StreamingQuery:
    """Usable transaction answers to ledger rows, newest good answer per request winning.

    Each micro-batch keeps its best usable answer per request and writes that
    answer's head (request_id, created_at, content) and rows under
    ``sink/epoch=<id>``; :func:`response_ingest_result` keeps, per request, only
    the rows of the best head over all batches (an upsert by request).
    """
    reqs = requests.filter(F.col("stage") == "transactions").select("request_id", "user_id")

    def write(batch: DataFrame, epoch_id: int) -> None:
        ok = with_status(batch.join(reqs.select("request_id"), "request_id", "left_semi")).filter(F.col("status") == "ok")
        best = ok.groupBy("request_id").agg(F.max(F.struct("created_at", "content")).alias("m")).select(
            "request_id", F.col("m.created_at").alias("created_at"), F.col("m.content").alias("content"))
        best.write.mode("overwrite").parquet(f"{sink}/heads/epoch={epoch_id}")
        recs = best.join(reqs, "request_id").select(
            "request_id", "user_id", "created_at", F.sha2("content", 256).alias("answer"),
            F.posexplode(F.from_json(strip_fences("content"), "array<map<string,string>>")).alias("txn_seq", "r"))
        recs.select("request_id", "user_id", F.col("txn_seq").cast("long").alias("txn_seq"),
                    to_money(F.col("r")["amount"]).alias("amount"), F.col("r")["description_raw"].alias("description_raw"),
                    "created_at", "answer").write.mode("overwrite").parquet(f"{sink}/rows/epoch={epoch_id}")

    q = (stream.writeStream.outputMode("append").foreachBatch(write)
         .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    return run(q)


def response_ingest_result(spark: SparkSession, sink: str) -> DataFrame:
    heads = spark.read.parquet(f"{sink}/heads")
    win = heads.groupBy("request_id").agg(F.max(F.struct("created_at", "content")).alias("m")).select(
        "request_id", F.col("m.created_at").alias("w_at"), F.sha2(F.col("m.content"), 256).alias("w_answer"))
    rows = spark.read.parquet(f"{sink}/rows")
    j = rows.join(win, (rows["request_id"] == win["request_id"]) & (rows["created_at"] == win["w_at"]) &
                  (rows["answer"] == win["w_answer"]), "left_semi")
    return j.dropDuplicates(["request_id", "txn_seq"]).select("request_id", "user_id", "txn_seq", "amount",
                                                               "description_raw")
