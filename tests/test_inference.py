"""Model calls through a client factory, the answer cache and stored runs."""

import datetime as dt
import os

from pyspark import cloudpickle
from pyspark.sql import functions as F

import sys
from ledgerloom.plans import generation

cloudpickle.register_pickle_by_value(sys.modules[__name__])


class EchoClient:
    """Made-up client for the test: echoes a one-element array; 'fail' prompts always raise,
    'flaky' prompts raise on the first attempt only."""

    def __init__(self):
        self.seen = {}

    def complete(self, req):
        n = self.seen[req["request_id"]] = self.seen.get(req["request_id"], 0) + 1
        if "fail" in req["content"] or ("flaky" in req["content"] and n == 1):
            raise RuntimeError("no answer")
        return {"content": '[{"echo": "%s"}]' % req["content"], "prompt_tokens": 3, "completion_tokens": 4}


def _requests(spark, items, stage="transactions"):
    rows = [(rid, 1, stage, "m", content, "user_%05d" % i) for i, (rid, content) in enumerate(items)]
    df = spark.createDataFrame(rows, "request_id string, run_id long, stage string, model string, content string, user_id string")
    return df.select("request_id", "run_id", "stage", "model", "user_id",
                     F.array(F.struct(F.lit("user").alias("role"), F.col("content").alias("content"))).alias("messages"))


def test_restart_calls_only_pending_requests(spark, tmp_dir):
    store = os.path.join(tmp_dir, "store")
    run = _requests(spark, [("a", "p1"), ("b", "p1"), ("c", "fail")])
    generation.complete_and_store(spark, run, store, EchoClient, backoff_s=0)
    # With a lifetime of nothing, every stored answer has expired for other requests.
    again = generation.complete_and_store(spark, run, store, EchoClient, ttl_s=0, backoff_s=0).collect()
    assert {r["request_id"]: r["error"] is None for r in again} == {"a": True, "b": True, "c": False}
    assert [r["request_id"] for r in spark.read.parquet(store).collect()].count("c") == 2
    other = generation.complete_and_store(spark, _requests(spark, [("d", "p1")]), store, EchoClient, ttl_s=0, backoff_s=0)
    assert other.first()["created_at"] > max(r["created_at"] for r in again if r["error"] is None)
