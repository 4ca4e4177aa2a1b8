"""Choosing stages for several runs and topping up what they left undelivered, with a made-up model."""

import json
import re
import sys

import pytest
from pyspark import cloudpickle
from ledgerloom.plans.generation import complete_and_store, full_run

cloudpickle.register_pickle_by_value(sys.modules[__name__])  # tasks do not import this file


class Model:
    """Delivers what is asked for: personas by number, two transactions for a customer."""

    def complete(self, request):
        text = request["content"]
        number = re.search(r"exactly (\d+)", text)
        if number:
            made = [{"full_name": f"P{k} of {len(text)}", "age": 30} for k in range(int(number[1]))]
        else:
            made = [{"timestamp": "2025-01-02T10:00:00Z", "amount": k, "description_raw": "X"} for k in (1, 2)]
        return {"content": json.dumps(made)}


RUNS = "run_id long, stage string, model string, num_users int, batch_size int, months int"


REQUESTS = ("request_id string, run_id long, stage string, model string, user_id string, months int, batch_no long, start long, n int, "
            "messages array<struct<role:string,content:string>>")


class Refusing(Model):
    """Answers persona requests only."""

    def complete(self, request):
        if "exactly" not in request["content"]:
            raise RuntimeError("refused")
        return super().complete(request)


def test_a_full_run_covers_all_runs_and_reports_on_all(spark, tmp_dir):
    runs = spark.createDataFrame([(1, "all", "m", 3, 2, 6), (2, "all", "n", 2, 2, 1), (3, "personas", "m", 4, 2, 6)], RUNS)
    made = full_run(spark, runs, Model, f"{tmp_dir}/answered", backoff_s=0.0)
    users = {r[0] for r in made["personas"].select("user_id").collect()}
    assert len(users) == 5 and made["ledger"].count() == 2 * 5
    assert {r[0] for r in made["ledger"].select("user_id").collect()} == users
    sent = spark.read.parquet(f"{tmp_dir}/answered/transaction_requests").select("run_id", "model", "months", "messages").collect()
    assert {(r["run_id"], r["model"], r["months"]) for r in sent} == {(1, "m", 6), (2, "n", 1)}
    assert all("run_id" not in r["messages"][0]["content"] for r in sent)

    made = full_run(spark, runs, Refusing, f"{tmp_dir}/refused", backoff_s=0.0, retries=0)
    assert made["ledger"].count() == 0
    unanswered = spark.read.parquet(f"{tmp_dir}/refused/transaction_reports/unanswered")
    assert {r["run_id"] for r in unanswered.collect()} == {1, 2}
