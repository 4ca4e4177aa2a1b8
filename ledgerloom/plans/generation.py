"""Generation runs: personas, then transactions, then label-free export.

Every model answer is written to a response store before it is parsed, so a
retried Spark stage or a second action never pays for a call twice, and a
restart only calls requests that still have no usable answer.
"""

from __future__ import annotations

import datetime as dt
from typing import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.sizing import broadcast_if_small
from ..operators import inference, requests as rq
from ..operators.responses import (chosen_responses, conform_personas, conform_transactions, explode_personas,
                                   explode_transactions, with_status)
from ..sources.csv_files import write_transactions_per_user
from .export import write_identity_table

PERSONA_COLUMNS = ["user_id", "full_name", "age", "gender", "location", "ethnicity", "occupations",
                   "persona_summary", "income_streams", "expense_behavior", "notable_events",
                   "income_estimation_challenges"]
REQUEST = ["request_id", "cache_key"]
RESPONSE_COLUMNS = ["request_id", "cache_key", "content", "error", "created_at", "prompt_tokens", "completion_tokens"]


def _messages(content):
    return F.array(F.struct(F.lit("user").alias("role"), content.alias("content")))


def persona_requests(runs: DataFrame) -> DataFrame:
    """Request rows for the persona stage of every plannable run."""
    p = rq.persona_prompts(runs)
    return p.select(F.sha2(F.concat_ws("|", F.lit("personas"), F.col("run_id").cast("string"),
                                       F.col("batch_no").cast("string")), 256).alias("request_id"),
                    "run_id", F.lit("personas").alias("stage"), "model", "batch_no", "start", "n",
                    F.col("n").alias("batch_size_asked"), _messages(F.col("content")).alias("messages"))


RUN_SETTINGS = ("run_id", "model", "months")


def transaction_requests(customers: DataFrame) -> DataFrame:
    """Request rows for the transaction stage, one per persona row; ``customers`` has the run_id, model and months of each."""
    p = rq.transaction_prompts(customers, F.col("months"), RUN_SETTINGS)
    return p.select(F.sha2(F.concat_ws("|", F.lit("transactions"), F.col("run_id").cast("string"), F.col("user_id"),
                                       F.col("content")), 256).alias("request_id"),
                    F.col("run_id").cast("long").alias("run_id"), F.lit("transactions").alias("stage"), "model", "user_id", "months",
                    _messages(F.col("content")).alias("messages")).dropDuplicates(["request_id"])


def complete_and_store(spark: SparkSession, reqs: DataFrame, store: str, client_factory: Callable[[], object],
                       ttl_s: int = 3600, **call_opts) -> DataFrame:
    """Answer requests through the response store.

    A request that the store has already answered keeps its answer, however old,
    so a restarted run calls only what is pending. Others are served from an
    answer with the same cache key of the last ``ttl_s`` seconds, and what is
    left is sent to the model once per distinct key. New answers are appended
    to the store before anything reads them. Which answer serves which request
    is kept beside it, in ``<store>_served``. Returns the store's answers for
    these requests, or this attempt's failures.
    """
    as_of = dt.datetime.now(dt.timezone.utc)
    keyed = rq.request_keys(reqs)
    wanted = keyed.select("request_id", "cache_key")
    links = f"{store}_served"
    existing = _read_store(spark, store)
    if existing is None:
        existing = spark.createDataFrame([], inference.RESPONSE_SCHEMA)
    pending = keyed.join(_answered(existing, _read_store(spark, links)), REQUEST, "left_anti")
    misses = inference.cache_misses(pending, existing, as_of, ttl_s)
    answers = inference.model_completion(misses, client_factory, **call_opts)
    answers.select(*RESPONSE_COLUMNS).write.mode("append").parquet(store)

    stored = spark.read.parquet(store)
    fresh = stored.filter(inference.usable_answer() & (F.col("created_at") >= F.lit(as_of - dt.timedelta(seconds=ttl_s))))
    (wanted.join(_answered(stored, _read_store(spark, links)), REQUEST, "left_anti")
     .join(fresh.groupBy("cache_key").agg(F.max("created_at").alias("created_at")), "cache_key")
     .select(*REQUEST, "created_at").write.mode("append").parquet(links))

    answered = _answered(stored, spark.read.parquet(links))
    contents = (stored.filter(inference.usable_answer()).groupBy("cache_key", "created_at")
                .agg(F.max(F.struct("content", "prompt_tokens", "completion_tokens")).alias("m")))
    ok = (wanted.join(answered, REQUEST).join(contents, ["cache_key", "created_at"])
          .select("request_id", "cache_key", "m.content", F.lit(None).cast("string").alias("error"), "created_at",
                  "m.prompt_tokens", "m.completion_tokens"))
    failed = (wanted.join(answered, REQUEST, "left_anti")
              .join(stored.filter(F.col("created_at") >= F.lit(as_of)).drop("request_id"), "cache_key"))
    return ok.unionByName(failed.select(*RESPONSE_COLUMNS))


def _answered(store: DataFrame, links: DataFrame | None) -> DataFrame:
    """Per request with a usable answer, its own or one that served it: request_id, cache_key and the newest created_at."""
    own = store.filter(inference.usable_answer()).select(*REQUEST, "created_at")
    return (own if links is None else own.unionByName(links)).groupBy(*REQUEST).agg(F.max("created_at").alias("created_at"))


def _read_store(spark: SparkSession, store: str) -> DataFrame | None:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(store)
    if not p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p):
        return None
    return spark.read.parquet(store)


def ingest_personas_frame(requests: DataFrame, responses: DataFrame) -> DataFrame:
    """Typed nested personas from persona-stage answers, with request_id,
    position and the chosen answer's created_at."""
    recs = explode_personas(requests, responses)
    typed = conform_personas(recs)
    return typed.join(recs.select("request_id", "position", "created_at"), ["request_id", "position"])


def ingest_persona_responses(spark: SparkSession, requests: DataFrame, responses: DataFrame, out_dir: str) -> dict:
    """Persona ingest: writes ``personas`` (nested, all fields), ``rejected``
    (answers with a non-ok status) and ``batches`` (asked, delivered,
    shortfall, surplus). Returns them read back."""
    personas = ingest_personas_frame(requests, responses)
    personas.write.mode("overwrite").parquet(f"{out_dir}/personas")
    reqs = requests.filter(F.col("stage") == "personas").select("request_id")
    st = with_status(responses.join(reqs, "request_id", "left_semi"))
    st.filter(F.col("status") != "ok").select("request_id", "created_at", "status", "content", "error") \
        .write.mode("overwrite").parquet(f"{out_dir}/rejected")
    inference.batch_yield(requests, responses).write.mode("overwrite").parquet(f"{out_dir}/batches")
    return {k: spark.read.parquet(f"{out_dir}/{k}") for k in ("personas", "rejected", "batches")}


def ingest_transaction_responses(spark: SparkSession, requests: DataFrame, responses: DataFrame,
                                 ledger_dir: str, out_dir: str) -> dict:
    """Transaction ingest: appends typed rows to the ledger table at
    ``ledger_dir`` and writes ``rejected`` answers and ``unanswered`` requests.

    Stored rows carry their request_id and answered_at. A request is appended
    again only with a newer answer, whose rows then stand for the older ones:
    the ledger returned has each request's newest rows (see
    :func:`current_ledger`). Returns it and both reports read back.
    """
    rows = conform_transactions(explode_transactions(requests, responses)).withColumn(
        "answered_at", F.coalesce("created_at", F.timestamp_seconds(F.lit(0)))).drop("created_at")
    existing = _read_store(spark, ledger_dir)
    if existing is not None:
        known = existing.groupBy("request_id").agg(F.max("answered_at").alias("__known"))
        rows = rows.join(known, "request_id", "left").filter(
            F.col("__known").isNull() | (F.col("answered_at") > F.col("__known"))).drop("__known")
    rows.write.mode("append").parquet(ledger_dir)
    reqs = requests.filter(F.col("stage") == "transactions")
    st = with_status(responses.join(reqs.select("request_id"), "request_id", "left_semi"))
    st.filter(F.col("status") != "ok").select("request_id", "created_at", "status", "content", "error") \
        .write.mode("overwrite").parquet(f"{out_dir}/rejected")
    chosen = chosen_responses(responses.join(reqs.select("request_id"), "request_id", "left_semi"))
    reqs.join(chosen.select("request_id"), "request_id", "left_anti").select("request_id", "run_id", "user_id") \
        .write.mode("overwrite").parquet(f"{out_dir}/unanswered")
    return {"ledger": current_ledger(spark.read.parquet(ledger_dir)), "rejected": spark.read.parquet(f"{out_dir}/rejected"),
            "unanswered": spark.read.parquet(f"{out_dir}/unanswered")}


def current_ledger(stored: DataFrame) -> DataFrame:
    """The rows of each request's newest answer in a table that :func:`ingest_transaction_responses` writes."""
    newest = stored.groupBy("request_id").agg(F.max("answered_at").alias("answered_at"))
    return stored.join(newest, ["request_id", "answered_at"], "left_semi").drop("answered_at")


def persona_stage(spark: SparkSession, runs: DataFrame, client_factory: Callable[[], object], work: str,
                  **call_opts) -> DataFrame:
    """Plan batches, render prompts, answer through the store, ingest, and
    write the persona table (one per run: ``personas/run_id=<id>``). User ids
    name their run (``user_<run>_00007``), so runs share no user or ledger key."""
    reqs = persona_requests(runs)
    reqs.write.mode("overwrite").parquet(f"{work}/persona_requests")
    reqs = spark.read.parquet(f"{work}/persona_requests")
    answers = complete_and_store(spark, reqs, f"{work}/responses", client_factory, **call_opts)
    personas = ingest_personas_frame(reqs, answers).join(reqs.select("request_id", "run_id"), "request_id")
    of_run = F.concat(F.lit("user_"), F.col("run_id").cast("string"), F.lit("_"), F.expr("substring(user_id, 6)"))
    personas = personas.withColumn("user_id", of_run).select(*PERSONA_COLUMNS, "run_id")
    personas.write.mode("overwrite").partitionBy("run_id").parquet(f"{work}/personas")
    # Runs without users write no file to take a schema from.
    return spark.read.schema(personas.schema).parquet(f"{work}/personas")


def transaction_stage(spark: SparkSession, personas: DataFrame, run_id: int, model: str,
                      client_factory: Callable[[], object], work: str, months: int = 6, **call_opts) -> DataFrame:
    """One request per persona, answered through the store, ingested into the
    ledger table at ``ledger/``."""
    customers = personas.select(*PERSONA_COLUMNS, F.lit(run_id).alias("run_id"), F.lit(model).alias("model"),
                                F.lit(months).alias("months"))
    return histories_of(spark, customers, client_factory, work, **call_opts)


def histories_of(spark: SparkSession, customers: DataFrame, client_factory: Callable[[], object], work: str,
                 **call_opts) -> DataFrame:
    """The transaction stage for the customers of any number of runs at once (see :func:`transaction_requests`)."""
    reqs = transaction_requests(customers)
    # A folder per run; those written before stay, as a later call may add runs.
    (reqs.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("run_id")
     .parquet(f"{work}/transaction_requests"))
    stored = spark.read.schema(reqs.schema).parquet(f"{work}/transaction_requests")
    reqs = stored.join(broadcast_if_small(customers.select("run_id").distinct()), "run_id", "left_semi")
    answers = complete_and_store(spark, reqs, f"{work}/responses", client_factory, **call_opts)
    out = ingest_transaction_responses(spark, reqs, answers, f"{work}/ledger", f"{work}/transaction_reports")
    return out["ledger"]


def full_run(spark: SparkSession, runs: DataFrame, client_factory: Callable[[], object], work: str,
             **call_opts) -> dict:
    """Persona stage, then the transaction stage reading the stored persona
    table, then label-free statements and identities. Each stage is one job for all runs."""
    from ..operators.views import statement_view
    persona_runs = runs.filter(F.col("stage") == "all")
    personas = persona_stage(spark, persona_runs, client_factory, work, **call_opts)
    ledger = None
    if not persona_runs.isEmpty():
        customers = personas.join(broadcast_if_small(persona_runs.select(*RUN_SETTINGS)), "run_id")
        ledger = histories_of(spark, customers, client_factory, work, **call_opts)
        write_transactions_per_user(statement_view(ledger), f"{work}/statements")
    ident = write_identity_table(spark, personas, f"{work}/identities")
    return {"personas": personas, "ledger": ledger, "identities": ident}


__all__ = ["persona_requests", "transaction_requests", "complete_and_store", "ingest_personas_frame",
           "ingest_persona_responses", "ingest_transaction_responses", "persona_stage", "transaction_stage",
           "histories_of", "full_run"]
