"""Jobs over a folder of the project's Parquet tables.

Each job takes ``(spark, data_dir)``, reads the tables it needs from
``data_dir`` and returns a DataFrame. Jobs that also write tables put them in
a fresh folder below the session's shared folder (``spark.checkpoint.dir``)
and return what they wrote, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import (audits, inference, labels, maintenance, reports, requests, responses, statement_audits,
                         views)
from ..operators.ledger import KEY
from ..session import new_work_dir
from ..sources import csv_files, statements
from ..sources.tables import Tables


# --- personas ------------------------------------------------------------

def check_personas(spark: SparkSession, data_dir: str) -> DataFrame:
    return audits.check_personas(Tables(spark, data_dir).personas)


def duplicate_personas(spark: SparkSession, data_dir: str) -> DataFrame:
    return audits.duplicate_personas(Tables(spark, data_dir).personas)


def persona_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return audits.persona_mix(t.personas, t.income_keywords)


def approx_persona_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return audits.approx_persona_mix(t.personas, t.income_keywords)


def persona_id_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    return audits.persona_id_conflicts(Tables(spark, data_dir).personas)


def persona_income_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return audits.persona_income_events(Tables(spark, data_dir).personas)


def identity_view(spark: SparkSession, data_dir: str) -> DataFrame:
    return views.identity_view(Tables(spark, data_dir).personas)


# --- ledger audits -------------------------------------------------------

def check_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    return audits.check_transactions(Tables(spark, data_dir).ledger)


def volume_check(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return audits.volume_check(t.personas, t.ledger)


def same_day_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    return audits.same_day_duplicates(Tables(spark, data_dir).ledger)


def income_cadence(spark: SparkSession, data_dir: str) -> DataFrame:
    return audits.income_cadence(Tables(spark, data_dir).ledger)


def approx_income_cadence(spark: SparkSession, data_dir: str) -> DataFrame:
    return audits.approx_income_cadence(Tables(spark, data_dir).ledger)


def income_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return audits.income_stats(t.personas, t.ledger)


def income_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return audits.income_reconciliation(t.personas, t.ledger)


def spend_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    return audits.spend_ratio(Tables(spark, data_dir).ledger)


def scenario_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    return audits.scenario_coverage(Tables(spark, data_dir).ledger)


def inflow_followups(spark: SparkSession, data_dir: str) -> DataFrame:
    return audits.inflow_followups(Tables(spark, data_dir).ledger)


def income_source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    return audits.income_source_mix(Tables(spark, data_dir).ledger)


def employer_income_check(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return audits.employer_income_check(t.personas, t.ledger)


def currency_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    return audits.currency_mix(Tables(spark, data_dir).ledger)


def hot_account_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return audits.hot_account_profile(Tables(spark, data_dir).ledger)


def late_rows_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return audits.late_rows_report(Tables(spark, data_dir).ledger)


def monthly_cashflow(spark: SparkSession, data_dir: str) -> DataFrame:
    return audits.monthly_cashflow(Tables(spark, data_dir).ledger)


def statement_view(spark: SparkSession, data_dir: str) -> DataFrame:
    return views.statement_view(Tables(spark, data_dir).ledger)


def user_audit_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scorecard per persona, written as a table and returned read back."""
    t = Tables(spark, data_dir)
    out = new_work_dir(spark, "user_audit_scorecard")
    audits.user_audit_scorecard(t.personas, t.ledger).write.mode("errorifexists").parquet(out)
    return spark.read.parquet(out)


def payer_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return reports.payer_concentration(t.ledger, t.payer_aliases)


def persona_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.persona_consistency(Tables(spark, data_dir).personas)


def affordability_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.affordability_report(Tables(spark, data_dir).ledger)


# --- labels --------------------------------------------------------------

def clean_descriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return labels.clean_descriptions(t.ledger, t.payer_aliases)


def resolve_payer_aliases(spark: SparkSession, data_dir: str) -> DataFrame:
    return labels.resolve_payer_aliases(Tables(spark, data_dir).payer_aliases)


def tag_merchants(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return labels.tag_merchants(t.ledger, t.merchants)


def classify_source(spark: SparkSession, data_dir: str) -> DataFrame:
    return labels.classify_source(Tables(spark, data_dir).ledger)


def round_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return labels.round_trips(Tables(spark, data_dir).ledger)


def flag_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return labels.flag_risk(t.ledger, t.personas, t.merchants)


def label_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return labels.label_agreement(t.ledger, t.personas, t.merchants)


# --- requests, responses, usage -------------------------------------------

def batch_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """The batches of all persona runs; runs with unusable settings are written as a report beside them."""
    runs = Tables(spark, data_dir).runs
    out = new_work_dir(spark, "batch_plan")
    requests.rejected_runs(runs).write.parquet(f"{out}/rejected_runs")
    requests.batch_plan(runs).write.parquet(f"{out}/batches")
    return spark.read.parquet(f"{out}/batches")


def top_up_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests for what the stored answers left undelivered, written before any of them is sent."""
    t = Tables(spark, data_dir)
    out = new_work_dir(spark, "top_up_requests")
    requests.top_up_requests(t.model_requests, t.model_responses).write.parquet(out)
    return spark.read.parquet(out).drop("model", "batch_no", "n", "months")


def persona_prompts(spark: SparkSession, data_dir: str) -> DataFrame:
    return requests.persona_prompts(Tables(spark, data_dir).runs)


def transaction_prompts(spark: SparkSession, data_dir: str) -> DataFrame:
    return requests.transaction_prompts(Tables(spark, data_dir).personas)


def cache_key_reuse(spark: SparkSession, data_dir: str) -> DataFrame:
    return requests.cache_key_reuse(Tables(spark, data_dir).model_requests)


def cached_completion(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return inference.cached_completion(t.model_requests, t.model_responses)


def resume_stopped_run(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return inference.pending_requests(t.model_requests, t.model_responses)


def run_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return inference.run_progress(t.runs, t.model_requests, t.model_responses)


def response_status_report(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return inference.response_status_report(t.model_requests, t.model_responses)


def batch_yield(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return inference.batch_yield(t.model_requests, t.model_responses)


def usage_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return inference.usage_estimate(t.runs, t.prices)


def actual_usage_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return inference.actual_usage_cost(t.model_requests, t.model_responses, t.prices)


def model_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return reports.model_scorecard(t.model_requests, t.model_responses, t.personas, t.prices)


def strip_fences(spark: SparkSession, data_dir: str) -> DataFrame:
    return responses.strip_fences(Tables(spark, data_dir).model_responses)


def parse_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    return responses.parse_responses(Tables(spark, data_dir).model_responses)


def explode_personas(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return responses.explode_personas(t.model_requests, t.model_responses).drop("created_at")


def explode_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return responses.explode_transactions(t.model_requests, t.model_responses).drop("created_at")


def union_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Persona and transaction raw records appended into one wide table."""
    t = Tables(spark, data_dir)
    p = responses.explode_personas(t.model_requests, t.model_responses).select(
        "request_id", F.col("position").cast("long").alias("position"), "user_id", "record")
    x = responses.explode_transactions(t.model_requests, t.model_responses).select(
        "request_id", F.col("txn_seq").alias("position"), "user_id", "record")
    return responses.union_records(p, x, order_by=("request_id", "position"))


def conform_personas(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    p = responses.conform_personas(responses.explode_personas(t.model_requests, t.model_responses))
    return p.select("user_id", "full_name", "age", "occupations", "persona_summary",
                    F.col("income_streams.average_monthly_income_in_gbp").alias("average_monthly_income_in_gbp"),
                    F.col("income_streams.monthly_income_variance_in_percent").alias("monthly_income_variance_in_percent"),
                    F.col("income_streams.monthly_income_standard_deviation_in_gbp")
                    .alias("monthly_income_standard_deviation_in_gbp"),
                    F.col("income_streams.employers_last_6_months").alias("employers_last_6_months"))


def conform_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    x = responses.conform_transactions(responses.explode_transactions(t.model_requests, t.model_responses))
    return x.select("user_id", "txn_seq", "timestamp", "had_zone", "amount", "merchant_name", "is_income",
                    "currency", "cast_errors")


# --- maintenance -----------------------------------------------------------

def ledger_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the ledger into a keyed table below the shared folder, then merge
    the same rows into it again (a rerun, which must change nothing); returns
    the table after the rerun."""
    t = Tables(spark, data_dir)
    cols = ["user_id", "txn_seq", "timestamp", "amount", "transaction_type", "currency", "description_raw",
            "risk_flag", "source_type", "is_income", "loaded_at"]
    out = new_work_dir(spark, "ledger_upsert")
    merged = maintenance.ledger_upsert(None, t.ledger.select(*cols))
    merged.write.mode("errorifexists").parquet(f"{out}/v1")
    again = maintenance.ledger_upsert(spark.read.parquet(f"{out}/v1"), t.ledger.select(*cols))
    again.write.mode("errorifexists").parquet(f"{out}/v2")
    return spark.read.parquet(f"{out}/v2")


def ledger_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the ledger into accepted and quarantined tables (each key once)
    and return the per-key verdicts."""
    t = Tables(spark, data_dir)
    out = new_work_dir(spark, "ledger_quarantine")
    q = maintenance.ledger_quarantine(t.ledger)
    q.write.mode("errorifexists").partitionBy("quarantined").parquet(out)
    back = spark.read.parquet(out)
    return back.select(*KEY, F.col("quarantined").cast("boolean").alias("quarantined"), "reasons")


def persona_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge freshly ingested personas into the stored persona table."""
    from .generation import ingest_personas_frame
    t = Tables(spark, data_dir)
    incoming = ingest_personas_frame(t.model_requests, t.model_responses)
    out = new_work_dir(spark, "persona_merge")
    merged = maintenance.persona_merge(t.personas, incoming)
    merged.write.mode("errorifexists").parquet(out)
    return spark.read.parquet(out).select("user_id", "full_name", "age", "location", "from_ingest")


# --- files -----------------------------------------------------------------

def read_statement_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """The records of all readable statement files; unreadable ones are written as a report."""
    files = Tables(spark, data_dir).statement_files
    statements.unreadable_files(files).write.parquet(f"{new_work_dir(spark, 'statement_files')}/unreadable")
    return statements.read_statement_files(files)


def import_transaction_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all transaction CSV files, labels included, into a new ledger; returns its rows."""
    from .imports import import_transaction_files as load_files
    out = load_files(spark, Tables(spark, data_dir).statement_files, new_work_dir(spark, "transaction_import"))
    return out["ledger"]


def statement_export_check(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return statement_audits.statement_export_check(t.ledger, t.statement_exports)


def refresh_statement_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    from .export import refresh_statement_exports as refresh
    t = Tables(spark, data_dir)
    return refresh(spark, t.ledger, t.statement_exports, new_work_dir(spark, "refresh_statement_exports"))


def income_from_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return statement_audits.income_from_statements(t.statement_exports, t.ledger, t.payer_aliases)


def statement_bad_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return statements.statement_bad_files(Tables(spark, data_dir).statement_files)


def statement_user_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return statements.statement_user_totals(Tables(spark, data_dir).statement_files)


def identity_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the identity table (one table for all users, overwritten whole)
    and return it read back."""
    from .export import write_identity_table
    out = new_work_dir(spark, "identity_export")
    return write_identity_table(spark, Tables(spark, data_dir).personas, out)


def write_personas_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the persona table as one headed CSV and return the file read back as text."""
    personas = Tables(spark, data_dir).personas
    out = new_work_dir(spark, "personas_csv")
    csv_files.write_personas_csv(personas, out)
    back = csv_files.read_personas_text(spark, out, personas.columns)
    return back.select("user_id", "full_name", "age", "gender", "location", "ethnicity", "persona_summary",
                       "income_streams")


def write_transactions_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one CSV per user and return the folder read back with file and line number."""
    from ..schemas import LEDGER_DDL, ddl_schema
    ledger = Tables(spark, data_dir).ledger
    out = new_work_dir(spark, "transactions_csv")
    csv_files.write_transactions_per_user(ledger, out)
    back = csv_files.read_transactions_folder(spark, out, ddl_schema(LEDGER_DDL))
    return back.select("file", "line_no", "user_id", "txn_seq", "timestamp", "amount", "description_raw")


# --- ingest ------------------------------------------------------------------

def ingest_persona_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Persona ingest of the stored answers; returns the typed persona rows written."""
    from .generation import ingest_persona_responses as ingest
    t = Tables(spark, data_dir)
    out = ingest(spark, t.model_requests, t.model_responses, new_work_dir(spark, "persona_ingest"))
    return out["personas"].select(
        "request_id", "user_id", "position", "full_name", "age", "gender", "location", "ethnicity", "occupations",
        "persona_summary", F.col("income_streams.average_monthly_income_in_gbp").alias("average_monthly_income_in_gbp"),
        F.col("income_streams.monthly_income_variance_in_percent").alias("monthly_income_variance_in_percent"),
        F.col("income_streams.monthly_income_standard_deviation_in_gbp")
        .alias("monthly_income_standard_deviation_in_gbp"))


def ingest_transaction_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transaction ingest of the stored answers, run twice to show a rerun
    appends nothing; returns the ledger table."""
    from .generation import ingest_transaction_responses as ingest
    t = Tables(spark, data_dir)
    work = new_work_dir(spark, "transaction_ingest")
    ingest(spark, t.model_requests, t.model_responses, f"{work}/ledger", f"{work}/reports")
    out = ingest(spark, t.model_requests, t.model_responses, f"{work}/ledger", f"{work}/reports")
    return out["ledger"].select(
        "user_id", "txn_seq", "timestamp", "had_zone", "amount", "transaction_type", "currency", "description_raw",
        "description_cleaned", "merchant_name", "mcc", "is_income", "risk_flag", "source_type", "cast_errors")


def export_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export statements from the stored statement files; returns the records exported."""
    from .export import export_statements as export
    t = Tables(spark, data_dir)
    out = export(spark, t.statement_files, t.personas, new_work_dir(spark, "statement_export"))
    return out["records"]


# --- synthesis ---------------------------------------------------------------

SEED = 7


def synth_personas(spark: SparkSession, data_dir: str) -> DataFrame:
    from ..operators import synth
    p = synth.synth_personas(Tables(spark, data_dir).personas.select("user_id"), SEED)
    return p.select("user_id", "age",
                    F.col("income_streams.average_monthly_income_in_gbp").alias("average_monthly_income_in_gbp"),
                    F.col("income_streams.monthly_income_variance_in_percent").alias("monthly_income_variance_in_percent"),
                    F.col("income_streams.monthly_income_standard_deviation_in_gbp")
                    .alias("monthly_income_standard_deviation_in_gbp"))


def synth_income(spark: SparkSession, data_dir: str) -> DataFrame:
    from ..operators import synth
    x = synth.synth_income(Tables(spark, data_dir).personas, SEED)
    return x.select("user_id", "txn_seq", "timestamp", "amount", "source_type", "is_income")


def synth_spending(spark: SparkSession, data_dir: str) -> DataFrame:
    from ..operators import synth
    personas = Tables(spark, data_dir).personas
    x = synth.synth_spending(personas, synth.synth_income(personas, SEED), SEED)
    return x.select("user_id", "txn_seq", "timestamp", "amount", "source_type", "merchant_name", "mcc")


def inject_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    from ..operators import synth
    x = synth.inject_risk(Tables(spark, data_dir).ledger, SEED)
    return x.select("user_id", "txn_seq", "timestamp", "amount", "risk_flag", "source_type", "injected")


def fraud_detection_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plant fraud in the ledger and see what the risk rules find of it.

    Writes the ledger as a bank sees it, the planted labels apart from it, the
    planted rows with what was found, and recall and precision per flag.
    Detection reads the written ledger only. Returns the planted rows.
    """
    from ..operators import risk_trial
    t = Tables(spark, data_dir)
    out = new_work_dir(spark, "fraud_detection_test")
    rows = risk_trial.plant_fraud(t.ledger, t.merchants, SEED)
    rows.select(*risk_trial.SEEN).write.parquet(f"{out}/ledger")
    rows.where("planted").select(*KEY, "planted_flag").write.parquet(f"{out}/planted_labels")
    seen, planted = (spark.read.parquet(f"{out}/{name}") for name in ("ledger", "planted_labels"))
    found = risk_trial.find_fraud(seen, t.personas, t.merchants).join(planted, KEY)
    (seen.join(found, KEY).select(*KEY, "timestamp", "amount", "description_raw", "planted_flag", "found_flag",
                                  F.col("planted_flag").eqNullSafe(F.col("found_flag")).alias("hit"))
     .write.parquet(f"{out}/found"))
    found = spark.read.parquet(f"{out}/found")
    risk_trial.score_flags(found).write.parquet(f"{out}/scores")
    return found


def noise_descriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    from ..operators import synth
    t = Tables(spark, data_dir)
    return synth.noise_descriptions(t.ledger, t.payer_aliases, SEED)


def synth_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a synthetic ledger and its volume, income, spend and follow-up
    audits below the shared folder; returns the ledger read back."""
    from ..operators import synth
    t = Tables(spark, data_dir)
    out = new_work_dir(spark, "synth_ledger")
    synth.synth_ledger(t.personas, t.payer_aliases, t.merchants, SEED).write.mode("errorifexists").parquet(f"{out}/ledger")
    ledger = spark.read.parquet(f"{out}/ledger")
    ids = ledger.select("user_id").distinct()
    audits.volume_check(ids, ledger).write.parquet(f"{out}/volume_check")
    audits.spend_ratio(ledger).write.parquet(f"{out}/spend_ratio")
    audits.inflow_followups(ledger).write.parquet(f"{out}/inflow_followups")
    audits.income_reconciliation(t.personas.join(ids, "user_id", "left_semi"), ledger).write.parquet(
        f"{out}/income_reconciliation")
    return ledger.select("user_id", "txn_seq", "timestamp", "amount", "transaction_type", "currency", "description_raw",
                         "is_income", "risk_flag", "source_type")


# --- learned labels ----------------------------------------------------------

def learn_source_type(spark: SparkSession, data_dir: str) -> DataFrame:
    from ..operators import learn
    return learn.learn_source_type(Tables(spark, data_dir).ledger)


def learn_risk_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    from ..operators import learn
    return learn.learn_risk_flag(Tables(spark, data_dir).ledger)


def learn_income_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    from ..operators import learn
    return learn.learn_income_flag(Tables(spark, data_dir).ledger)
