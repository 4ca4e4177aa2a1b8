"""Model answers to typed tables: fences, strict parsing, explode, conform."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.columns import with_evaluated
from ..functions.ids import user_id_of
from ..functions.jsontext import marked_records, parse_answer, text_list, text_record
from ..functions.text import strip_fences as strip_fences_col
from ..functions.values import iso_date, iso_timestamp, to_bool, to_integral_int, to_money

MONEY = "decimal(18,2)"


def strip_fences(responses: DataFrame) -> DataFrame:
    """request_id, created_at, body: each answer with Markdown fences removed."""
    return responses.select("request_id", "created_at", strip_fences_col("content").alias("body"))


def with_status(responses: DataFrame) -> DataFrame:
    """Add body, status (call_error, invalid_json, not_array, not_objects, ok),
    records (when ok) and n_elements (array length when ok)."""
    x = with_evaluated(responses, "body", strip_fences_col("content"))
    x = with_evaluated(x, "__m", F.when(F.col("error").isNull(), marked_records("body")))
    x = with_evaluated(x, "__p", parse_answer(F.col("error"), F.col("body"), F.col("__m")))
    x = x.withColumn("status", F.col("__p.status")).withColumn("records", F.col("__p.records")).drop("__p", "__m")
    return x.withColumn("n_elements", F.size("records").cast("int"))


def parse_responses(responses: DataFrame) -> DataFrame:
    """One row per stored answer: request_id, created_at, status, n_elements."""
    return with_status(responses).select("request_id", "created_at", "status", "n_elements")


def chosen_responses(responses: DataFrame) -> DataFrame:
    """Per request, the latest usable answer (ties: greatest content):
    request_id, created_at, content, records (array of key -> text maps)."""
    ok = with_status(responses).filter(F.col("status") == "ok")
    w = Window.partitionBy("request_id").orderBy(F.desc("created_at"), F.desc("content"))
    best = ok.withColumn("__rn", F.row_number().over(w)).filter(F.col("__rn") == 1)
    return best.select("request_id", "created_at", "content", "records")


def explode_personas(requests: DataFrame, responses: DataFrame) -> DataFrame:
    """One raw record per persona at positions below the batch's n, with
    user_id from start + position. Surplus elements are not emitted."""
    reqs = requests.filter(F.col("stage") == "personas").select("request_id", "start", "n")
    ch = chosen_responses(responses.join(reqs.select("request_id"), "request_id", "left_semi"))
    x = ch.join(reqs, "request_id").select("request_id", "start", "n", "created_at",
                                           F.posexplode("records").alias("position", "record"))
    return (x.filter(F.col("position") < F.col("n"))
            .select("request_id", F.col("position").cast("int").alias("position"),
                    user_id_of(F.col("start") + F.col("position")).alias("user_id"), "record", "created_at"))


def explode_transactions(requests: DataFrame, responses: DataFrame) -> DataFrame:
    """One raw record per transaction object of each request's chosen answer,
    stamped with the request's user_id; txn_seq is the 0-based position."""
    reqs = requests.filter(F.col("stage") == "transactions").select("request_id", "user_id")
    ch = chosen_responses(responses.join(reqs.select("request_id"), "request_id", "left_semi"))
    x = ch.join(reqs, "request_id").select("request_id", "user_id", "created_at",
                                           F.posexplode("records").alias("txn_seq", "record"))
    return x.select("request_id", "user_id", F.col("txn_seq").cast("long").alias("txn_seq"),
                    F.map_filter("record", lambda k, v: k != "user_id").alias("record"), "created_at")


def union_records(*batches: DataFrame, record_col: str = "record", order_by: tuple[str, ...] = ()) -> DataFrame:
    """Append raw record batches into one wide table.

    Columns are the union of record keys in first-seen order (batch order, then
    ``order_by`` within a batch, then key position); absent values are null.
    Batches are appended without de-duplicating. Only the key list reaches the
    driver.
    """
    tagged = None
    for i, b in enumerate(batches):
        t = b.withColumn("__batch", F.lit(i))
        tagged = t if tagged is None else tagged.unionByName(t, allowMissingColumns=True)
    order = [F.col("__batch")] + [F.col(c) for c in order_by]
    keys = (tagged.select(*order, F.posexplode(F.map_keys(record_col)).alias("__kpos", "__key"))
            .groupBy("__key").agg(F.min(F.struct(*order, F.col("__kpos"))).alias("__first"))
            .orderBy("__first").select("__key").collect())
    names = [r["__key"] for r in keys]
    base = [c for c in tagged.columns if c not in (record_col, "__batch")]
    clash = {c for c in base} & set(names)
    return tagged.select(*base, *[F.col(record_col)[k].alias(f"record_{k}" if k in clash else k) for k in names])


# --- conform -------------------------------------------------------------

PERSONA_TEXT = ("full_name", "gender", "location", "ethnicity")
PERSONA_LISTS = ("occupations", "notable_events", "income_estimation_challenges")
STREAM_LISTS = ("formal_sources", "informal_sources", "government_support", "employers_last_6_months")
EVENT_SCHEMA = "array<struct<date:string,amount:string,type:string,source:string>>"


def _either(m: Column, canonical: str, variant: str) -> Column:
    return F.coalesce(m[canonical], m[variant])


def conform_persona_record(r: Column) -> Column:
    """Typed nested persona struct from a raw record (canonical names win)."""
    s = text_record(r["income_streams"])
    e = text_record(r["expense_behavior"])
    events = F.when(r["income_streams"].isNotNull(), F.from_json(s["income_events_last_6_months"], EVENT_SCHEMA))
    events = F.when(s["income_events_last_6_months"].startswith("["), events)
    income_streams = F.when(s.isNotNull(), F.struct(
        *[text_list(s[k]).alias(k) for k in STREAM_LISTS],
        s["payment_frequency"].alias("payment_frequency"),
        to_money(_either(s, "average_monthly_income_in_gbp", "average_monthly_income_gbp")).alias("average_monthly_income_in_gbp"),
        _either(s, "monthly_income_variance_in_percent", "monthly_income_variance_pct").try_cast("double").alias("monthly_income_variance_in_percent"),
        to_money(_either(s, "monthly_income_standard_deviation_in_gbp", "monthly_income_std_dev_gbp")).alias("monthly_income_standard_deviation_in_gbp"),
        F.transform(events, lambda ev: F.struct(iso_date(ev["date"]).alias("date"), to_money(ev["amount"]).alias("amount"),
                                                ev["type"].alias("type"), ev["source"].alias("source"))).alias("income_events_last_6_months")))
    expense = F.when(e.isNotNull(), F.struct(*[text_list(e[k]).alias(k) for k in
                                               ("spend_categories", "regular_obligations", "financial_stress_signals")]))
    return F.struct(
        r["full_name"].alias("full_name"), to_integral_int(r["age"]).alias("age"),
        r["gender"].alias("gender"), r["location"].alias("location"), r["ethnicity"].alias("ethnicity"),
        text_list(r["occupations"]).alias("occupations"),
        _either(r, "persona_summary", "persona_summary**").alias("persona_summary"),
        income_streams.alias("income_streams"), expense.alias("expense_behavior"),
        text_list(r["notable_events"]).alias("notable_events"),
        text_list(r["income_estimation_challenges"]).alias("income_estimation_challenges"))


def conform_personas(records: DataFrame) -> DataFrame:
    """Raw persona records (user_id, record) to the typed nested persona table,
    plus request_id and position when present."""
    keep = [c for c in ("request_id", "position") if c in records.columns]
    return records.select("user_id", conform_persona_record(F.col("record")).alias("p"), *keep).select(
        "user_id", "p.*", *keep)


def conform_transaction_record(r: Column, timestamp: Column | None = None, amount: Column | None = None) -> list[Column]:
    """Typed ledger columns from a raw transaction record, plus cast_errors.

    ``timestamp`` and ``amount`` are the texts to read where not every text that
    counts in a model's answer is accepted; a text left out becomes null and is named in cast_errors.
    """
    ts, had_zone = iso_timestamp(r["timestamp"] if timestamp is None else timestamp)
    amount = to_money(r["amount"] if amount is None else amount)
    inc = to_bool(r["is_income"])
    errors = F.array_compact(F.array(
        F.when(r["timestamp"].isNotNull() & ts.isNull(), F.lit("timestamp")),
        F.when(r["amount"].isNotNull() & amount.isNull(), F.lit("amount")),
        F.when(r["is_income"].isNotNull() & inc.isNull(), F.lit("is_income"))))
    return [ts.alias("timestamp"), had_zone.alias("had_zone"), amount.alias("amount"),
            r["transaction_type"].alias("transaction_type"), r["currency"].alias("currency"),
            r["description_raw"].alias("description_raw"), r["description_cleaned"].alias("description_cleaned"),
            F.coalesce(r["merchant_name"], r["merchant"]).alias("merchant_name"), r["mcc"].alias("mcc"),
            inc.alias("is_income"), r["risk_flag"].alias("risk_flag"), r["source_type"].alias("source_type"),
            errors.alias("cast_errors")]


def conform_transactions(records: DataFrame) -> DataFrame:
    """Raw transaction records (user_id, txn_seq, record) to typed ledger rows."""
    keep = [c for c in ("request_id", "created_at") if c in records.columns]
    return records.select("user_id", "txn_seq", *conform_transaction_record(F.col("record")), *keep)
