"""Reports for people who judge an account, or the models that wrote its history."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.period import PERIOD_MONTHS, PERIOD_START, add_months, in_period, utc_month
from ..functions.sizing import broadcast_if_small
from ..functions.text import no_space_upper
from .audits import within
from .labels import with_payers
from .ledger import MONEY, is_gbp, once, period_income, stated, zsum
from .responses import chosen_responses, conform_transactions, explode_transactions


def payer_concentration(ledger: DataFrame, aliases: DataFrame) -> DataFrame:
    """Per user, how much of the period's income the largest payer gives.

    Income is summed per user and payer first, so neither a busy account nor a
    large payer is one task's work.
    """
    rows = once(ledger, "timestamp", "is_income", "currency", "amount", "description_raw").where(period_income() & (F.col("amount") > 0))
    named = with_payers(rows.withColumn("norm", no_space_upper("description_raw")), aliases)
    payers = named.groupBy("user_id", "counterparty").agg(F.sum("amount").cast(MONEY).alias("total"))
    known = F.col("counterparty").isNotNull()
    best = F.min(F.when(known, F.struct((-F.col("total")).alias("minus"), F.col("counterparty").alias("payer"))))
    users = payers.groupBy("user_id").agg(F.sum("total").cast(MONEY).alias("income"),
                                          F.coalesce(F.sum(F.when(~known, F.col("total"))), F.lit(0)).cast(MONEY).alias("unresolved"),
                                          F.count("counterparty").alias("payers"), best.alias("best"))
    top = (-F.col("best.minus")).cast(MONEY)
    return users.select("user_id", "income", "unresolved", "payers", F.col("best.payer").alias("top_payer"), top.alias("top_amount"),
                        (top.cast("double") / F.col("income").cast("double")).alias("top_share"))


def persona_consistency(personas: DataFrame, start: dt.date = PERIOD_START, months: int = PERIOD_MONTHS) -> DataFrame:
    """How far each persona's sampled income events lie from its stated monthly mean and spread.

    Events are a sample of the income, so a low total is no fault; a month whose
    events alone exceed the stated mean by several deviations may be one.
    """
    streams = "income_streams."
    firsts = [add_months(start, k) for k in range(months + 1)]
    inside = F.filter(streams + "income_events_last_6_months",
                      lambda e: e["amount"].isNotNull() & (e["date"] >= F.lit(firsts[0])) & (e["date"] < F.lit(firsts[-1])))
    x = personas.distinct().select(
        "user_id", "full_name", F.coalesce(F.col(streams + "average_monthly_income_in_gbp"), F.col(streams + "average_monthly_income_gbp")).alias("stated_mean"),
        F.coalesce(F.col(streams + "monthly_income_standard_deviation_in_gbp"), F.col(streams + "monthly_income_std_dev_gbp")).alias("stated_std"),
        F.coalesce(inside, F.array()).alias("events"))

    def total(events):
        return F.aggregate(events, F.lit(0).cast("decimal(28,2)"), lambda s, e: (s + e["amount"]).cast("decimal(28,2)"))

    def of_month(k: int):
        events = F.filter("events", lambda e: (e["date"] >= F.lit(firsts[k])) & (e["date"] < F.lit(firsts[k + 1])))
        return F.when(F.size(events) > 0, total(events))

    peak = F.array_max(F.array(*[of_month(k) for k in range(months)])).cast(MONEY)
    x = x.select("user_id", "full_name", "stated_mean", "stated_std", F.size("events").cast("long").alias("n_events"),
                 total(F.col("events")).cast(MONEY).alias("event_total"), peak.alias("peak_month_total"))
    mean, spread = F.col("stated_mean").cast("double"), F.col("stated_std").cast("double")
    return x.select("user_id", "full_name", "stated_mean", "stated_std", "n_events", "event_total",
                    F.try_divide(F.col("event_total").cast("double"), months * mean).alias("sampled_share"), "peak_month_total",
                    F.try_divide((F.col("peak_month_total") - F.col("stated_mean")).cast("double"), spread).alias("peak_deviation"))


def affordability_report(ledger: DataFrame, start: dt.date = PERIOD_START, months: int = PERIOD_MONTHS) -> DataFrame:
    """What a lender reads off six months of statements, per user with GBP rows in the period.

    Rows are summed per user and month first; months without rows count as 0.
    """
    rows = once(ledger, "timestamp", "amount", "currency", "is_income", "source_type", "risk_flag").where(
        is_gbp() & in_period("timestamp", start, months))
    income = F.coalesce(F.col("is_income"), F.lit(False))
    spent, paid = ~income & (F.col("amount") < 0), -F.col("amount")
    monthly = rows.groupBy("user_id", utc_month("timestamp").alias("month")).agg(
        zsum(income).alias("income"), zsum(spent, paid).alias("spending"),
        zsum(spent & F.coalesce(F.col("source_type") == "dd", F.lit(False)), paid).alias("bills"),
        zsum(spent & F.coalesce(F.col("risk_flag") == "gambling", F.lit(False)), paid).alias("gambling"),
        F.count_if(F.col("risk_flag").isin("overdraft_fee", "bounced_dd")).alias("failed"))
    left = F.col("income") - F.col("spending")

    def per_month(value):
        return F.sum(value).cast("double") / months

    def lowest(value):
        return F.when(F.count("*") < months, F.least(F.min(value), F.lit(0).cast(MONEY))).otherwise(F.min(value)).cast(MONEY)

    return monthly.groupBy("user_id").agg(
        per_month(F.col("income")).alias("monthly_income"), per_month(F.col("bills")).alias("monthly_bills"),
        per_month(F.col("spending") - F.col("bills")).alias("monthly_other"), per_month(left).alias("monthly_left"),
        lowest(F.col("income")).alias("lowest_income"), lowest(left).alias("lowest_left"),
        F.sum("gambling").cast(MONEY).alias("gambling_spend"), F.sum("failed").alias("failed_payments"))


def model_scorecard(requests: DataFrame, responses: DataFrame, personas: DataFrame, prices: DataFrame) -> DataFrame:
    """Per model, how many of its transaction histories keep the volume, income and spending rules, and what one costs.

    A history is a request's newest usable answer. Each is first reduced to one
    row of sums, so a model that wrote most of them is no single task's work.
    Requests without a model form a group of their own, and so have no price.
    """
    asked = requests.where("stage = 'transactions'").select("request_id", "model", "user_id", "months")
    answers = responses.join(asked.select("request_id"), "request_id", "left_semi")
    histories = chosen_responses(answers).select("request_id", F.size("records").alias("n"))
    rows = conform_transactions(explode_transactions(requests, answers)).where(is_gbp())
    sums = rows.groupBy("request_id").agg(zsum(F.col("is_income")).alias("income"), (-zsum(F.col("amount") < 0)).cast(MONEY).alias("spend"))
    used = answers.groupBy("request_id").agg(F.sum(
        F.coalesce("prompt_tokens", F.lit(0)).cast("long") + F.coalesce("completion_tokens", F.lit(0)).cast("long")).alias("tokens"))
    nothing = F.lit(0).cast(MONEY)
    income, spend = F.coalesce("income", nothing), F.coalesce("spend", nothing)
    low, high = F.lit(0.70).cast("decimal(4,2)"), F.lit(0.90).cast("decimal(4,2)")
    judged = (asked.join(histories, "request_id", "left").join(sums, "request_id", "left").join(used, "request_id", "left")
              .join(stated(personas), "user_id", "left")
              .withColumn("volume", F.col("n").between(60, 150))
              .withColumn("fits", F.col("n").isNotNull() & within(income, (F.col("stated") * F.col("months")).cast(MONEY)))
              .withColumn("spends", F.col("n").isNotNull() & (income > 0) & (low * income <= spend) & (spend <= high * income)))
    models = judged.groupBy("model").agg(
        F.count("*").alias("requests"), F.count("n").alias("histories"), F.count_if("volume").alias("volume_ok"),
        F.count_if("fits").alias("income_ok"), F.count_if("spends").alias("spend_ok"),
        F.count_if(F.col("volume") & F.col("fits") & F.col("spends")).alias("all_ok"), F.coalesce(F.sum("tokens"), F.lit(0)).alias("tokens"))
    cost = F.col("tokens").cast("double") / 1000.0 * F.col("usd_per_1k").cast("double")
    return (models.join(broadcast_if_small(prices.select("model", "usd_per_1k")), "model", "left").withColumn("cost_usd", cost)
            .select("model", "requests", "histories", "volume_ok", "income_ok", "spend_ok", "all_ok", "cost_usd",
                    F.when(F.col("histories") > 0, F.col("cost_usd") / F.col("histories")).alias("cost_per_history")))
