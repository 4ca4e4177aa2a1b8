"""Audits of persona and ledger tables against the generation rules.

Audits report and never drop rows. Per-user results are computed
aggregate-first (partial aggregation before the shuffle), so one very busy
account does not end up as one huge task; joins to personas happen on the
aggregated, one-row-per-user side.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.matching import all_contained
from ..functions.period import (PERIOD_MONTHS, PERIOD_START, add_months, epoch_seconds, in_period, monday_of,
                                secs, utc_date, utc_month)
from ..functions.sequence import with_previous
from ..functions.text import before_dash, is_blank, no_space_upper, ptrim, squeeze_spaces
from .ledger import (CURRENCIES, EVENT_TYPES, KEY, MONEY, RISK_FLAGS, SOURCE_TYPES, SUSPICIOUS, is_gbp, once,
                     period_income, persona_ids, stated, stated_values, zsum)

REQUIRED_PERSONA_FIELDS = ("full_name", "age", "gender", "location", "ethnicity", "occupations",
                           "persona_summary", "income_streams", "expense_behavior")


# --- personas ------------------------------------------------------------

def check_personas(personas: DataFrame, lo: float = 2500.00, hi: float = 6000.00) -> DataFrame:
    """Rule violations per persona: missing fields (error), stated monthly
    income outside the focus band (warning), unknown income event types (error)."""
    schema = dict((f.name, f.dataType.typeName()) for f in personas.schema.fields)
    income = F.coalesce(F.col("income_streams.average_monthly_income_in_gbp"),
                        F.col("income_streams.average_monthly_income_gbp"))
    checks = []
    for f in REQUIRED_PERSONA_FIELDS:
        miss = is_blank(f) if schema.get(f) == "string" else F.col(f).isNull()
        checks.append(F.when(miss, F.struct(F.lit(f"missing:{f}").alias("rule"), F.lit("error").alias("severity"))))
    checks.append(F.when(income.isNull(), F.struct(F.lit("missing:average_monthly_income_in_gbp").alias("rule"),
                                                   F.lit("error").alias("severity"))))
    checks.append(F.when((income < F.lit(lo)) | (income > F.lit(hi)),
                         F.struct(F.lit("income_out_of_band").alias("rule"), F.lit("warning").alias("severity"))))
    events = F.col("income_streams.income_events_last_6_months")
    bad_event = F.exists(events, lambda e: F.coalesce(~e["type"].isin(*EVENT_TYPES), F.lit(True)))
    checks.append(F.when(F.coalesce(bad_event, F.lit(False)),
                         F.struct(F.lit("bad_event_type").alias("rule"), F.lit("error").alias("severity"))))
    return (personas.select("user_id", F.explode(F.array_compact(F.array(*checks))).alias("v"))
            .select("user_id", "v.rule", "v.severity").distinct())


def duplicate_personas(personas: DataFrame) -> DataFrame:
    """Profiles that are not distinct: same normalised name, age and location
    under two or more user ids."""
    x = (personas.filter(F.col("full_name").isNotNull())
         .select(F.lower(squeeze_spaces("full_name")).alias("name_key"), "age",
                 F.lower(ptrim("location")).alias("location_key"), "user_id"))
    return (x.groupBy("name_key", "age", "location_key")
            .agg(F.count_distinct("user_id").alias("n_users"), F.min("user_id").alias("first_user_id"))
            .filter(F.col("n_users") >= 2))


def age_band():
    a = F.col("age")
    return (F.when(a.isNull() | (a < 18), "unknown").when(a <= 24, "18-24").when(a <= 34, "25-34")
            .when(a <= 44, "35-44").when(a <= 54, "45-54").when(a <= 64, "55-64").otherwise("65+"))


def persona_dimensions(personas: DataFrame, keywords: DataFrame) -> DataFrame:
    """(dimension, value, user_id) facts behind the persona mix, one per distinct triple."""
    bands = personas.select(F.lit("age_band").alias("dimension"), age_band().alias("value"), "user_id")
    locs = personas.select(F.lit("location").alias("dimension"),
                           F.coalesce(ptrim("location"), F.lit("unknown")).alias("value"), "user_id")
    occ = personas.select("user_id", F.explode("occupations").alias("occ")).withColumn("occ", F.lower("occ"))
    occ = all_contained(occ, "occ", keywords, "keyword", ["income_type"], "m", normalize=F.lower)
    types = occ.select(F.lit("income_type").alias("dimension"),
                       F.explode(F.transform("m", lambda x: x["payload"]["income_type"])).alias("value"), "user_id")
    return bands.unionByName(locs).unionByName(types).distinct()


def persona_mix(personas: DataFrame, keywords: DataFrame) -> DataFrame:
    """Distinct users per age band, location and income type (from occupations)."""
    return (persona_dimensions(personas, keywords).groupBy("dimension", "value")
            .agg(F.count("*").alias("n_users")))


def approx_persona_mix(personas: DataFrame, keywords: DataFrame, rsd: float = 0.004) -> DataFrame:
    """Persona mix with HyperLogLog++ distinct counts (no per-value distinct shuffle)."""
    bands = personas.select(F.lit("age_band").alias("dimension"), age_band().alias("value"), "user_id")
    locs = personas.select(F.lit("location").alias("dimension"),
                           F.coalesce(ptrim("location"), F.lit("unknown")).alias("value"), "user_id")
    occ = personas.select("user_id", F.explode("occupations").alias("occ")).withColumn("occ", F.lower("occ"))
    occ = all_contained(occ, "occ", keywords, "keyword", ["income_type"], "m", normalize=F.lower)
    types = occ.select(F.lit("income_type").alias("dimension"),
                       F.explode(F.transform("m", lambda x: x["payload"]["income_type"])).alias("value"), "user_id")
    return (bands.unionByName(locs).unionByName(types).groupBy("dimension", "value")
            .agg(F.approx_count_distinct("user_id", rsd).cast("double").alias("n_users_approx")))


def persona_id_conflicts(personas: DataFrame) -> DataFrame:
    """Ids that carry two or more distinct profiles (all columns compared, nulls equal)."""
    profiles = (personas.distinct().groupBy("user_id")
                .agg(F.count("*").alias("n_profiles"), F.array_sort(F.collect_set("full_name")).alias("names"))
                .filter(F.col("n_profiles") >= 2))
    rows = personas.groupBy("user_id").agg(F.count("*").alias("n_rows"))
    return profiles.join(rows, "user_id").select("user_id", "n_rows", "n_profiles", "names")


def persona_income_events(personas: DataFrame) -> DataFrame:
    """One row per sampled income event of each distinct persona row."""
    x = personas.distinct().select("user_id", F.posexplode("income_streams.income_events_last_6_months")
                                   .alias("position", "e"))
    return x.select("user_id", F.col("position").cast("int").alias("position"), F.col("e.date").alias("date"),
                    F.col("e.amount").alias("amount"), F.col("e.type").alias("type"),
                    F.col("e.source").alias("source"),
                    F.coalesce(F.col("e.type").isin(*EVENT_TYPES), F.lit(False)).alias("valid_type"),
                    ((F.col("e.date") >= F.lit(dt.date(2025, 1, 1))) &
                     (F.col("e.date") <= F.lit(dt.date(2025, 6, 30)))).alias("in_period"))


# --- ledger rows ---------------------------------------------------------

def transaction_rule_checks(card_sources=("pos",)):
    """(rule, broken) pairs of the row-level transaction rules."""
    t, a = F.col("transaction_type"), F.col("amount")
    return [
        ("bad_type", ~F.coalesce(t.isin("CREDIT", "DEBIT"), F.lit(False))),
        ("sign_mismatch", F.coalesce(((t == "CREDIT") & (a < 0)) | ((t == "DEBIT") & (a > 0)), F.lit(False))),
        ("bad_currency", ~F.coalesce(F.col("currency").isin(*CURRENCIES), F.lit(False))),
        ("bad_timestamp", F.col("timestamp").isNull() | ~F.coalesce(F.col("had_zone"), F.lit(False))),
        ("raw_not_upper", F.coalesce(F.col("description_raw") != F.upper("description_raw"), F.lit(True))),
        ("missing_merchant", F.coalesce(F.col("source_type").isin(*card_sources), F.lit(False)) &
         is_blank("merchant_name")),
        ("bad_risk_flag", F.coalesce(~F.col("risk_flag").isin(*RISK_FLAGS), F.lit(False))),
        ("bad_source_type", ~F.coalesce(F.col("source_type").isin(*SOURCE_TYPES), F.lit(False))),
    ]


def check_transactions(ledger: DataFrame) -> DataFrame:
    """(user_id, txn_seq, rule) for every broken transaction rule."""
    rules = F.array_compact(F.array(*[F.when(cond, F.lit(name)) for name, cond in transaction_rule_checks()]))
    return (ledger.select(*KEY, F.explode(rules).alias("rule")).distinct())


def volume_check(personas: DataFrame, ledger: DataFrame, start: dt.date = PERIOD_START,
                 months: int = PERIOD_MONTHS, lo: int = 60, hi: int = 150) -> DataFrame:
    """Per persona: ledger rows, the 60-150 band, active months, rows outside
    the period and rows without a timestamp."""
    x = once(ledger, "timestamp")
    inp = in_period("timestamp", start, months)
    agg = x.groupBy("user_id").agg(
        F.count("*").alias("n_rows"),
        F.count_distinct(F.when(inp, utc_month("timestamp"))).cast("int").alias("active_months"),
        F.count_if(F.col("timestamp").isNotNull() & ~inp).alias("outside_period"),
        F.count_if(F.col("timestamp").isNull()).alias("null_timestamps"))
    r = persona_ids(personas).join(agg, "user_id", "left")
    n = F.coalesce(F.col("n_rows"), F.lit(0))
    return r.select("user_id", n.alias("n_rows"), ((n >= lo) & (n <= hi)).alias("in_band"),
                    F.coalesce("active_months", F.lit(0)).alias("active_months"),
                    F.coalesce("outside_period", F.lit(0)).alias("outside_period"),
                    F.coalesce("null_timestamps", F.lit(0)).alias("null_timestamps"))


def same_day_duplicates(ledger: DataFrame) -> DataFrame:
    """Groups of two or more rows of one user on one UTC day with equal amount and source type."""
    x = once(ledger, "timestamp", "amount", "source_type").filter(
        F.col("timestamp").isNotNull() & F.col("amount").isNotNull())
    return (x.groupBy("user_id", utc_date("timestamp").alias("day"), "amount", "source_type")
            .agg(F.count("*").alias("n_rows"), F.min("txn_seq").alias("first_txn_seq"))
            .filter(F.col("n_rows") >= 2))


def income_payments(ledger: DataFrame) -> DataFrame:
    return (once(ledger, "timestamp", "is_income", "source_type", "amount")
            .filter(F.coalesce(F.col("is_income"), F.lit(False)) & F.col("timestamp").isNotNull()))


def cadence_of(c) -> F.Column:
    c = F.col(c) if isinstance(c, str) else c
    return (F.when(c.isNull(), F.lit(None).cast("string"))
            .when((c >= 5) & (c <= 9), "weekly").when((c >= 10) & (c <= 18), "fortnightly")
            .when((c >= 25) & (c <= 35), "monthly").otherwise("irregular"))


def income_gaps(ledger: DataFrame) -> DataFrame:
    """Income payments with gap_days to the previous payment of the same (user, source)."""
    x = with_previous(income_payments(ledger), ["user_id", "source_type"], "timestamp", "txn_seq")
    return x.withColumn("gap_days", (secs("timestamp") - secs("prev_ts")) / F.lit(86400.0))


def income_cadence(ledger: DataFrame, max_tuition_per_week: int = 2) -> DataFrame:
    """Per user and income source: payments, median gap in days, cadence class,
    and (tuition only) weeks with more than the allowed number of payments."""
    pay = income_payments(ledger)
    g = with_previous(pay, ["user_id", "source_type"], "timestamp", "txn_seq")
    g = g.withColumn("gap_days", (secs("timestamp") - secs("prev_ts")) / F.lit(86400.0))
    stats = g.groupBy("user_id", "source_type").agg(F.count("*").alias("payments"),
                                                     F.median("gap_days").alias("median_gap_days"))
    weeks = (pay.filter(F.col("source_type") == "tuition")
             .groupBy("user_id", "source_type", monday_of(utc_date("timestamp")).alias("wk")).count()
             .filter(F.col("count") > max_tuition_per_week)
             .groupBy("user_id", "source_type").agg(F.count("*").alias("weeks_over_limit")))
    cond = [stats["user_id"] == weeks["user_id"], stats["source_type"].eqNullSafe(weeks["source_type"])]
    r = stats.join(weeks, cond, "left").select(stats["user_id"], stats["source_type"], "payments",
                                               "median_gap_days", "weeks_over_limit")
    return r.select("user_id", "source_type", "payments", "median_gap_days",
                    cadence_of("median_gap_days").alias("cadence"),
                    F.coalesce("weeks_over_limit", F.lit(0)).alias("weeks_over_limit"))


def approx_income_cadence(ledger: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per user and income source: approximate median gap (Greenwald-Khanna,
    rank error about 1/accuracy of the count) and cadence class."""
    g = income_gaps(ledger)
    r = g.groupBy("user_id", "source_type").agg(
        F.count("*").alias("payments"),
        F.percentile_approx("gap_days", 0.5, accuracy).alias("median_gap_days_approx"))
    return r.withColumn("cadence", cadence_of("median_gap_days_approx"))


def monthly_income(ledger: DataFrame, start: dt.date = PERIOD_START, months: int = PERIOD_MONTHS) -> DataFrame:
    return (once(ledger, "timestamp", "is_income", "currency", "amount").filter(period_income(start, months))
            .groupBy("user_id", utc_month("timestamp").alias("month"))
            .agg(F.sum("amount").alias("income"), F.count("*").alias("n")))


def income_stats(personas: DataFrame, ledger: DataFrame, start: dt.date = PERIOD_START,
                 months: int = PERIOD_MONTHS) -> DataFrame:
    """Per persona: mean, sample std and variance percent of the monthly
    income series (empty months are 0), beside the stated values."""
    spine = persona_ids(personas).select(
        "user_id", F.explode(F.array(*[F.lit(add_months(start, i)) for i in range(months)])).alias("month"))
    m = spine.join(monthly_income(ledger, start, months), ["user_id", "month"], "left")
    inc = F.coalesce(F.col("income"), F.lit(0)).cast("double")
    s = m.groupBy("user_id").agg(F.avg(inc).alias("mean_monthly"), F.stddev_samp(inc).alias("std_monthly"),
                                 F.count_if(F.col("n").isNull()).cast("int").alias("empty_months"))
    s = s.withColumn("variance_pct", F.when(F.col("mean_monthly") != 0,
                                            F.col("std_monthly") / F.col("mean_monthly") * 100))
    st = stated_values(personas, [("average_monthly_income_in_gbp", "average_monthly_income_gbp", "stated_mean"),
                                  ("monthly_income_standard_deviation_in_gbp", "monthly_income_std_dev_gbp",
                                   "stated_std"),
                                  ("monthly_income_variance_in_percent", "monthly_income_variance_pct",
                                   "stated_variance_pct")])
    return s.join(st, "user_id").select("user_id", "mean_monthly", "std_monthly", "variance_pct", "stated_mean",
                                        "stated_std", "stated_variance_pct", "empty_months")


def user_income(ledger: DataFrame, start: dt.date = PERIOD_START, months: int = PERIOD_MONTHS) -> DataFrame:
    """Per ledger user: in-period GBP income, in-period GBP spend, income rows
    left out for currency, and all-period row count."""
    inp = in_period("timestamp", start, months)
    gbp_period = F.coalesce(is_gbp() & inp, F.lit(False))
    return once(ledger, "timestamp", "is_income", "currency", "amount").groupBy("user_id").agg(
        zsum(period_income(start, months)).alias("income_total"),
        zsum(gbp_period & (F.col("amount") < 0), -F.col("amount")).alias("spend"),
        F.count_if(F.coalesce(F.col("is_income") & inp & ~F.coalesce(is_gbp(), F.lit(False)), F.lit(False)))
        .alias("other_currency_rows"),
        F.count_if(gbp_period).alias("gbp_period_rows"),
        F.count("*").alias("n_rows"))


def within(total, expected, tol: float = 0.15):
    lo, hi = F.lit(1 - tol).cast("decimal(4,2)"), F.lit(1 + tol).cast("decimal(4,2)")
    return (lo * expected <= total) & (total <= hi * expected)


def income_reconciliation(personas: DataFrame, ledger: DataFrame, start: dt.date = PERIOD_START,
                          months: int = PERIOD_MONTHS, tol: float = 0.15) -> DataFrame:
    """Per persona: six-month GBP income against stated monthly income x months,
    with a pass flag (null when no stated income)."""
    inc = user_income(ledger, start, months)
    r = stated(personas).join(inc, "user_id", "left")
    expected = (F.col("stated") * months).cast(MONEY)
    total = F.coalesce(F.col("income_total"), F.lit(0).cast(MONEY))
    return r.select("user_id", "stated", expected.alias("expected"), total.alias("income_total"),
                    F.coalesce("other_currency_rows", F.lit(0)).alias("other_currency_rows"),
                    F.when(F.col("stated").isNotNull(), within(total, expected, tol)).alias("within"))


def spend_ratio(ledger: DataFrame, lo: float = 0.70, hi: float = 0.90, start: dt.date = PERIOD_START,
                months: int = PERIOD_MONTHS) -> DataFrame:
    """Per user with in-period GBP rows: spend / income and the 70-90% band."""
    r = user_income(ledger, start, months).filter(F.col("gbp_period_rows") > 0)
    inc, sp = F.col("income_total"), F.col("spend")
    ok = inc > 0
    return r.select("user_id", inc.alias("income"), sp.alias("spend"),
                    F.when(ok, sp.cast("double") / inc.cast("double")).alias("ratio"),
                    F.when(ok, (F.lit(lo).cast("decimal(4,2)") * inc <= sp) & (sp <= F.lit(hi).cast("decimal(4,2)") * inc))
                    .alias("in_band"))


SCENARIOS = [("cash_in", "source_type", ("cash_deposit",)), ("cash_out", "source_type", ("atm",)),
             ("refunds", "source_type", ("refund",)), ("fees", "risk_flag", ("overdraft_fee",)),
             ("returned_dd", "risk_flag", ("bounced_dd",)), ("suspicious", "risk_flag", SUSPICIOUS),
             ("gambling", "risk_flag", ("gambling",)), ("loops", "risk_flag", ("synthetic_loop",))]


def scenario_coverage(ledger: DataFrame) -> DataFrame:
    """Per ledger user: counts of the eight required scenarios and how many are missing."""
    r = once(ledger, "source_type", "risk_flag").groupBy("user_id").agg(
        *[F.count_if(F.coalesce(F.col(c).isin(*vals), F.lit(False))).alias(name) for name, c, vals in SCENARIOS])
    missing = sum(F.when(F.col(name) == 0, 1).otherwise(0) for name, _, _ in SCENARIOS)
    return r.withColumn("missing", missing.cast("int")).withColumn("covered_all", F.col("missing") == 0)


def suspicious_inflows(rows: DataFrame) -> DataFrame:
    """Suspicious credits (risk_flag 'unexplained inflow' or fraud_like) with a timestamp."""
    return rows.filter(F.col("timestamp").isNotNull() & (F.col("amount") > 0) & F.col("risk_flag").isin(*SUSPICIOUS))


def onward_debits(rows: DataFrame, kinds=("atm", "pos", "p2p")) -> DataFrame:
    """Debits that can move money on: cash, card or transfer."""
    return rows.filter(F.col("timestamp").isNotNull() & (F.col("amount") < 0) & F.col("source_type").isin(*kinds))


def followup_counts(inflows: DataFrame, debits: DataFrame, min_hours: int = 24, max_hours: int = 120,
                    keep: tuple = ("timestamp", "amount", "risk_flag")) -> DataFrame:
    """Per inflow: debits of the same user in [t + min_hours, t + max_hours].

    Both ends of each inflow's window are marked on the user's time line, and
    the debits up to one end are taken from those up to the other. Debits are
    counted within a (user, UTC day) and carried over by a small per-day table,
    so work grows with the rows of a busy account, not with its pairs.
    """
    t, hour = F.unix_micros("timestamp"), 3_600_000_000
    cols = list(dict.fromkeys([*KEY, *keep]))
    ends = F.array(F.struct((t + min_hours * hour).alias("us"), F.lit(0).alias("turn"), F.lit(-1).alias("sign")),
                   F.struct((t + max_hours * hour).alias("us"), F.lit(2).alias("turn"), F.lit(1).alias("sign")))
    marks = inflows.select(F.col("user_id").alias("__user"), F.struct(*cols).alias("__row"), F.explode(ends).alias("__e"))
    line = marks.select("__user", "__row", "__e.*").unionByName(
        debits.select(F.col("user_id").alias("__user"), t.alias("us"), F.lit(1).alias("turn")), allowMissingColumns=True)
    line = line.filter(F.col("__user").isNotNull()).withColumn("__day", F.floor(F.col("us") / F.lit(24 * hour)))
    in_day = Window.partitionBy("__user", "__day").orderBy("us", "turn").rowsBetween(Window.unboundedPreceding, 0)
    before = Window.partitionBy("__user").orderBy("__day").rowsBetween(Window.unboundedPreceding, -1)
    days = (line.groupBy("__user", "__day").agg(F.count_if(F.col("turn") == 1).alias("__n"))
            .select("__user", "__day", F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__before")))
    counted = (line.withColumn("__upto", F.count_if(F.col("turn") == 1).over(in_day)).filter(F.col("turn") != 1)
               .join(days, ["__user", "__day"]))
    found = counted.groupBy("__row").agg(F.sum(F.col("sign") * (F.col("__before") + F.col("__upto"))).alias("n_followups"))
    no_user = (inflows.filter(F.col("user_id").isNull()).select(F.struct(*cols).alias("__row")).distinct()
               .withColumn("n_followups", F.lit(0).cast("long")))
    return found.unionAll(no_user).select("__row.*", "n_followups")


def inflow_followups(ledger: DataFrame, min_hours: int = 24, max_hours: int = 120,
                     kinds=("atm", "pos", "p2p")) -> DataFrame:
    """Per suspicious inflow: onward debits of the same user 1-5 days later."""
    x = once(ledger, "timestamp", "amount", "risk_flag", "source_type")
    r = followup_counts(suspicious_inflows(x), onward_debits(x, kinds), min_hours, max_hours)
    return r.withColumn("at_least_2", F.col("n_followups") >= 2).withColumn(
        "two_to_three", (F.col("n_followups") >= 2) & (F.col("n_followups") <= 3))


def income_source_mix(ledger: DataFrame, start: dt.date = PERIOD_START, months: int = PERIOD_MONTHS) -> DataFrame:
    """Per user and source type: in-period GBP income credits and their share."""
    r = (once(ledger, "timestamp", "is_income", "currency", "amount", "source_type")
         .filter(period_income(start, months)).groupBy("user_id", "source_type")
         .agg(F.count("*").alias("n"), F.sum("amount").cast(MONEY).alias("total")))
    user_total = F.sum("total").over(Window.partitionBy("user_id"))
    return r.withColumn("share", F.when(user_total != 0, F.col("total").cast("double") / user_total.cast("double")))


def employer_stems(personas: DataFrame) -> DataFrame:
    """Per user: distinct employer stems (text before ' - ', upper-case, no spaces)."""
    return (personas.select("user_id", F.explode("income_streams.employers_last_6_months").alias("e"))
            .select("user_id", no_space_upper(before_dash("e")).alias("stem"))
            .filter(F.col("stem").isNotNull() & (F.length("stem") > 0))
            .groupBy("user_id").agg(F.array_sort(F.collect_set("stem")).alias("stems")))


PAYROLL_WORDS = ("PAYROLL", "SALARY", "WAGES")


def payroll_like(norm):
    n = F.col(norm) if isinstance(norm, str) else norm
    return F.coalesce(n.rlike("|".join(PAYROLL_WORDS)), F.lit(False))


def employer_income_check(personas: DataFrame, ledger: DataFrame, start: dt.date = PERIOD_START,
                          months: int = PERIOD_MONTHS) -> DataFrame:
    """Per persona with ledger rows: in-period credits paid by listed employers
    versus payroll-like credits from unlisted payers."""
    x = once(ledger, "timestamp", "amount", "description_raw")
    users = persona_ids(personas).join(x.select("user_id").distinct(), "user_id", "left_semi")
    credits = (x.filter((F.col("amount") > 0) & in_period("timestamp", start, months))
               .select("user_id", "amount", no_space_upper("description_raw").alias("norm")))
    credits = credits.join(employer_stems(personas), "user_id", "left")
    listed = F.coalesce(F.exists(F.coalesce("stems", F.array()), lambda s: F.instr(F.col("norm"), s) > 0),
                        F.lit(False))
    unl = payroll_like("norm") & ~listed
    agg = credits.groupBy("user_id").agg(zsum(listed).alias("from_employers"), zsum(unl).alias("payroll_unlisted"),
                                         F.count_if(unl).alias("n_unlisted"))
    r = users.join(agg, "user_id", "left")
    return r.select("user_id", F.coalesce("from_employers", F.lit(0).cast(MONEY)).alias("from_employers"),
                    F.coalesce("payroll_unlisted", F.lit(0).cast(MONEY)).alias("payroll_unlisted"),
                    F.coalesce("n_unlisted", F.lit(0)).alias("n_unlisted"))


def currency_mix(ledger: DataFrame) -> DataFrame:
    """Per user and stored currency: rows, credits, debits and validity."""
    return (once(ledger, "currency", "amount").groupBy("user_id", "currency")
            .agg(F.count("*").alias("n"), zsum(F.col("amount") > 0).alias("credits"),
                 zsum(F.col("amount") < 0, -F.col("amount")).alias("debits"))
            .withColumn("valid", F.coalesce(F.col("currency").isin(*CURRENCIES), F.lit(False))))


def hot_account_profile(ledger: DataFrame, k: int = 20) -> DataFrame:
    """The k accounts with most rows: rows, active UTC days, share of all rows."""
    x = once(ledger, "timestamp")
    per = x.groupBy("user_id").agg(F.count("*").alias("n_rows"),
                                   F.count_distinct(utc_date("timestamp")).alias("active_days"))
    total = x.count()
    top = per.orderBy(F.desc("n_rows"), F.asc("user_id")).limit(k)
    w = Window.orderBy(F.desc("n_rows"), F.asc("user_id"))
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "user_id", "n_rows", "active_days",
                      (F.col("n_rows") / F.lit(float(max(total, 1)))).alias("share"))


def late_rows_report(ledger: DataFrame, lateness_hours: float = 72.0,
                     period_end: dt.date = add_months(PERIOD_START, PERIOD_MONTHS)) -> DataFrame:
    """Per user: rows arriving later than the allowance after their transaction
    time, the worst delay in hours, and rows loaded after the period closed."""
    x = once(ledger, "timestamp", "loaded_at").filter(F.col("timestamp").isNotNull())
    delay_us = F.unix_micros("loaded_at") - F.unix_micros("timestamp")
    end_us = epoch_seconds(period_end) * 1_000_000
    return x.groupBy("user_id").agg(
        F.count("*").alias("n_rows"),
        F.count_if(delay_us > F.lit(int(lateness_hours * 3_600_000_000))).alias("late_rows"),
        (F.max(delay_us) / F.lit(3_600_000_000.0)).alias("max_delay_hours"),
        F.count_if((F.unix_micros("loaded_at") >= end_us) & (F.unix_micros("timestamp") < end_us)).alias("after_period"))


def monthly_cashflow(ledger: DataFrame, start: dt.date = PERIOD_START, months: int = PERIOD_MONTHS) -> DataFrame:
    """Per user and UTC month: income, other credits, spend, net flow (GBP)."""
    x = once(ledger, "timestamp", "currency", "is_income", "amount").filter(
        F.coalesce(is_gbp(), F.lit(False)) & F.col("timestamp").isNotNull())
    inc = F.coalesce(F.col("is_income"), F.lit(False))
    r = x.groupBy("user_id", utc_month("timestamp").alias("month")).agg(
        zsum(inc).alias("income"), zsum(~inc & (F.col("amount") > 0)).alias("other_credits"),
        zsum(F.col("amount") < 0, -F.col("amount")).alias("spend"), F.count("*").alias("n_rows"))
    return r.select("user_id", "month", "income", "other_credits", "spend",
                    (F.col("income") + F.col("other_credits") - F.col("spend")).cast(MONEY).alias("net"),
                    "n_rows", ((F.col("month") >= F.lit(start)) &
                               (F.col("month") < F.lit(add_months(start, months)))).alias("in_period"))


def user_audit_scorecard(personas: DataFrame, ledger: DataFrame, start: dt.date = PERIOD_START,
                         months: int = PERIOD_MONTHS) -> DataFrame:
    """One row per persona: volume, income, spend and follow-up checks and how many passed."""
    rows = once(ledger, "timestamp", "is_income", "currency", "amount", "risk_flag", "source_type")
    inc = user_income(rows, start, months)
    fol = (inflow_followups(rows).groupBy("user_id")
           .agg(F.bool_and("two_to_three").alias("followups_ok")))
    r = stated(personas).join(inc, "user_id", "left").join(fol, "user_id", "left")
    n = F.coalesce(F.col("n_rows"), F.lit(0))
    total = F.coalesce(F.col("income_total"), F.lit(0).cast(MONEY))
    spend = F.coalesce(F.col("spend"), F.lit(0).cast(MONEY))
    expected = (F.col("stated") * months).cast(MONEY)
    r = r.select("user_id", ((n >= 60) & (n <= 150)).alias("volume_ok"),
                 F.when(F.col("stated").isNotNull(), within(total, expected)).alias("income_ok"),
                 F.when(total > 0, (F.lit(0.70).cast("decimal(4,2)") * total <= spend) &
                        (spend <= F.lit(0.90).cast("decimal(4,2)") * total)).alias("spend_ok"),
                 F.coalesce("followups_ok", F.lit(True)).alias("followups_ok"))
    passed = sum(F.when(F.coalesce(F.col(c), F.lit(False)), 1).otherwise(0) for c in ("volume_ok", "income_ok", "spend_ok", "followups_ok"))
    return r.withColumn("passed", passed.cast("int"))
