"""Seeded synthesis: the stated laws hold and output ignores partitioning."""

import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from ledgerloom.operators import audits, synth
from ledgerloom.sources.tables import Tables


@pytest.fixture(scope="module")
def tables(spark, data_root):
    return Tables(spark, os.path.join(data_root, "sf0.001"))


def _rows(df):
    return Counter(tuple(r) for r in df.collect())


def test_personas_laws(spark):
    ids = spark.range(40).select(F.format_string("user_%05d", "id").alias("user_id"))
    p = synth.synth_personas(ids, seed=3).cache()
    assert p.count() == 40
    assert p.filter((F.col("age") < 18) | (F.col("age") > 75)).count() == 0
    inc = F.col("income_streams.average_monthly_income_in_gbp")
    assert p.filter((inc < 2500) | (inc > 6000)).count() == 0
    std, var = F.col("income_streams.monthly_income_standard_deviation_in_gbp"), F.col(
        "income_streams.monthly_income_variance_in_percent")
    assert p.filter(F.abs(std.cast("double") / inc.cast("double") * 100 - var) > 0.1).count() == 0
    assert {r[0] for r in p.select("income_type").distinct().collect()} == set(synth.INCOME_TYPES)
    events = p.select(F.explode("income_streams.income_events_last_6_months.type")).distinct().collect()
    assert {r[0] for r in events} <= {"BACS", "FPS", "CHQ", "CASH"}
    text = " ".join(r[0] for r in p.select(F.concat_ws(" ", "notable_events", "income_estimation_challenges")).collect())
    assert "spike" in text and "look like payroll" in text and "cannot be verified" in text
    for c in p.columns:
        assert p.filter(F.col(c).isNull()).count() == 0, c


def test_partition_independence(spark, tables):
    a = synth.synth_ledger(tables.personas, tables.payer_aliases, tables.merchants, seed=11)
    b = synth.synth_ledger(tables.personas.repartition(7), tables.payer_aliases, tables.merchants.repartition(3),
                           seed=11)
    assert _rows(a) == _rows(b)
    c = synth.synth_ledger(tables.personas, tables.payer_aliases, tables.merchants, seed=12)
    assert _rows(a) != _rows(c)


def test_ledger_laws(spark, tables):
    led = synth.synth_ledger(tables.personas, tables.payer_aliases, tables.merchants, seed=5).cache()
    assert led.count() == led.select("user_id", "txn_seq").distinct().count()
    assert audits.check_transactions(led).count() == 0
    ids = led.select("user_id").distinct()
    assert audits.volume_check(ids, led).filter(~F.col("in_band")).count() == 0
    assert audits.spend_ratio(led).filter(~F.col("in_band")).count() == 0
    assert audits.inflow_followups(led).filter(~F.col("two_to_three")).count() == 0
    rec = audits.income_reconciliation(tables.personas.join(ids, "user_id", "left_semi"), led)
    assert rec.filter(~F.col("within")).count() == 0
    assert led.filter(F.length("description_raw") > 64).count() == 0
    assert led.filter(F.col("description_raw") != F.upper("description_raw")).count() == 0


def test_inject_risk_laws(spark, tables):
    base = tables.ledger.dropDuplicates(["user_id", "txn_seq"])
    out = synth.inject_risk(tables.ledger, seed=2).cache()
    added = out.filter("injected")
    assert out.filter(~F.col("injected")).count() == base.count()
    assert out.count() == out.select("user_id", "txn_seq").distinct().count()
    assert added.groupBy("user_id").count().filter("count > 15").count() == 0
    assert added.filter(F.coalesce(F.col("is_income"), F.lit(False))).count() == 0
    lo, hi = "2025-01-01 00:00:00", "2025-07-01 00:00:00"
    assert added.filter((F.col("timestamp") < F.to_timestamp(F.lit(lo))) |
                        (F.col("timestamp") >= F.to_timestamp(F.lit(hi)))).count() == 0
    inc = base.groupBy("user_id").agg(F.sum(F.when(F.col("is_income"), F.col("amount"))).alias("inc"))
    deb = added.filter("amount < 0").groupBy("user_id").agg((-F.sum("amount")).alias("deb"))
    assert deb.join(inc, "user_id").filter(F.col("deb") > F.col("inc") * 0.10).count() == 0
    f = audits.followup_counts(audits.suspicious_inflows(added), audits.onward_debits(added))
    assert f.filter((F.col("n_followups") < 2) | (F.col("n_followups") > 3)).count() == 0


def test_noise_laws(spark, tables):
    out = synth.noise_descriptions(tables.ledger, tables.payer_aliases, seed=4).cache()
    assert out.count() == tables.ledger.count()
    assert out.filter((F.length("description_raw_new") == 0) | (F.length("description_raw_new") > 64) |
                      (F.col("description_raw_new") != F.upper("description_raw_new"))).count() == 0


def test_monthly_income_follows_stated_deviation(spark):
    people = synth.synth_personas(spark.range(40).select(F.format_string("user_%05d", "id").alias("user_id")), seed=3)
    streams = F.col("income_streams").withField("average_monthly_income_gbp", F.lit(None).cast("decimal(18,2)")) \
        .withField("monthly_income_std_dev_gbp", F.lit(None).cast("decimal(18,2)"))
    people = people.withColumn("income_streams", streams)
    months = synth.synth_income(people, seed=3).groupBy("user_id", F.month("timestamp")).agg(F.sum("amount").alias("m"))
    ratio = (months.groupBy("user_id").agg(F.stddev_samp("m").alias("std"), F.count("*").alias("n")).join(people, "user_id")
             .select("n", (F.col("std") / F.col("income_streams.monthly_income_standard_deviation_in_gbp")).alias("r")))
    assert all(r["n"] == 6 and 0.93 < r["r"] < 1.07 for r in ratio.collect())


def test_many_merchants_are_all_numbered(spark):
    many = spark.range(10_001).select(F.concat(F.lit("SHOP"), "id").alias("counterparty"), F.lit("Shop").alias("merchant_name"),
                                      F.lit("5411").alias("mcc"), F.lit("groceries").alias("category"))
    rows = spark.range(10_001).select(F.col("id").alias("draw"))
    picked = synth._with_merchant(rows, many, False, F.col("draw"))
    assert picked.select("__merchant.cp").distinct().count() == 10_001


def test_small_incomes_get_scenarios_within_budget(spark):
    rows = [(f"user_{i:05d}", 0, f"{a:.2f}", True) for i, a in enumerate((0.5, 0.9, 1.25, 7, 20, 99))]
    led = spark.createDataFrame(rows, "user_id string, txn_seq long, amount string, is_income boolean").withColumns(
        {"amount": F.col("amount").cast("decimal(18,2)"), "timestamp": F.lit("2025-01-05").cast("timestamp"),
         **{c: F.lit(None).cast("string") for c in ("risk_flag", "source_type", "merchant_name", "mcc")}})
    spent = {r[0]: r[1] for r in synth.inject_risk(led, seed=2).filter("injected and amount < 0").groupBy("user_id")
             .agg(-F.sum("amount")).collect()}
    assert len(spent) == 5 and all(float(spent[u]) <= float(a) * 0.1 for u, _, a, _ in rows if u in spent)


@pytest.mark.parametrize("step", [8, 24])
def test_any_ids_cover_all_income_types_and_edge_cases(spark, step):
    ids = spark.range(0, 40 * step, step).select(F.format_string("user_%05d", "id").alias("user_id"))
    people = synth.synth_personas(ids.unionAll(ids), seed=3)
    assert people.count() == 40
    assert people.select("income_type").distinct().count() == 8
    assert people.select(F.regexp_replace(F.element_at("notable_events", 1), "[0-9]+", "")).distinct().count() == 3
    few = synth.synth_personas(ids.orderBy(F.desc("user_id")).limit(8), seed=3)
    assert few.select("income_type").distinct().count() == 8


def test_tiny_incomes_are_spent_in_whole_pence(spark):
    amounts = {f"u{p}": p for p in (1, 3, 5, 10, 11, 60, 99, 250, 300_000)}
    income = spark.createDataFrame([(u, 0, f"{p / 100:.2f}") for u, p in amounts.items()], "user_id string, txn_seq long, amount string")
    spent = synth.synth_spending(None, income.withColumn("amount", F.col("amount").cast("decimal(18,2)")), seed=5)
    debits = spent.filter("transaction_type = 'DEBIT'")
    assert debits.filter("amount >= 0").isEmpty()
    found = {r[0]: int(-r[1] * 100) for r in debits.groupBy("user_id").agg(F.sum("amount")).collect()}
    assert all(0.72 * amounts[u] <= p <= 0.80 * amounts[u] for u, p in found.items())
    assert set(found) == set(amounts) - {"u1", "u3"}


def test_the_ledger_works_out_each_history_once(spark, tables):
    out = synth.synth_ledger(tables.personas, tables.payer_aliases, tables.merchants, seed=5)
    plan = out._jdf.queryExecution().optimizedPlan().toString()
    assert "personas.parquet" not in plan and "income_streams" not in plan
