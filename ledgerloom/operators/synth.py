"""Seeded synthesis of labelled personas and ledgers, with no model.

Every random choice is an MD5 draw of (seed, key, purpose) (see
``functions.draws``), so a row depends only on the seed and its inputs and
is the same at any partition count. Money is split in integer pence with the
remainder on the last row, so totals are exact.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.columns import with_evaluated
from ..functions.draws import between, draw_u32, pick, uniform
from ..functions.matching import longest_contained
from ..functions.sizing import broadcast_if_small
from ..functions.period import PERIOD_MONTHS, PERIOD_START, add_months, epoch_seconds
from ..functions.text import no_space_upper
from ..llm.storage import saved
from .labels import resolve_payer_aliases
from .ledger import MONEY, once

INCOME_TYPES = ("gig", "freelance", "multi-source", "self-employed", "seasonal", "bonus", "cash-heavy", "blended")

# Occupation titles per income type; each title contains a keyword of its type.
OCCUPATIONS = {
    "gig": ["Delivery Driver", "Parcel Courier", "Warehouse App Shifts"],
    "freelance": ["Freelance Copywriter", "Contract Web Developer"],
    "multi-source": ["Private Tutor", "Market Stall Trader", "Care Assistant"],
    "self-employed": ["Self-employed Plumber", "Mobile Hairdresser", "Window Cleaner"],
    "seasonal": ["Seasonal Fruit Picker", "Festival Crew", "Christmas Retail Temp"],
    "bonus": ["Sales Executive", "Estate Agent", "Recruitment Consultant"],
    "cash-heavy": ["Barber", "Kitchen Porter", "Car Wash Attendant"],
    "blended": ["Bank Nurse", "Supply Teacher", "Agency Support Worker"],
}
# Income source type and payment cadence per income type.
SOURCE_OF_TYPE = {"gig": "platform", "freelance": "agency", "multi-source": "tuition", "self-employed": "cheque",
                  "seasonal": "agency", "bonus": "agency", "cash-heavy": "cash_deposit", "blended": "agency"}
CADENCE_OF_TYPE = {"gig": "irregular", "freelance": "monthly", "multi-source": "weekly", "self-employed": "fortnightly",
                   "seasonal": "irregular", "bonus": "monthly", "cash-heavy": "weekly", "blended": "fortnightly"}

FIRST_NAMES = ["Amara", "Ben", "Chloé", "Dev", "Eilidh", "Farid", "Grace", "Hamza", "Isla", "Jonah", "Kavya", "Liam",
               "Maya", "Niall", "Olu", "Priya", "Rhys", "Siân", "Tariq", "Una", "Wren", "Yusuf", "Zara"]
SURNAMES = ["Adeyemi", "Brennan", "Castell", "Dunmore", "Ellery", "Fairlie", "Gorman", "Hadley", "Ingleby", "Jarvis",
            "Kaur", "Lindqvist", "Mensah", "Nowak", "O'Rourke", "Pryce", "Quayle", "Rathbone", "Sowerby", "Thorne"]
TOWNS = ["Leeds", "Bristol", "Glasgow", "Cardiff", "Leicester", "Norwich", "Hull", "Derby", "Coventry", "London",
         "Manchester", "Belfast"]
GENDERS = ["Female", "Male", "Non-binary", "Prefer not to say"]
ETHNICITIES = ["White British", "British Pakistani", "Black British African", "British Indian", "Mixed",
               "White Polish", "British Chinese", "Black British Caribbean"]
PAYERS = ["Northgate Staffing", "Harbour Care Group", "Ridgeway Logistics", "Fenwick Academy Trust", "Copperleaf Temps"]
EDGE_CASES = ["One-off spike: a £{x} bonus in March lifted one month well above the usual",
              "Peer transfers from a relative are labelled like wages and look like payroll",
              "One payer cannot be verified: the reference changes and no employer record matches"]
EVENT_TYPES = ["BACS", "FPS", "CHQ", "CASH"]
BILLS = [("Council Tax", "CITY COUNCIL TAX"), ("Energy", "BRIGHTGRID ENERGY"), ("Mobile", "LINKUP MOBILE"),
         ("Insurance", "SAFEHOME INSURE"), ("Water", "WATERWAYS UTIL")]
# Card merchants used when no merchant table is given: (counterparty, name, mcc).
DEFAULT_MERCHANTS = [("FRESHWAYS", "Freshways Market", "5411"), ("TOLLGATEFUEL", "Tollgate Fuel", "5541"),
                     ("NOODLEYARD", "Noodle Yard", "5812"), ("THREADLINE", "Threadline Clothing", "5651"),
                     ("CITYBUS", "CityBus Travel", "4131"), ("PILLBOX", "Pillbox Pharmacy", "5912")]
DEFAULT_GAMBLING = [("LUCKYSPIN", "LuckySpin Bet", "7995")]

DAY_US = 86_400_000_000
HOUR_US = 3_600_000_000


def _lit_array(values) -> Column:
    return F.array(*[F.lit(v) for v in values])


def _period_us(start: dt.date, months: int) -> tuple[int, int]:
    return epoch_seconds(start) * 1_000_000, epoch_seconds(add_months(start, months)) * 1_000_000


def stated_income() -> Column:
    return F.coalesce(F.col("income_streams.average_monthly_income_in_gbp"),
                      F.col("income_streams.average_monthly_income_gbp"))


def quiet_day(seed, user: Column) -> Column:
    """First day of the user's quiet week (no ordinary card, cash or transfer
    spending), where an injected suspicious inflow and its follow-ups sit."""
    return between(seed, 10, 160, user, "quiet")


# --- personas --------------------------------------------------------------

def synth_personas(ids: DataFrame, seed: int = 7) -> DataFrame:
    """Nested personas for the given user ids (column ``user_id``).

    Distinct ids are numbered, and income types rotate with the number, so any
    eight ids cover all eight types; the three required edge cases rotate the
    same way. Everything else is drawn per id.
    """
    u, num = F.col("user_id"), F.col("__number")
    itype = F.element_at(_lit_array(INCOME_TYPES), (F.pmod(num, F.lit(8)) + 1).cast("int"))
    occ_map = F.create_map(*[x for t in INCOME_TYPES for x in (F.lit(t), _lit_array(OCCUPATIONS[t]))])
    occs = occ_map[itype]
    first_occ = F.element_at(occs, (F.pmod(draw_u32(seed, u, "occ"), F.size(occs)) + 1).cast("int"))
    mean_p = (F.lit(250000) + F.pmod(draw_u32(seed, u, "mean"), F.lit(350001))).cast("long")
    mean = (mean_p / 100).cast(MONEY)
    cv = F.lit(5.0) + uniform(seed, u, "cv") * 30.0
    std = (mean * cv / 100).cast(MONEY)
    var_pct = F.round(std.cast("double") / mean.cast("double") * 100, 2)
    src = F.create_map(*[x for t in INCOME_TYPES for x in (F.lit(t), F.lit(SOURCE_OF_TYPE[t]))])[itype]
    payer = pick(seed, PAYERS, u, "payer")
    town = pick(seed, TOWNS, u, "town")
    events = F.transform(F.sequence(F.lit(0), F.lit(5)), lambda i: F.struct(
        F.date_add(F.lit(PERIOD_START), (i * 30 + between(seed, 0, 20, u, "evd", i))).alias("date"),
        (mean * (F.lit(0.8) + uniform(seed, u, "eva", i) * 0.4)).cast(MONEY).alias("amount"),
        F.element_at(_lit_array(EVENT_TYPES), (F.pmod(draw_u32(seed, u, "evt", i), F.lit(4)) + 1).cast("int")).alias("type"),
        payer.alias("source")))
    edge = F.element_at(_lit_array(EDGE_CASES), (F.pmod(num, F.lit(3)) + 1).cast("int"))
    edge = F.replace(edge, F.lit("{x}"), (mean_p / 100 * 2).cast("long").cast("string"))
    freq = F.create_map(*[x for t in INCOME_TYPES for x in (F.lit(t), F.lit(CADENCE_OF_TYPE[t]))])[itype]
    streams = F.struct(
        F.array(payer).alias("formal_sources"),
        F.when(itype.isin("multi-source", "cash-heavy"), F.array(F.lit("Cash jobs"))).otherwise(F.array().cast("array<string>")).alias("informal_sources"),
        F.when(F.pmod(num, F.lit(5)) == 0, F.array(F.lit("Child Benefit"))).otherwise(F.array().cast("array<string>")).alias("government_support"),
        F.array(F.concat(payer, F.lit(" - "), town)).alias("employers_last_6_months"),
        freq.alias("payment_frequency"),
        mean.alias("average_monthly_income_in_gbp"), var_pct.alias("monthly_income_variance_in_percent"),
        std.alias("monthly_income_standard_deviation_in_gbp"), events.alias("income_events_last_6_months"))
    expense = F.struct(F.array(F.lit("groceries"), F.lit("transport"), F.lit("takeaway")).alias("spend_categories"),
                       F.array(F.lit("rent"), F.lit("council tax"), F.lit("mobile")).alias("regular_obligations"),
                       F.array(F.lit("occasional overdraft")).alias("financial_stress_signals"))
    name = F.concat(pick(seed, FIRST_NAMES, u, "fn"), F.lit(" "), pick(seed, SURNAMES, u, "sn"))
    age = between(seed, 18, 75, u, "age")
    summary = F.concat(F.lit("Works as "), first_occ, F.lit(" around "), town, F.lit(", a "), itype,
                       F.lit(" earner paid mostly by "), src, F.lit(" with "), freq, F.lit(" payments."))
    return _numbered(ids.select("user_id").distinct(), "user_id").select(
        "user_id", name.alias("full_name"), age.alias("age"), pick(seed, GENDERS, u, "g").alias("gender"),
        town.alias("location"), pick(seed, ETHNICITIES, u, "e").alias("ethnicity"),
        F.array(first_occ).alias("occupations"), summary.alias("persona_summary"), streams.alias("income_streams"),
        expense.alias("expense_behavior"), F.array(edge).alias("notable_events"),
        F.array(edge).alias("income_estimation_challenges"), itype.alias("income_type"))


# --- income ----------------------------------------------------------------

USERS_PER_TASK = 5_000


def _dealt(rows: DataFrame, users: int) -> DataFrame:
    """``rows`` dealt to tasks by user: each small row becomes a history, so its own size says little about the work."""
    tasks = max(rows.sparkSession.sparkContext.defaultParallelism, -(-users // USERS_PER_TASK))
    return rows.repartition(tasks, "user_id")


def one_persona_per_user(personas: DataFrame) -> DataFrame:
    """Personas with a positive stated income, one per user_id (smallest full_name row)."""
    p = personas.withColumn("stated", stated_income()).filter(F.col("stated") > 0)
    p = _dealt(p, personas.count())
    spread = F.coalesce(F.col("income_streams.monthly_income_standard_deviation_in_gbp"),
                        F.col("income_streams.monthly_income_std_dev_gbp"))
    m = p.groupBy("user_id").agg(F.min(F.struct(F.col("full_name"), F.col("stated"), F.to_json(F.col("occupations")).alias("o"),
                                                spread.alias("spread"))).alias("m"))
    return m.select("user_id", F.col("m.stated").alias("stated"), F.col("m.o").alias("occupations_json"),
                    F.col("m.spread").alias("stated_spread"))


def _split_pence(df: DataFrame, group: list[str], total_pence: Column, weight: Column, out: str) -> DataFrame:
    """Split a per-group total in pence over the group's rows by weight: every
    row gets at least one penny, the remainder goes to the last row (txn_seq order)."""
    w = Window.partitionBy(*group)
    wo = Window.partitionBy(*group).orderBy("txn_seq")
    x = df.withColumn("__w", weight).withColumn("__tot", total_pence.cast("long"))
    x = x.withColumn("__n", F.count("*").over(w)).withColumn("__sw", F.sum("__w").over(w))
    share = (F.lit(1) + F.floor((F.col("__tot") - F.col("__n")) * F.col("__w") / F.col("__sw"))).cast("long")
    x = x.withColumn("__p", F.greatest(share, F.lit(1)))
    x = x.withColumn("__last", F.row_number().over(wo.orderBy(F.desc("txn_seq"))) == 1)
    x = x.withColumn("__rest", F.sum(F.when(~F.col("__last"), F.col("__p")).otherwise(0)).over(w))
    pence = F.when(F.col("__last"), F.col("__tot") - F.col("__rest")).otherwise(F.col("__p"))
    x = x.withColumn(out, (pence / 100).cast(MONEY))
    return x.drop("__w", "__tot", "__n", "__sw", "__p", "__last", "__rest")


def synth_income(personas: DataFrame, seed: int = 7, start: dt.date = PERIOD_START,
                 months: int = PERIOD_MONTHS) -> DataFrame:
    """Income credits per persona on its cadence, totalling 95-105% of the
    stated monthly income x months (inside the ±15% rule). Monthly sums vary by
    the stated standard deviation; without one, months are alike. No month
    falls below a twentieth of the mean, so an extreme deviation is not reached."""
    p = one_persona_per_user(personas)
    u = F.col("user_id")
    itype = F.element_at(_lit_array(INCOME_TYPES),
                         (F.pmod(F.coalesce(F.regexp_extract(u, r"(\d+)$", 1).try_cast("long"),
                                            draw_u32(seed, u, "num")), F.lit(8)) + 1).cast("int"))
    cadence = F.create_map(*[x for t in INCOME_TYPES for x in (F.lit(t), F.lit(CADENCE_OF_TYPE[t]))])[itype]
    src = F.create_map(*[x for t in INCOME_TYPES for x in (F.lit(t), F.lit(SOURCE_OF_TYPE[t]))])[itype]
    n = (F.when(cadence == "weekly", 25).when(cadence == "fortnightly", 12).when(cadence == "monthly", 6)
         .otherwise(between(seed, 18, 28, u, "npay")))
    total = F.floor(F.col("stated") * 100 * months * (F.lit(0.95) + uniform(seed, u, "tot") * 0.10))
    draws = F.transform(F.sequence(F.lit(0), F.lit(months - 1)), lambda i: uniform(seed, u, "month", i))
    p = p.select("user_id", "stated", itype.alias("income_type"), src.alias("source_type"),
                 total.cast("long").alias("total_pence"), draws.alias("draws"),
                 (F.coalesce("stated_spread", F.lit(0)).cast("double") / F.col("stated").cast("double")).alias("spread"))
    mean = F.aggregate("draws", F.lit(0.0), lambda a, x: a + x) / months
    p = p.withColumn("mean", mean)
    squares = F.aggregate("draws", F.lit(0.0), lambda a, x: a + (x - F.col("mean")) * (x - F.col("mean")))
    p = p.withColumn("dev", F.sqrt(squares / max(months - 1, 1)))
    p = p.withColumn("n", F.least(n.cast("long"), F.col("total_pence")))
    x = p.withColumn("txn_seq", F.explode(F.sequence(F.lit(0).cast("long"), F.col("n") - 1)))
    # Payments are dealt evenly to the months, and evenly to the days of each month.
    x = x.withColumn("month", F.floor(F.col("txn_seq") * months / F.col("n")).cast("int"))
    starts = _lit_array([epoch_seconds(add_months(start, i)) * 1_000_000 for i in range(months + 1)])
    first, after = (F.ceil((F.col("month") + k) * F.col("n") / months) for k in (0, 1))
    begin, end = (F.element_at(starts, F.col("month") + k) for k in (1, 2))
    slot = (end - begin) / (after - first)
    us = begin + F.floor((F.col("txn_seq") - first + uniform(seed, u, "t", F.col("txn_seq")) * 0.8) * slot)
    x = x.withColumn("timestamp", F.timestamp_micros(us.cast("long")))
    x = x.withColumn("own", F.lit(0.6) + uniform(seed, u, "w", F.col("txn_seq")))
    z = F.when(F.col("dev") > 0, (F.element_at("draws", F.col("month") + 1) - F.col("mean")) / F.col("dev")).otherwise(0.0)
    x = x.withColumn("weight", F.greatest(F.lit(0.05), F.lit(1.0) + F.col("spread") * z) * F.col("own")
                     / F.sum("own").over(Window.partitionBy("user_id", "month")))
    x = _split_pence(x, ["user_id"], F.col("total_pence"), F.col("weight"), "amount")
    return x.select("user_id", "txn_seq", "timestamp", "amount", "source_type", F.lit(True).alias("is_income"),
                    F.lit("CREDIT").alias("transaction_type"), F.lit("GBP").alias("currency"), "income_type")


# --- spending --------------------------------------------------------------

def _numbered(rows: DataFrame, key: str) -> DataFrame:
    """``rows`` with __number (from 0, without gaps), by ``key`` alone. Numbered in buckets, so that no task sorts them all."""
    m = rows.withColumn("__bucket", F.pmod(F.xxhash64(key), F.lit(1024)))
    before = Window.orderBy("__bucket").rowsBetween(Window.unboundedPreceding, -1)  # over 1,024 rows at most
    offsets = m.groupBy("__bucket").count().select("__bucket", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("__offset"))
    place = F.row_number().over(Window.partitionBy("__bucket").orderBy(key))
    return (m.withColumn("__place", place).join(offsets, "__bucket")
            .select(*rows.columns, (F.col("__offset") + F.col("__place") - 1).alias("__number")))


def _numbered_merchants(merchants: DataFrame) -> DataFrame:
    """__number and __merchant for every row."""
    return _numbered(merchants.select("counterparty", F.struct(
        F.col("counterparty").alias("cp"), F.col("merchant_name").alias("name"), "mcc").alias("__merchant")), "counterparty")


def _with_merchant(rows: DataFrame, merchants: DataFrame | None, gambling: bool, draw: Column) -> DataFrame:
    """Add __merchant (cp, name, mcc) to ``rows``: the one that ``draw`` picks, null where it is null."""
    found = None
    if merchants is not None:
        found = merchants.filter((F.col("category") == "gambling") if gambling else (F.col("category") != "gambling"))
    if found is None or found.isEmpty():
        found = rows.sparkSession.createDataFrame(DEFAULT_GAMBLING if gambling else DEFAULT_MERCHANTS,
                                                  "counterparty string, merchant_name string, mcc string")
    numbered = broadcast_if_small(_numbered_merchants(found))
    return rows.withColumn("__number", F.pmod(draw, F.lit(found.count()))).join(numbered, "__number", "left").drop("__number")


SPEND_SEQ0 = 1000


def synth_spending(personas: DataFrame, income: DataFrame, seed: int = 7, merchants: DataFrame | None = None,
                   start: dt.date = PERIOD_START, months: int = PERIOD_MONTHS) -> DataFrame:
    """Bills, card spend, cash, transfers, refunds and one big purchase per
    user, with debits totalling 73-79% of the user's income rows.

    Tiny incomes get a whole number of pence within 72-80%, in no more debits
    than that; where no such number exists there are no debits."""
    lo_us, hi_us = _period_us(start, months)
    users = income.select("user_id").distinct().count()
    tot = _dealt(income.select("user_id", "amount"), users).groupBy("user_id").agg(F.sum("amount").alias("income_total"), F.count("*").alias("n_income"))
    u = F.col("user_id")
    n_bills = between(seed, 2, 4, u, "bills")
    n_free = between(seed, 30, 95, u, "nfree")
    n_free = F.least(n_free, F.lit(133) - F.col("n_income") - n_bills * months)
    x = tot.select("user_id", "income_total", "n_income", n_bills.alias("n_bills"),
                   F.greatest(n_free, F.lit(60) - F.col("n_income") - n_bills * months + 2, F.lit(3)).alias("n_free"))
    # What is drawn once per user is worked out before the user becomes many rows.
    share = F.lit(0.73) + uniform(seed, u, "share") * 0.06
    pence = (F.col("income_total") * 100).cast("long")
    x = with_evaluated(x, "drawn", F.floor(pence * share).cast("long"))
    drawn, least = F.col("drawn"), F.ceil(pence * 72 / F.lit(100).cast("decimal(3,0)")).cast("long")
    x = x.withColumn("spend_pence", F.when(drawn >= least, drawn).when(least * 100 <= pence * 80, least).otherwise(0))
    x = x.withColumn("quiet_us", quiet_day(seed, u).cast("long") * DAY_US)
    x = x.withColumn("n_rows", F.col("n_bills") * months + F.col("n_free"))
    x = x.withColumn("i", F.explode(F.sequence(F.lit(0), F.col("n_rows") - 1)))
    i = F.col("i")
    bill = i < F.col("n_bills") * months
    j = i - F.col("n_bills") * months
    x = with_evaluated(x, "r", F.when(j > 2, uniform(seed, u, "kind", i)))
    r = F.col("r")
    kind = (F.when(bill, "dd").when(j < 2, "refund").when(j == 2, "big").when(r < 0.6, "pos")
            .when(r < 0.8, "atm").otherwise("p2p"))
    x = x.withColumn("kind", kind).withColumn("txn_seq", (F.lit(SPEND_SEQ0) + i).cast("long"))
    # bills: one per month on a fixed day; others spread over the period, skipping the quiet week
    b = F.pmod(i, F.col("n_bills"))
    month = F.floor(i / F.col("n_bills"))
    bill_day = between(seed, 1, 27, u, "billday", b)
    bill_date = F.date_add(F.add_months(F.lit(start), month.cast("int")), bill_day - 1)
    bill_us = F.unix_date(bill_date).cast("long") * DAY_US + 9 * HOUR_US
    free_span = hi_us - lo_us - 7 * DAY_US
    x = with_evaluated(x, "t", F.when(~bill, F.floor(uniform(seed, u, "t", i) * free_span).cast("long")))
    t = F.col("t") + F.when(F.col("t") >= F.col("quiet_us"), 7 * DAY_US).otherwise(0) + F.lit(lo_us)
    x = x.withColumn("timestamp", F.timestamp_micros(F.when(bill, bill_us).otherwise(t)))
    before = F.when(bill, i).otherwise(i - 2)  # debits of the user before this one; two rows after the bills are refunds
    debits = x.filter((F.col("kind") != "refund") & (before < F.col("spend_pence")))
    weight = (F.when(F.col("kind") == "dd", 3.0).when(F.col("kind") == "big", 12.0)
              .when(F.col("kind") == "pos", 1.0).otherwise(1.5)) * (F.lit(0.5) + uniform(seed, u, "w", i))
    debits = _split_pence(debits, ["user_id"], F.col("spend_pence"), weight, "value")
    refunds = x.filter(F.col("kind") == "refund").withColumn(
        "value", F.greatest((F.col("income_total") * 0.004).cast(MONEY), F.lit(0.01).cast(MONEY)))
    y = debits.unionByName(refunds)
    card = F.col("kind").isin("pos", "big", "refund")
    y = _with_merchant(y, merchants, False, F.when(card, draw_u32(seed, u, "m", i)))
    pick_m = F.col("__merchant")
    bills = F.array(*[F.lit(n) for _, n in BILLS])
    src = F.when(F.col("kind") == "big", "pos").otherwise(F.col("kind"))
    return y.select(
        "user_id", "txn_seq", "timestamp",
        F.when(F.col("kind") == "refund", F.col("value")).otherwise(-F.col("value")).cast(MONEY).alias("amount"),
        src.alias("source_type"),
        F.when(card, pick_m["name"]).alias("merchant_name"), F.when(card, pick_m["mcc"]).alias("mcc"),
        F.when(card, pick_m["cp"]).when(F.col("kind") == "dd", F.element_at(bills, (b + 1).cast("int")))
        .alias("counterparty"),
        F.lit(False).alias("is_income"),
        F.when(F.col("kind") == "refund", "CREDIT").otherwise("DEBIT").alias("transaction_type"),
        F.lit("GBP").alias("currency"))


# --- risk scenarios --------------------------------------------------------

DEFAULT_RATES = {"suspicious": 1.0, "loop": 1.0, "gambling": 1.0, "fee": 1.0, "bounced": 1.0, "lookalike": 1.0}

# Added rows per scenario: (scenario, slot, kind). Slots give stable txn_seq offsets.
SCENARIO_ROWS = [("suspicious", 0, "inflow"), ("suspicious", 1, "follow"), ("suspicious", 2, "follow"),
                 ("suspicious", 3, "follow"), ("loop", 4, "loop_in"), ("loop", 5, "loop_out"),
                 ("gambling", 6, "bet"), ("gambling", 7, "bet"), ("fee", 8, "fee"), ("bounced", 9, "bounced"),
                 ("lookalike", 10, "gift")]


def inject_risk(ledger: DataFrame, seed: int = 7, rates: dict | None = None, merchants: DataFrame | None = None,
                start: dt.date = PERIOD_START, months: int = PERIOD_MONTHS, min_income: float = 0.90) -> DataFrame:
    """The ledger rows (once per key) plus labelled risk scenarios per user.

    Scenario sizes scale with the user's income (sum of is_income amounts) so
    added debits stay under 10% of it; users whose 10% cannot hold a penny for
    each of them (income below ``min_income``) get none. A
    suspicious inflow sits at the start of the user's quiet week with 2-3
    follow-up debits 24-120 h later; a loop pairs a transfer in with one out
    1-48 h later of 97-100% of its size. Added keys start above the user's
    largest txn_seq.
    """
    rates = {**DEFAULT_RATES, **(rates or {})}
    lo_us, hi_us = _period_us(start, months)
    base = once(ledger)
    per = base.groupBy("user_id").agg(
        F.coalesce(F.sum(F.when(F.col("is_income"), F.col("amount"))), F.lit(0)).alias("income"),
        F.max("txn_seq").alias("max_seq")).filter(F.col("income") >= min_income)
    rows = F.array(*[F.struct(F.lit(s).alias("scenario"), F.lit(k).alias("slot"), F.lit(kind).alias("kind"))
                     for s, k, kind in SCENARIO_ROWS])
    x = per.select("user_id", "income", "max_seq", F.explode(rows).alias("r")).select("user_id", "income", "max_seq", "r.*")
    u = F.col("user_id")
    rate = F.create_map(*[v for s, r in rates.items() for v in (F.lit(s), F.lit(float(r)))])[F.col("scenario")]
    x = x.filter(uniform(seed, u, "rate", F.col("scenario")) < rate)
    n_follow = between(seed, 2, 3, u, "nfollow")
    x = x.filter(~((F.col("kind") == "follow") & (F.col("slot") > n_follow)))
    inc = F.col("income")
    q0 = F.lit(lo_us) + quiet_day(seed, u).cast("long") * DAY_US + 2 * HOUR_US
    t_in = q0
    t_follow = q0 + 24 * HOUR_US + (F.col("slot") - 1) * 30 * HOUR_US + between(seed, 0, 5, u, "fh", F.col("slot")) * HOUR_US
    outside = F.lit(lo_us) + F.floor(uniform(seed, u, "ot", F.col("slot")) * (quiet_day(seed, u).cast("long") * DAY_US - 2 * DAY_US))
    gap_h = between(seed, 1, 47, u, "loopgap")
    t = (F.when(F.col("kind") == "inflow", t_in).when(F.col("kind") == "follow", t_follow)
         .when(F.col("kind") == "loop_out", F.lit(lo_us) + F.floor(uniform(seed, u, "ot", F.lit(4)) * (quiet_day(seed, u).cast("long") * DAY_US - 2 * DAY_US)) + gap_h * HOUR_US)
         .otherwise(outside))
    susp = (inc * 0.02).cast(MONEY)
    loop = (inc * 0.02).cast(MONEY)
    amount = (F.when(F.col("kind") == "inflow", susp)
              .when(F.col("kind") == "follow", -(susp / 3).cast(MONEY))
              .when(F.col("kind") == "loop_in", loop)
              .when(F.col("kind") == "loop_out", -F.when(loop < 1, loop).otherwise((loop * (F.lit(0.97) + uniform(seed, u, "lp") * 0.03)).cast(MONEY)))
              .when(F.col("kind") == "bet", -(inc * 0.005).cast(MONEY))
              .when(F.col("kind") == "fee", -F.least((inc * 0.001).cast(MONEY), F.lit(25).cast(MONEY)))
              .when(F.col("kind") == "bounced", -F.least((inc * 0.001).cast(MONEY), F.lit(25).cast(MONEY)))
              .otherwise((inc * 0.005).cast(MONEY)))
    amount = F.when(amount > 0, F.greatest(amount, F.lit(0.01).cast(MONEY))).otherwise(F.least(amount, F.lit(-0.01).cast(MONEY)))
    susp_flag = F.when(uniform(seed, u, "sflag") < 0.5, "unexplained inflow").otherwise("fraud_like")
    flag = (F.when(F.col("kind") == "inflow", susp_flag).when(F.col("kind").isin("loop_in", "loop_out"), "synthetic_loop")
            .when(F.col("kind") == "bet", "gambling").when(F.col("kind") == "fee", "overdraft_fee")
            .when(F.col("kind") == "bounced", "bounced_dd"))
    follow_src = F.element_at(F.array(F.lit("atm"), F.lit("pos"), F.lit("p2p")),
                              (F.pmod(draw_u32(seed, u, "fsrc", F.col("slot")), F.lit(3)) + 1).cast("int"))
    src = (F.when(F.col("kind") == "inflow", F.when(susp_flag == "fraud_like", "fraud_like").otherwise("p2p"))
           .when(F.col("kind") == "follow", follow_src).when(F.col("kind").isin("loop_in", "loop_out", "gift"), "p2p")
           .when(F.col("kind") == "bet", "pos").otherwise("dd"))
    x = _with_merchant(x, merchants, True, F.when(F.col("kind") == "bet", draw_u32(seed, u, "gm")))
    gm = F.col("__merchant")
    added = x.select("user_id", (F.col("max_seq") + 1 + F.col("slot")).cast("long").alias("txn_seq"),
                     F.timestamp_micros(F.least(t.cast("long"), F.lit(hi_us - 1))).alias("timestamp"),
                     amount.alias("amount"), flag.alias("risk_flag"), src.alias("source_type"),
                     F.when(F.col("kind") == "bet", gm["name"]).when(
                         (F.col("kind") == "follow") & (follow_src == "pos"), F.lit("Corner Shop Express")).alias("merchant_name"),
                     F.when(F.col("kind") == "bet", gm["mcc"]).when(
                         (F.col("kind") == "follow") & (follow_src == "pos"), F.lit("5499")).alias("mcc"),
                     F.col("kind"), F.lit(False).alias("is_income"), F.lit(True).alias("injected"))
    added = added.withColumn("transaction_type", F.when(F.col("amount") > 0, "CREDIT").otherwise("DEBIT")) \
        .withColumn("currency", F.lit("GBP"))
    kept = base.withColumn("injected", F.lit(False)).withColumn("kind", F.lit(None).cast("string"))
    return kept.unionByName(added, allowMissingColumns=True)


# --- descriptions ----------------------------------------------------------

RAIL_WORDS = {"platform": "FPS CREDIT", "agency": "BACS", "tuition": "FPS", "govt": "BGC", "cheque": "CHQ DEP",
              "cash_deposit": "CASH DEP", "p2p": "TFR", "fraud_like": "FPS CREDIT", "refund": "REFUND",
              "dd": "DD", "pos": "POS", "atm": "ATM"}


def payer_spellings(aliases: DataFrame) -> DataFrame:
    """Per root payer name, its alias spellings (cyclic chains left out)."""
    roots = resolve_payer_aliases(aliases).filter(~F.col("cyclic"))
    return roots.groupBy("root").agg(F.array_sort(F.collect_set("alias")).alias("spellings"))


def noise_descriptions(ledger: DataFrame, aliases: DataFrame, seed: int = 7, max_len: int = 64) -> DataFrame:
    """Bank-style raw text from each row's clean description.

    The payer is the longest root payer name contained in the clean text; the
    raw text uses one of its alias spellings (sometimes cut to a prefix of at
    least 6 characters, sometimes without spaces), a rail word before or
    after, and a reference code from the row's key, all upper case.
    """
    return with_noisy_text(ledger, aliases, seed, max_len).select("user_id", "txn_seq", "description_raw_new")


def with_noisy_text(ledger: DataFrame, aliases: DataFrame, seed: int = 7, max_len: int = 64) -> DataFrame:
    """``ledger`` with the text of :func:`noise_descriptions` as column description_raw_new."""
    x = ledger.withColumn("__norm", no_space_upper("description_cleaned"))
    x = longest_contained(x, "__norm", payer_spellings(aliases), "root", ["spellings"], "__payer")
    u, s = F.col("user_id"), F.col("txn_seq")
    sp = F.col("__payer.payload.spellings")
    x = with_evaluated(x, "__alias", F.element_at(sp, (F.pmod(draw_u32(seed, u, s, "alias"), F.size(sp)) + 1).cast("int")))
    alias = F.col("__alias")
    x = with_evaluated(x, "__style", F.when(alias.isNotNull(), F.pmod(draw_u32(seed, u, s, "style"), F.lit(4))))
    style = F.col("__style")
    x = with_evaluated(x, "__cut", F.when(style == 2, between(seed, 6, 14, u, s, "cut")))
    cut = F.col("__cut")
    payer_txt = (F.when(style == 1, F.regexp_replace(alias, r"\s+", ""))
                 .when((style == 2) & (F.length(alias) > cut), F.substring(F.regexp_replace(alias, r"\s+", ""), 1, cut))
                 .otherwise(alias))
    payer_txt = F.substring(payer_txt, 1, 30)
    fallback = F.substring(F.coalesce(F.col("description_cleaned"), F.col("source_type"), F.lit("TRANSACTION")), 1, 30)
    body = F.when(alias.isNotNull(), payer_txt).otherwise(fallback)
    body = F.when(F.length(F.trim(body)) == 0, F.lit("TRANSACTION")).otherwise(body)
    rail = F.create_map(*[v for k, w in RAIL_WORDS.items() for v in (F.lit(k), F.lit(w))])[F.col("source_type")]
    rail = F.coalesce(rail, F.lit("PAYMENT"))
    ref = F.format_string("REF:%06d", F.pmod(draw_u32(seed, u, s, "ref") + s * 7919, F.lit(1_000_000)))
    text = F.when(F.pmod(draw_u32(seed, u, s, "order"), F.lit(2)) == 0, F.concat_ws(" ", rail, body, ref)) \
        .otherwise(F.concat_ws(" ", body, rail, ref))
    return x.select(*ledger.columns, F.substring(F.upper(text), 1, max_len).alias("description_raw_new"))


# --- whole ledger ----------------------------------------------------------

def _clean_text(kind_col: Column, payer: Column, counterparty: Column) -> Column:
    src = F.col("source_type")
    return (F.when(F.col("is_income"), F.concat(F.lit("Payment from "), payer))
            .when(src == "dd", F.concat(F.lit("Direct debit to "), F.coalesce(counterparty, F.lit("Bank"))))
            .when(src == "refund", F.concat(F.lit("Refund from "), F.coalesce(F.col("merchant_name"), F.lit("Shop"))))
            .when(src == "pos", F.concat(F.lit("Card payment to "), F.coalesce(F.col("merchant_name"), F.lit("Shop"))))
            .when(src == "atm", F.lit("Cash withdrawal"))
            .when(F.col("amount") > 0, F.concat(F.lit("Transfer from "), payer))
            .otherwise(F.lit("Transfer to a contact")))


def synth_ledger(personas: DataFrame, aliases: DataFrame, merchants: DataFrame, seed: int = 7,
                 start: dt.date = PERIOD_START, months: int = PERIOD_MONTHS) -> DataFrame:
    """A complete labelled ledger from personas: income, spending, risk
    scenarios and messy raw text, passing the volume, income, spend and
    follow-up rules by construction."""
    inc = saved(synth_income(personas, seed, start, months), "synth-income")
    sp = synth_spending(personas, inc, seed, merchants, start, months)
    cols = ["user_id", "txn_seq", "timestamp", "amount", "source_type", "is_income", "transaction_type", "currency"]
    base = (inc.select(*cols, F.lit(None).cast("string").alias("merchant_name"), F.lit(None).cast("string").alias("mcc"),
                       F.lit(None).cast("string").alias("counterparty"), F.lit(None).cast("string").alias("risk_flag"))
            .unionByName(sp.withColumn("risk_flag", F.lit(None).cast("string"))))
    # The steps that follow read these rows several times, so they are worked out once.
    full = inject_risk(saved(base, "synth-base"), seed, merchants=merchants, start=start, months=months)
    roots = payer_spellings(aliases).select("root").orderBy("root").collect()  # a bounded name list
    names = [r["root"] for r in roots] or PAYERS
    u = F.col("user_id")
    payer = F.element_at(_lit_array(names), (F.pmod(draw_u32(seed, u, "payer"), F.lit(len(names))) + 1).cast("int"))
    other = F.element_at(_lit_array(names), (F.pmod(draw_u32(seed, u, F.col("txn_seq"), "other"), F.lit(len(names))) + 1).cast("int"))
    full = with_evaluated(full, "description_cleaned",
                          _clean_text(F.col("kind"), F.when(F.col("is_income"), payer).otherwise(other), F.col("counterparty")))
    out = with_noisy_text(full, aliases, seed)
    return out.select("user_id", "txn_seq", "timestamp", F.lit(True).alias("had_zone"), "amount", "transaction_type",
                      "currency", F.col("description_raw_new").alias("description_raw"), "description_cleaned",
                      "merchant_name", "mcc", "is_income", "risk_flag", "source_type")
