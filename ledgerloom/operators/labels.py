"""Labels derived from statement rows: rail, reference, payer, merchant,
source type, income flag, risk flag and round-trip transfers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.matching import DEFAULT_MAX_INLINE, longest_contained
from ..functions.text import no_space_upper
from ..session import new_work_dir
from .audits import employer_stems, payroll_like
from .ledger import KEY, once

# Payment rails recognised at the start of normalised bank text.
RAILS = ("FPS", "BACS", "BGC", "CHQ", "CHEQUE", "CASHDEP", "CSHDEPOSIT", "POS", "CARDPAYMENT", "DD",
         "DIRECTDEBIT", "ATM", "CASHWDL", "TFRIN", "TFROUT", "MOBILEPAYMENT", "REFUND")


def resolve_payer_aliases(aliases: DataFrame, cut_every: int = 8) -> DataFrame:
    """Root canonical name of every alias, following alias -> canonical chains.

    One hop per round: open chains are joined to the alias table on their
    current name. A chain ends when its current name is not an alias (root,
    with the hops taken) or names an alias it already visited (cyclic). Rounds
    stop when no chain is open; every ``cut_every`` rounds the state is written
    below the shared folder, so the plan stays short however long the chains.
    """
    spark = aliases.sparkSession
    base = aliases.select(F.col("alias").alias("b_alias"), F.col("canonical").alias("b_canonical"))
    st = aliases.select("alias", F.col("canonical").alias("cur"), F.lit(1).alias("hops"),
                        F.array(F.col("alias")).alias("visited"), F.lit("open").alias("state"))
    work = None
    limit = aliases.count() + 1
    for i in range(limit):
        j = st.join(base, (st["state"] == "open") & (st["cur"] == base["b_alias"]), "left")
        is_open = F.col("state") == "open"
        ended = is_open & F.col("b_alias").isNull()
        loops = is_open & F.col("b_alias").isNotNull() & F.array_contains("visited", F.col("cur"))
        step = is_open & ~ended & ~loops
        st = j.select(
            "alias",
            F.when(step, F.col("b_canonical")).otherwise(F.col("cur")).alias("cur"),
            F.when(step, F.col("hops") + 1).otherwise(F.col("hops")).alias("hops"),
            F.when(step, F.concat("visited", F.array("cur"))).otherwise(F.col("visited")).alias("visited"),
            F.when(ended, "done").when(loops, "cyclic").otherwise(F.col("state")).alias("state"))
        if (i + 1) % cut_every == 0:
            work = work or new_work_dir(spark, "alias_chains")
            st.write.parquet(f"{work}/round={i}")
            st = spark.read.parquet(f"{work}/round={i}")
        if st.filter(F.col("state") == "open").isEmpty():
            break
    done = F.col("state") == "done"
    return st.select("alias", F.when(done, F.col("cur")).alias("root"),
                     F.when(done, F.col("hops")).cast("int").alias("hops"), (F.col("state") != "done").alias("cyclic"))


def with_payers(rows: DataFrame, aliases: DataFrame, max_inline: int = DEFAULT_MAX_INLINE) -> DataFrame:
    """``rows`` (norm: text in capitals without white space) with the longest payer
    alias that the text contains and counterparty, the name its chain of aliases leads to."""
    x = longest_contained(rows, "norm", aliases, "alias", ["canonical"], "m", max_inline=max_inline)
    roots = resolve_payer_aliases(aliases).select(F.col("alias").alias("__a"), F.col("root").alias("counterparty"))
    roots = F.broadcast(roots) if aliases.limit(max_inline + 1).count() <= max_inline else roots
    x = x.withColumn("alias", F.col("m.orig"))
    return x.join(roots, x["alias"] == roots["__a"], "left").drop("m", "__a")


def clean_descriptions(ledger: DataFrame, aliases: DataFrame, max_inline: int = DEFAULT_MAX_INLINE) -> DataFrame:
    """Rail, reference code, matched payer alias and its root canonical payer per row."""
    x = ledger.select(*KEY, "description_raw").withColumn("norm", no_space_upper("description_raw"))
    rails = sorted(RAILS, key=lambda r: (-len(r), r))
    rail = F.lit(None).cast("string")
    for r in reversed(rails):
        rail = F.when(F.col("norm").startswith(r), F.lit(r)).otherwise(rail)
    ref = F.nullif(F.regexp_extract("description_raw", r"(?U)REF:(\S*)", 1), F.lit(""))
    x = x.withColumn("rail", rail).withColumn("ref_code", F.when(F.col("description_raw").contains("REF:"), ref))
    return with_payers(x, aliases, max_inline).select(*KEY, "rail", "ref_code", "alias", "counterparty")


def tag_merchants(ledger: DataFrame, merchants: DataFrame, max_inline: int = DEFAULT_MAX_INLINE) -> DataFrame:
    """Merchant name, category code and category for card spend and refunds."""
    x = ledger.select(*KEY, "description_raw", "source_type")
    card = F.coalesce(F.col("source_type").isin("pos", "refund"), F.lit(False))
    x = x.withColumn("norm", F.when(card, no_space_upper("description_raw")))
    x = longest_contained(x, "norm", merchants, "counterparty", ["merchant_name", "mcc", "category"], "m",
                          max_inline=max_inline)
    return x.select(*KEY, F.col("m.payload.merchant_name").alias("tagged_name"),
                    F.col("m.payload.mcc").alias("tagged_mcc"), F.col("m.payload.category").alias("category"))


def _has_any(words):
    return F.col("norm").rlike("|".join(words))


def _has(words):
    return F.coalesce(_has_any(words), F.lit(False))


def derived_source_type():
    """Ordered rules on normalised text and sign (first match wins)."""
    a = F.col("amount")
    credit = (F.when(_has_any(("REFUND", "RFND", "RETURN")), "refund")
              .when(_has_any(("TUITION", "LESSONS")), "tuition")
              .when(_has_any(("GOVPAY", "LOCALAUTH", "REVENUEOFFICE")), "govt")
              .when(_has_any(("CASHDEP", "CSHDEPOSIT")), "cash_deposit")
              .when(_has_any(("CHQ", "CHEQUE")), "cheque")
              .when(_has_any(("PAYROLL", "SALARY", "WAGES", "BACS")), "agency")
              .when(_has_any(("PAYOUT", "PAY")), "platform")
              .otherwise("p2p"))
    debit = (F.when(_has_any(("FEE", "CHARGE")), F.lit(None).cast("string"))
             .when(F.col("norm").startswith("DD") | F.col("norm").startswith("DIRECTDEBIT"), "dd")
             .when(_has_any(("ATM", "CASHWDL")), "atm")
             .when(_has_any(("POS", "CARDPAYMENT", "CONTACTLESS")), "pos")
             .otherwise("p2p"))
    return F.when(a > 0, credit).when(a < 0, debit)


INCOME_TYPES = ("platform", "agency", "tuition", "govt", "cheque", "cash_deposit")


def classify_source(ledger: DataFrame) -> DataFrame:
    """source_type_derived and is_income_derived for every ledger row."""
    x = ledger.select(*KEY, "amount", no_space_upper(F.coalesce("description_raw", F.lit(""))).alias("norm"))
    x = x.withColumn("source_type_derived", derived_source_type())
    inc = (F.col("amount") > 0) & F.col("source_type_derived").isin(*INCOME_TYPES)
    return x.select(*KEY, "source_type_derived", F.coalesce(inc, F.lit(False)).alias("is_income_derived"))


def round_trips(ledger: DataFrame, max_hours: int = 48, tol: float = 0.05) -> DataFrame:
    """One-to-one transfer-in / quick transfer-out pairs of a ledger (see :func:`round_trip_pairs`)."""
    return round_trip_pairs(once(ledger, "timestamp", "amount", "source_type"), max_hours, tol)


def _size_band(size):
    """Number of the 5% wide band that a positive amount falls into; a larger amount never has a smaller one."""
    return F.floor(F.log(F.greatest(size, F.lit(0.001))) / F.lit(0.05))


def round_trip_pairs(rows: DataFrame, max_hours: int = 48, tol: float = 0.05) -> DataFrame:
    """Transfer-in / quick transfer-out pairs of about the same size, one to one.

    Credits are exploded over the UTC days and the bands of size that their
    partners can have, and equi-joined to debits on (user_id, day, band); each
    credit keeps its earliest candidate, then each debit its earliest credit.
    Both picks are aggregations, not windows over a whole account.
    """
    x = rows.filter((F.col("source_type") == "p2p") & F.col("timestamp").isNotNull())
    day_us = 86_400_000_000
    win_us = max_hours * 3_600_000_000
    c = x.filter(F.col("amount") > 0).select("user_id", F.col("txn_seq").alias("credit_seq"),
                                            F.col("amount").alias("credit_amount"),
                                            F.unix_micros("timestamp").alias("c_us"))
    c = c.withColumn("day", F.explode(F.sequence(F.floor(F.col("c_us") / day_us), F.floor((F.col("c_us") + win_us) / day_us))))
    size = F.col("credit_amount").cast("double")
    c = c.withColumn("band", F.explode(F.sequence(_size_band(size * (1 - tol) * (1 - 1e-9)), _size_band(size * (1 + tol) * (1 + 1e-9)))))
    d = x.filter(F.col("amount") < 0).select(F.col("user_id").alias("d_user"), F.col("txn_seq").alias("debit_seq"),
                                            F.col("amount").alias("debit_amount"),
                                            F.unix_micros("timestamp").alias("d_us"))
    d = d.withColumn("d_day", F.floor(F.col("d_us") / day_us)).withColumn("d_band", _size_band(-F.col("debit_amount").cast("double")))
    lo, hi = F.lit(1 - tol).cast("decimal(4,2)"), F.lit(1 + tol).cast("decimal(4,2)")
    j = c.join(d, (c["user_id"] == d["d_user"]) & (c["day"] == d["d_day"]) & (c["band"] == d["d_band"]) & (d["d_us"] > c["c_us"]) &
               (d["d_us"] <= c["c_us"] + win_us) & (lo * c["credit_amount"] <= -d["debit_amount"]) &
               (-d["debit_amount"] <= hi * c["credit_amount"]))
    first = (j.groupBy("user_id", "credit_seq")
             .agg(F.min(F.struct("d_us", "debit_seq", "debit_amount", "c_us", "credit_amount")).alias("m")))
    first = first.select("user_id", "credit_seq", "m.*")
    keep = (first.groupBy("user_id", "debit_seq")
            .agg(F.min(F.struct("c_us", "credit_seq", "credit_amount", "d_us", "debit_amount")).alias("k")))
    return keep.select("user_id", F.col("k.credit_seq").alias("credit_seq"), "debit_seq",
                       F.col("k.credit_amount").alias("credit_amount"), F.col("k.debit_amount").alias("debit_amount"),
                       ((F.col("k.d_us") - F.col("k.c_us")) / F.lit(3_600_000_000.0)).alias("gap_hours"))


def loop_legs(rows: DataFrame) -> DataFrame:
    """(user_id, txn_seq) of every leg of a round-trip pair among rows already
    counted once per key."""
    return round_trip_pairs(rows).select(
        "user_id", F.explode(F.array("credit_seq", "debit_seq")).alias("txn_seq")).distinct()


def flag_risk(ledger: DataFrame, personas: DataFrame, merchants: DataFrame, large: float = 1000.00,
              max_inline: int = DEFAULT_MAX_INLINE) -> DataFrame:
    """Derived risk flag per distinct row; first matching rule wins."""
    return risk_flags(once(ledger, "timestamp", "amount", "source_type", "description_raw"), personas, merchants,
                      large, max_inline)


def risk_flags(rows: DataFrame, personas: DataFrame, merchants: DataFrame, large: float = 1000.00,
               max_inline: int = DEFAULT_MAX_INLINE) -> DataFrame:
    """Derived risk flag for rows already counted once per key."""
    x = rows.select(*KEY, "amount", "source_type", no_space_upper("description_raw").alias("norm"))
    x = longest_contained(x, "norm", merchants, "counterparty", ["category"], "m", max_inline=max_inline)
    legs = loop_legs(rows).withColumn("leg", F.lit(True))
    x = x.join(legs, KEY, "left")
    x = x.join(employer_stems(personas), "user_id", "left")
    employer = F.coalesce(F.exists(F.coalesce("stems", F.array()), lambda s: F.instr(F.col("norm"), s) > 0),
                          F.lit(False))
    flag = (F.when(_has(("RETURNEDDD", "UNPAIDDD")), "bounced_dd")
            .when(_has(("ODFEE", "OVERDRAFT", "ITEMFEE")), "overdraft_fee")
            .when(F.coalesce(F.col("m.payload.category") == "gambling", F.lit(False)), "gambling")
            .when(F.coalesce(F.col("leg"), F.lit(False)), "synthetic_loop")
            .when(F.coalesce(F.col("amount") > 0, F.lit(False)) & payroll_like("norm") & ~employer, "fraud_like")
            .when(F.coalesce((F.col("source_type") == "p2p") & (F.col("amount") >= F.lit(large).cast("decimal(18,2)")),
                             F.lit(False)), "unexplained inflow"))
    return x.select(*KEY, flag.alias("risk_flag_derived"))


def _txt(c):
    return F.coalesce(F.col(c).cast("string"), F.lit("null"))


def label_agreement(ledger: DataFrame, personas: DataFrame, merchants: DataFrame) -> DataFrame:
    """Counts of (given, derived) label pairs for source type, income flag and risk flag."""
    rows = once(ledger, "timestamp", "amount", "source_type", "description_raw", "is_income", "risk_flag")
    base = rows.select(*KEY, "source_type", "is_income", "risk_flag")
    src = classify_source(rows)
    risk = risk_flags(rows, personas, merchants)
    j = base.join(src, KEY).join(risk, KEY)
    pairs = F.array(
        F.struct(F.lit("source_type").alias("label"), _txt("source_type").alias("given"),
                 _txt("source_type_derived").alias("derived")),
        F.struct(F.lit("is_income").alias("label"), _txt("is_income").alias("given"),
                 _txt("is_income_derived").alias("derived")),
        F.struct(F.lit("risk_flag").alias("label"), _txt("risk_flag").alias("given"),
                 _txt("risk_flag_derived").alias("derived")))
    r = j.select(F.explode(pairs).alias("p")).select("p.*").groupBy("label", "given", "derived").count()
    return r.select("label", "given", "derived", F.col("count").alias("n"), (F.col("given") == F.col("derived")).alias("agree"))
