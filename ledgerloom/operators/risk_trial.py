"""A trial of the risk rules: known fraud is planted in a ledger, labels are hidden, and what the rules find is scored."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.draws import draw_u32
from .labels import classify_source, risk_flags
from .ledger import KEY
from .synth import PAYERS, inject_risk

# What a bank sees of a transaction.
SEEN = ["user_id", "txn_seq", "timestamp", "amount", "transaction_type", "currency", "description_raw"]
# Raw texts of planted transactions by what they are; {} is a payer, a shop or a bookmaker.
TEXTS = {
    "fraud_like": ["FPS CREDIT {} SALARY", "BACS {} PAYROLL", "{}WAGES FPS"],
    "inflow": ["TFR FROM {}", "FPS CREDIT TFR {}"],
    "loop_in": ["TFR FROM A CONTACT", "P2P TFR IN"],
    "loop_out": ["TFR TO A CONTACT", "P2P TFR OUT"],
    "gift": ["TFR FROM FAMILY GIFT", "P2P TFR BIRTHDAY"],
    "bet": ["POS {}", "CARD PAYMENT {}"],
    "fee": ["OD FEE", "OVERDRAFT INTEREST", "UNPAID ITEM FEE"],
    "bounced": ["RETURNED DD", "UNPAID DD"],
    "atm": ["ATM CASH WITHDRAWAL", "CASH ATM"],
    "pos": ["POS {}", "CARD PAYMENT {}"],
    "p2p": ["TFR TO A CONTACT", "P2P TFR OUT"],
}


def _raw_text(seed: int) -> Column:
    """The text that a planted row has on a statement, the same for a seed and key wherever it is worked out."""
    def pick(values: list[str] | Column, size: int, name: str) -> Column:
        values = values if isinstance(values, Column) else F.array(*map(F.lit, values))
        return F.element_at(values, (F.pmod(draw_u32(seed, F.col("user_id"), F.col("txn_seq"), name), F.lit(size)) + 1).cast("int"))

    what = (F.when(F.col("risk_flag") == "fraud_like", "fraud_like").when(F.col("kind") == "follow", F.col("source_type"))
            .otherwise(F.col("kind")))
    text = F.coalesce(*[F.when(what == kind, pick(texts, len(texts), "text")) for kind, texts in TEXTS.items()])
    name = F.upper(F.coalesce("merchant_name", pick(PAYERS, len(PAYERS), "payer")))
    reference = F.format_string(" REF:%06d", F.pmod(draw_u32(seed, F.col("user_id"), F.col("txn_seq"), "reference"), F.lit(1_000_000)))
    return F.concat(F.replace(text, F.lit("{}"), name), reference)


def plant_fraud(ledger: DataFrame, merchants: DataFrame, seed: int = 7) -> DataFrame:
    """``ledger`` once per key with planted rows among its own: what a bank sees, planted (boolean) and planted_flag."""
    rows = inject_risk(ledger, seed, merchants=merchants)
    text = F.when(F.col("injected"), _raw_text(seed)).otherwise(F.col("description_raw"))
    return rows.withColumn("description_raw", text).select(
        *SEEN, F.col("injected").alias("planted"), F.when(F.col("injected"), F.col("risk_flag")).alias("planted_flag"))


def find_fraud(seen: DataFrame, personas: DataFrame, merchants: DataFrame) -> DataFrame:
    """user_id, txn_seq and found_flag of every row, from what a bank sees and the employers it knows."""
    rows = seen.join(classify_source(seen).select(*KEY, F.col("source_type_derived").alias("source_type")), KEY)
    return risk_flags(rows, personas, merchants).withColumnRenamed("risk_flag_derived", "found_flag")


def score_flags(found: DataFrame) -> DataFrame:
    """Recall and precision per flag among planted rows (planted_flag, found_flag); null where nothing was planted or found."""
    sides = F.array(F.struct(F.col("planted_flag").alias("flag"), F.lit(1).alias("planted"), F.lit(0).alias("found")),
                    F.struct(F.col("found_flag").alias("flag"), F.lit(0).alias("planted"), F.lit(1).alias("found")))
    hit = F.col("planted_flag").eqNullSafe(F.col("found_flag"))
    counts = (found.select(hit.alias("hit"), F.explode(sides).alias("side")).where("side.flag is not null").groupBy("side.flag")
              .agg(F.sum("side.planted").alias("planted"), F.sum("side.found").alias("found"),
                   F.count_if(F.col("hit") & (F.col("side.planted") == 1)).alias("hits")))
    return counts.select("flag", "planted", "found", "hits", F.try_divide("hits", "planted").alias("recall"),
                         F.try_divide("hits", "found").alias("precision"))
