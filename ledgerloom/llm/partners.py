"""Telling rows that cannot have a partner before a join, so that the join need not shuffle them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FILTER_WORDS = 1 << 20  # of 64 cells; no more is ever broadcast, about 16 MB


def possible_partners(df: DataFrame, wanted: DataFrame, on: list[str]) -> DataFrame:
    """Add may_match to ``df``: false only where no row of ``wanted`` has the same values in ``on``.

    One filter cell for each row of ``wanted``. The filter has one size: the
    more rows are wanted, the more others pass as well, which costs a join but
    loses nothing.
    """
    cell = F.pmod(F.xxhash64(*on), F.lit(64 * FILTER_WORDS))
    word, place = F.shiftright(cell, 6), cell.bitwiseAND(F.lit(63)).cast("int")
    words = (wanted.select(word.alias("_word"), F.call_function("shiftleft", F.lit(1).cast("long"), place).alias("_bit"))
             .groupBy("_word").agg(F.bit_or("_bit").alias("_bits")))
    return (df.join(F.broadcast(words), word == F.col("_word"), "left")
            .select(*[f"`{c}`" for c in df.columns], F.coalesce(F.getbit("_bits", place) == 1, F.lit(False)).alias("may_match")))
