"""Dealing rows into shards by jump consistent hashing, with DataFrame expressions only.

A key's shard follows from the key and the number of shards, without a table of
ring positions. Growing from n to n + 1 shards moves one row in n + 1, and only
into the new shard.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.llm.storage import saved

BLOCK_ROWS = 1_000_000  # rows that are numbered together


def shard_of(key: Column, shards: int) -> Column:
    """The shard (from 0) of a key among ``shards``.

    From its present shard a key jumps to the next higher one that it would move
    to as shards are added, drawn from a hash of the key and the shard it is in,
    until a jump leads beyond the last shard. Each jump goes up by one at least,
    so ``shards - 1`` steps are enough for any key; a key that has arrived stays.
    Equal keys share a shard whatever their column type; so do all null keys.
    """
    if shards < 1:
        raise ValueError("at least one shard is needed")
    text = key.cast("string")

    def jump(shard: Column, _: Column) -> Column:
        drawn = (F.shiftrightunsigned(F.xxhash64(text, shard), 33) + 1) / F.lit(float(1 << 31))
        further = F.floor((shard + 1) / drawn)
        return F.when(further < shards, further).otherwise(shard)

    start = F.lit(0).cast("long")
    return (F.aggregate(F.sequence(F.lit(1), F.lit(shards - 1)), start, jump) if shards > 1 else start).cast("int")


def deal_rows(docs: DataFrame, shards: int, key: str = "doc_id") -> DataFrame:
    """``docs`` with shard and slot, the row's place in its shard (from 0, without gaps).

    Columns of these names are replaced. Slots are numbered in blocks of at most
    a million rows, each from the number of rows in the blocks before it, so a
    shard of any size, or a key that many rows share, is numbered by many tasks.
    Rows without a key share a shard. An empty table gives an empty result.
    """
    others = [c for c in docs.columns if c not in ("shard", "slot")]
    row = docs.select(F.struct(*[docs[f"`{c}`"] for c in others]).alias("row"), docs[f"`{key}`"].alias("key"))
    place = F.monotonically_increasing_id()
    placed = saved(row.select("row", shard_of(F.col("key"), shards).alias("shard"), place.alias("place")), "shard-rows")
    # A block lies within one stored partition, whose number is in the upper bits of the place.
    block = F.struct(F.shiftright("place", 33).alias("part"),
                     F.floor(F.col("place").bitwiseAND(F.lit((1 << 33) - 1)) / BLOCK_ROWS).alias("number"))
    placed = placed.withColumn("block", block)
    before = Window.partitionBy("shard").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    starts = (placed.groupBy("shard", "block").count()
              .select("shard", "block", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("start")))
    within = F.row_number().over(Window.partitionBy("shard", "block").orderBy("place"))
    return (placed.withColumn("within", within).join(starts, ["shard", "block"])
            .select(*[F.col("row")[c].alias(c) for c in others], "shard", (F.col("start") + F.col("within") - 1).alias("slot")))


def write_shards(docs: DataFrame, path: str, shards: int, key: str = "doc_id") -> None:
    """Write ``docs`` as Parquet with one folder ``shard=<number>`` per shard; ``path`` must not exist.

    A shard has one file for each million rows, in the order of the slots.
    """
    dealt = deal_rows(docs, shards, key).withColumn("_file", F.floor(F.col("slot") / BLOCK_ROWS))
    (dealt.repartition("shard", "_file").sortWithinPartitions("shard", "slot").drop("_file")
     .write.mode("errorifexists").partitionBy("shard").parquet(path))


def shard_places(docs: DataFrame, shards: int = 8) -> DataFrame:
    """Where each row of ``docs`` (doc_id, text) goes among ``shards``, and where it would go with one more.

    Columns: doc_id, size (UTF-8 bytes of the text plus 1), text_crc32, law (key:
    doc_id and the number of shards decide), shard, slot and grown_shard. A null
    text has no bytes. Texts are read once and not shuffled.
    """
    text = F.coalesce("text", F.lit(""))
    rows = docs.select("doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
                       F.lit("key").alias("law"))
    return deal_rows(rows, shards).withColumn("grown_shard", shard_of(F.col("doc_id"), shards + 1))
