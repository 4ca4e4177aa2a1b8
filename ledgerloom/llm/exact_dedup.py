"""Removing exact copies of texts, with DataFrame expressions only.

Two passes around a Bloom filter. The first pass counts, for every text, the
filter cells that its hash falls into; cells that several texts share form the
filter. In the second pass a text whose cells are all in the filter may have a
copy. Only those rows are shuffled and compared by their SHA-256; the others
pass straight through.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.storage import saved

HASHES = 2           # cells per text
CELLS_PER_TEXT = 16  # with two hashes about 1.5% of the single texts are taken for repeated ones
MAX_BROADCAST_WORDS = 1_000_000  # of 64 cells; 16 MB


def text_sha256(text: Column) -> Column:
    """SHA-256 (hex) of a text after replacing each run of ASCII white space by one space; null counts as empty."""
    return F.sha2(F.regexp_replace(F.coalesce(text, F.lit("")), "[\\x20\\x09-\\x0D]+", " "), 256)


def _cells(digest: Column, cells: int) -> list[Column]:
    return [F.pmod(F.xxhash64(digest, F.lit(seed)), F.lit(cells)) for seed in range(HASHES)]


def mark_possible_repeats(rows: DataFrame, digests: DataFrame, digest: str, mark: str) -> DataFrame:
    """Add the boolean column ``mark`` to ``rows``: false only where no other row of ``digests`` has this digest.

    The filter has ``CELLS_PER_TEXT`` cells per row, so it is as exact for
    large tables as for small ones. It is broadcast up to
    ``MAX_BROADCAST_WORDS`` words and joined by a shuffle beyond that.
    """
    cells = max(64, CELLS_PER_TEXT * digests.count())
    shared = (digests.select(F.explode(F.array(*_cells(F.col(digest), cells))).alias("_cell"))
              .groupBy("_cell").count().where("count > 1"))
    words = saved(shared.groupBy(F.shiftright("_cell", 6).alias("_word"))
                  .agg(F.bit_or(F.expr("shiftleft(1L, cast(_cell & 63 as int))")).alias("_bits")), "bloom-filter")
    if words.count() <= MAX_BROADCAST_WORDS:
        words = F.broadcast(words)
    columns = [rows[c] for c in rows.columns]
    hits = F.lit(True)
    for k, cell in enumerate(_cells(F.col(digest), cells)):
        rows = (rows.withColumn(f"_cell{k}", cell)
                .join(words.select(F.col("_word").alias(f"_word{k}"), F.col("_bits").alias(f"_bits{k}")),
                      F.shiftright(f"_cell{k}", 6) == F.col(f"_word{k}"), "left"))
        hits &= F.coalesce(F.getbit(f"_bits{k}", F.expr(f"cast(_cell{k} & 63 as int)")) == 1, F.lit(False))
    return rows.select(*columns, hits.alias(mark))


def find_exact_copies(docs: DataFrame) -> DataFrame:
    """For each row of ``docs`` (doc_id, text): doc_id, keep_id, group_size, kept and text_sha256.

    Texts are equal when they are identical after replacing each run of ASCII
    white space by one space; a null text is empty. Of equal texts the row with
    the smallest doc_id stays (a null id comes last) and gives the others its
    id as keep_id; of rows that share this id too, one stays. An empty table
    gives an empty result. Other columns are ignored.
    """
    digests = saved(docs.select("doc_id", text_sha256(F.col("text")).alias("text_sha256"),
                                F.monotonically_increasing_id().alias("_row")), "text-digests")
    marked = mark_possible_repeats(digests, digests, "text_sha256", "_repeated")
    order = F.struct(F.col("doc_id").isNull().alias("no_id"), F.col("doc_id").alias("id"), F.col("_row").alias("row"))
    repeated = marked.where("_repeated")
    groups = (repeated.groupBy(F.col("text_sha256").alias("_sha"))
              .agg(F.min(order).alias("_first"), F.count("*").alias("group_size")))
    compared = (repeated.join(groups, repeated["text_sha256"] == groups["_sha"])
                .select("doc_id", F.col("_first.id").alias("keep_id"), "group_size",
                        (F.col("_row") == F.col("_first.row")).alias("kept"), "text_sha256"))
    single = marked.where("not _repeated").select("doc_id", F.col("doc_id").alias("keep_id"),
                                                  F.lit(1).cast("long").alias("group_size"),
                                                  F.lit(True).alias("kept"), "text_sha256")
    return single.unionByName(compared)


def drop_exact_copies(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that ``find_exact_copies`` keeps, with all their columns.

    Every task first reduces its own copies of a text to one row, so a text
    that fills much of the table costs one shuffled row per task.
    """
    row = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("row"))
    hashed = row.withColumn("sha", text_sha256(F.col("row.text")))
    digests = saved(hashed.select("sha"), "text-digests")
    marked = mark_possible_repeats(hashed, digests, "sha", "repeated")
    order = F.struct(F.col("row.doc_id").isNull(), F.col("row.doc_id"), F.xxhash64(F.to_json("row")))
    first = marked.where("repeated").groupBy("sha").agg(F.min_by("row", order).alias("row"))
    return marked.where("not repeated").select("row.*").unionAll(first.select("row.*"))
