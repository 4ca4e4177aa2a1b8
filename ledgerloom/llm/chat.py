"""Chat transcripts as training text, with DataFrame expressions only.

A conversation becomes a run of blocks, one per change of speaker:

    <|turn|>user<|text|>first message<|more|>second message<|end|>

Adjacent turns of one role share a block. Inside roles and texts a backslash
is put into whatever could be read as a mark (``<|`` becomes ``<\\|``), so no
text can open or close a block, and removing it restores the text exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN, TEXT, MORE, END = "<|turn|>", "<|text|>", "<|more|>", "<|end|>"


def escape(text: Column) -> Column:
    """Add one backslash between ``<`` and ``|``, also where some stand there already."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")


def unescape(text: Column) -> Column:
    """Undo ``escape``."""
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def format_conversations(turns: DataFrame, learn_role: str = "assistant") -> DataFrame:
    """Format ``turns`` (conv_id, turn, role, text): a row per conversation with conv_id, formatted and segments.

    ``segments`` is the formatted text cut into consecutive parts, each with
    ``loss``: whether a model should learn to produce it. That holds for the
    texts of ``learn_role`` and for no mark.

    Turns are taken by turn number, null first; turns with equal numbers by
    role and text. A null role or text is empty. Rows without a conv_id form
    one conversation. An empty table gives an empty result, and other columns
    are ignored.
    """
    role, text = (F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("role", "text"))
    talks = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("turn", role, text))).alias("turns"))
    parts = F.flatten(F.transform("turns", lambda t, i: F.array(
        F.struct(F.when((i > 0) & (F.get("turns", i - 1)["role"] == t["role"]), F.lit(MORE))
                 .otherwise(F.concat(F.lit(TURN), escape(t["role"]), F.lit(TEXT))).alias("text"),
                 F.lit(False).alias("loss")),
        F.struct(escape(t["text"]).alias("text"), (t["role"] == learn_role).alias("loss")),
        F.struct(F.when(F.get("turns", i + 1)["role"] == t["role"], F.lit(""))
                 .otherwise(F.lit(END)).alias("text"), F.lit(False).alias("loss")))))
    made = talks.select("conv_id", parts.alias("segments"))
    return made.select("conv_id", F.array_join(F.transform("segments", lambda s: s["text"]), "").alias("formatted"),
                       "segments")


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation, in order: array<struct<role, text>>."""
    blocks = F.slice(F.split(formatted, r"<\|turn\|>", -1), 2, 2**30)

    def of_block(block: Column) -> Column:
        halves = F.split(F.substring_index(block, END, 1), r"<\|text\|>", -1)
        return F.transform(F.split(F.get(halves, F.lit(1)), r"<\|more\|>", -1), lambda text: F.struct(
            unescape(F.get(halves, F.lit(0))).alias("role"), unescape(text).alias("text")))

    return F.flatten(F.transform(blocks, of_block))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format conversations, read them back and return checksums to compare with the source.

    Columns: conv_id, n_turns, turns_sha256 (over role, newline, text, newline
    of each turn), loss_chars and loss_sha256 (of the texts to learn, joined)
    and formatted_chars.
    """
    made = format_conversations(turns)
    read = made.select("conv_id", "formatted", read_turns(F.col("formatted")).alias("turns"),
                       F.array_join(F.transform(F.filter("segments", lambda s: s["loss"]),
                                                lambda s: unescape(s["text"])), "").alias("learnt"))
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select("conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(said, 256).alias("turns_sha256"),
                       F.length("learnt").cast("long").alias("loss_chars"), F.sha2("learnt", 256).alias("loss_sha256"),
                       F.length("formatted").cast("long").alias("formatted_chars"))
