"""Fill-in-the-middle training texts: a text's middle part moved behind the parts around it.

A text is a run of units, each a run of ASCII letters or one other code point.
One match of a repeated capture group gives the ends of all units at once, from
which the two cuts are read. Everything else is string expressions.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

UNITS = regex.compile(r"([A-Za-z]+|[^A-Za-z])*")
LETTERS = regex.compile(r"[A-Za-z]*")
# The regex library cannot keep the captures of several million units, so a longer text is matched in stretches.
STRETCH = 1_000_000

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
PLAIN, PREFIX_FIRST, SUFFIX_FIRST = "plain", "psm", "spm"


def unit_ends(text: str) -> np.ndarray:
    """The places (in code points) at which the units of ``text`` end."""
    found, at = [], 0
    while at < len(text):
        end = LETTERS.match(text, min(at + STRETCH, len(text))).end()  # never inside a run of letters
        found.append(UNITS.fullmatch(text, at, end).ends(1))
        at = end
    return np.concatenate(found) if found else np.zeros(0, dtype=np.int64)


@F.pandas_udf(T.StructType([T.StructField(name, T.LongType()) for name in ("n", "first", "last")]))
def _cuts(texts: pd.Series, one: pd.Series, other: pd.Series) -> pd.DataFrame:
    rows = []
    for text, a, b in zip(texts, one, other):
        ends = unit_ends(text)
        places = sorted((a % (len(ends) + 1), b % (len(ends) + 1)))
        rows.append((len(ends), *(int(ends[p - 1]) if p else 0 for p in places)))
    return pd.DataFrame(rows, columns=["n", "first", "last"])


def _draws(key: Column, seed: int) -> list[Column]:
    """Four numbers below 2**32 that depend on the key and the seed alone."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(key.cast("string"), F.lit(""))), 256)
    return [F.conv(F.substring(digest, 8 * k + 1, 8), 16, 10).cast("long") for k in range(4)]


def fill_in_middle(docs: DataFrame, seed: int = 1, plain_percent: int = 10, suffix_first_percent: int = 20) -> DataFrame:
    """``docs`` (doc_id, text) with each text arranged for fill-in-the-middle training.

    Adds, replacing columns of these names:

    * fim_text: prefix, suffix and middle behind their marks; or the text as it is
    * fim_form: psm (prefix, suffix, middle), spm (suffix, prefix, middle) or plain
    * fim_units: the number of units in the text
    * fim_prefix_chars and fim_middle_chars: code points; null for plain texts

    Cuts and forms depend on doc_id and ``seed`` alone, so rows of equal doc_id
    and text come out alike, whatever their order. Null texts count as empty.
    Empty texts, texts that hold a mark themselves and ``plain_percent`` of the
    others stay plain; ``suffix_first_percent`` of those that are cut are spm. A null
    doc_id draws as an empty one. Long texts are cut as a whole. An empty table
    gives an empty result.
    """
    one, other, keep, order = _draws(F.col("doc.doc_id"), seed)
    text = F.coalesce(F.col("doc.text"), F.lit(""))
    marked = text.contains(PREFIX) | text.contains(SUFFIX) | text.contains(MIDDLE)
    rows = docs.select(F.struct(*[docs[f"`{c}`"] for c in docs.columns]).alias("doc")).select(
        "doc", text.alias("text"), _cuts(text, one, other).alias("cut"),
        F.when((text == "") | marked | (keep % 100 >= 100 - plain_percent), PLAIN)
        .when(order % 100 < suffix_first_percent, SUFFIX_FIRST).otherwise(PREFIX_FIRST).alias("form"))
    first, last, form = F.col("cut.first").cast("int"), F.col("cut.last").cast("int"), F.col("form")
    prefix = F.concat(F.lit(PREFIX), F.substr("text", F.lit(1), first))
    suffix = F.concat(F.lit(SUFFIX), F.substr("text", last + 1))
    middle = F.concat(F.lit(MIDDLE), F.substr("text", first + 1, last - first))
    made = {
        "fim_text": F.when(form == PLAIN, F.col("text")).when(form == SUFFIX_FIRST, F.concat(suffix, prefix, middle))
                     .otherwise(F.concat(prefix, suffix, middle)),
        "fim_form": form, "fim_units": F.col("cut.n"),
        "fim_prefix_chars": F.when(form != PLAIN, F.col("cut.first")),
        "fim_middle_chars": F.when(form != PLAIN, F.col("cut.last") - F.col("cut.first"))}
    others = [F.col("doc")[c].alias(c) for c in docs.columns if c not in made]
    return rows.select(*others, *[value.alias(name) for name, value in made.items()])


def original_text(text: Column, form: Column) -> Column:
    """The text from which :func:`fill_in_middle` made ``text`` in this form."""
    between = [F.split_part(text, F.lit(a), F.lit(2)) for a in (PREFIX, SUFFIX, MIDDLE)]
    prefix = F.substring_index(F.substring_index(between[0], SUFFIX, 1), MIDDLE, 1)
    suffix = F.substring_index(F.substring_index(between[1], PREFIX, 1), MIDDLE, 1)
    return F.when(form == PLAIN, text).otherwise(F.concat(prefix, between[2], suffix))


def digests(docs: DataFrame) -> DataFrame:
    """Checksums of each arranged text of ``docs`` and of the text rebuilt from it.

    Columns: doc_id, n, form, prefix_chars, middle_chars, output_sha256 and restored_sha256.
    """
    made = fill_in_middle(docs.select("doc_id", "text"))
    return made.select("doc_id", F.col("fim_units").alias("n"), F.col("fim_form").alias("form"),
                       F.col("fim_prefix_chars").alias("prefix_chars"), F.col("fim_middle_chars").alias("middle_chars"),
                       F.sha2("fim_text", 256).alias("output_sha256"),
                       F.sha2(original_text(F.col("fim_text"), F.col("fim_form")), 256).alias("restored_sha256"))
