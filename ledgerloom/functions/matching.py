"""Pattern containment match of free text against a dimension table.

Bank text names a payer or merchant somewhere inside it, so matching is a
"text contains pattern" theta join. Two exact strategies:

* Small dimension (row count checked against ``max_inline``): the patterns are
  embedded in the plan. Up to ``max_unrolled`` patterns become one CASE chain
  (longest match) or one array of CASEs (all matches), fully code-generated,
  with the normalised text computed once per row. Larger bounded sets use a
  literal array filtered by a higher-order function, after a Generate that
  stops the text expression being re-evaluated per pattern. No shuffle and
  no join either way; the big table is scanned once.
* Larger dimension: an equi-join on q-grams (q is the shortest pattern length)
  between the distinct texts and the patterns, verified with ``instr``, then
  joined back on the text.
"""

from __future__ import annotations

import re
from typing import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .columns import with_evaluated
from .text import no_space_upper

DEFAULT_MAX_INLINE = 20_000
DEFAULT_MAX_UNROLLED = 1_500


def best_of(cands: Column) -> Column:
    """Longest pattern; ties to the smallest original pattern text."""
    maxlen = F.array_max(F.transform(cands, lambda x: F.length(x["p"])))
    longest = F.filter(cands, lambda x: F.length(x["p"]) == maxlen)
    return F.when(F.size(cands) > 0, F.array_min(longest))


def _patterns(dim: DataFrame, pattern_col: str, payload_cols: list[str],
              normalize: Callable[[Column], Column]) -> DataFrame:
    return (dim.select(F.col(pattern_col).alias("orig"), normalize(F.col(pattern_col)).alias("p"),
                       F.struct(*[F.col(c) for c in payload_cols]).alias("payload"))
            .filter(F.col("p").isNotNull() & (F.length("p") > 0)))


def _struct_lit(r, ptype) -> Column:
    return F.struct(F.lit(r["orig"]).alias("orig"), F.lit(r["p"]).alias("p"),
                    F.struct(*[F.lit(r["payload"][f.name]).cast(f.dataType).alias(f.name)
                               for f in ptype.fields]).alias("payload"))


def _inline_rows(pats: DataFrame, max_inline: int):
    """The pattern rows when there are at most max_inline of them, else None."""
    rows = pats.limit(max_inline + 1).collect()
    return rows if len(rows) <= max_inline else None


def all_contained(df: DataFrame, text_col: str, dim: DataFrame, pattern_col: str,
                  payload_cols: list[str], out: str = "matches",
                  normalize: Callable[[Column], Column] = no_space_upper,
                  max_inline: int = DEFAULT_MAX_INLINE, max_unrolled: int = DEFAULT_MAX_UNROLLED) -> DataFrame:
    """Add ``out``: array<struct<orig, p, payload>> of every pattern whose
    normalised form occurs in ``text_col`` (null text gives an empty array)."""
    pats = _patterns(dim, pattern_col, payload_cols, normalize)
    ptype = pats.schema["payload"].dataType
    atype = f"array<struct<orig:string,p:string,payload:{ptype.simpleString()}>>"
    rows = _inline_rows(pats, max_inline)
    if rows is None:
        return _qgram_join(df, text_col, pats, out)
    if not rows:
        return df.withColumn(out, F.array().cast(atype))
    t = F.col(text_col)
    rows = sorted(rows, key=lambda r: (-len(r["p"]), r["orig"]))
    if len(rows) <= max_unrolled:
        hits = F.array(*[F.when(F.instr(t, F.lit(r["p"])) > 0, _struct_lit(r, ptype)) for r in rows])
        return df.withColumn(out, F.coalesce(F.array_compact(hits), F.array().cast(atype)))
    arr = F.array(*[_struct_lit(r, ptype) for r in rows])
    x = df.withColumn("__t", F.explode(F.array(t)))
    return x.withColumn(out, F.filter(arr, lambda e: F.coalesce(F.instr(F.col("__t"), e["p"]) > 0, F.lit(False)))) \
        .drop("__t")


def longest_contained(df: DataFrame, text_col: str, dim: DataFrame, pattern_col: str,
                      payload_cols: list[str], out: str = "match",
                      normalize: Callable[[Column], Column] = no_space_upper,
                      max_inline: int = DEFAULT_MAX_INLINE, max_unrolled: int = DEFAULT_MAX_UNROLLED) -> DataFrame:
    """Add ``out``: the longest contained pattern (ties: smallest original
    text) as struct<orig, p, payload>, or null."""
    pats = _patterns(dim, pattern_col, payload_cols, normalize)
    ptype = pats.schema["payload"].dataType
    rows = _inline_rows(pats, max_inline)
    if rows is not None and 0 < len(rows) <= max_unrolled:
        return _regex_longest(df, text_col, rows, ptype, out)
    x = all_contained(df, text_col, dim, pattern_col, payload_cols, "__all", normalize, max_inline, max_unrolled)
    return x.withColumn(out, best_of(F.col("__all"))).drop("__all")


def _regex_longest(df: DataFrame, text_col: str, rows, ptype, out: str) -> DataFrame:
    """Longest contained pattern with one regular-expression pass per row.

    A lookahead alternation, longest pattern first, yields at every position
    the longest pattern starting there, so the longest found overall is the
    longest contained. Patterns with the same normalised text resolve to the
    smallest original text; equally long different patterns to the smallest
    original text too.
    """
    best_orig = {}
    for r in sorted(rows, key=lambda r: r["orig"]):
        best_orig.setdefault(r["p"], r)
    pats = sorted(best_orig, key=lambda p: (-len(p), p))
    regex = "(?=(" + "|".join(re.escape(p).replace("\\ ", " ") for p in pats) + "))"
    lookup = F.create_map(*[x for p in pats for x in (F.lit(p), _struct_lit(best_orig[p], ptype))])
    x = with_evaluated(df, "__hits", F.regexp_extract_all(F.col(text_col), F.lit(regex), 1))
    found = F.transform(F.array_distinct("__hits"), lambda p: lookup[p])
    x = with_evaluated(x, "__found", found)
    return x.withColumn(out, F.when(F.size("__found") > 0, best_of(F.col("__found")))).drop("__hits", "__found")


def _qgram_join(df: DataFrame, text_col: str, pats: DataFrame, out: str) -> DataFrame:
    q = pats.agg(F.min(F.length("p"))).first()[0]
    keyed = pats.withColumn("g", F.substring("p", 1, q))
    texts = df.select(F.col(text_col).alias("t")).filter(F.col("t").isNotNull()).distinct()
    grams = (texts.select("t", F.explode(F.sequence(F.lit(1), F.greatest(F.length("t") - q + 1, F.lit(1)))).alias("i"))
             .select("t", F.substring("t", F.col("i"), q).alias("g")).distinct())
    hits = (grams.join(keyed, "g").filter(F.instr(F.col("t"), F.col("p")) > 0)
            .groupBy("t").agg(F.array_sort(F.collect_set(F.struct("orig", "p", "payload"))).alias(out))
            .withColumnRenamed("t", "__t"))
    empty = F.array().cast(hits.schema[out].dataType)
    return (df.join(hits, df[text_col] == hits["__t"], "left").drop("__t")
            .withColumn(out, F.coalesce(F.col(out), empty)))
