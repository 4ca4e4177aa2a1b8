"""Language identification with hyperdimensional letter profiles.

Every letter has a random vector of +1 and -1. A run of three letters is the
element-wise product of their vectors, each rotated by its place in the run. A
text is the sum of its runs' vectors, and a language the sum of its texts'. A
text's language is the one whose vector has the largest cosine with its own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DIMENSIONS = 512
SYMBOLS = 256  # 0 stands for what is not a letter, so runs tell how words begin and end
UNKNOWN = "und"
PLANES = 0x40000  # no letter has a code point beyond
BLOCK = 4096      # distinct letter runs whose vectors are held at once


def letter_vectors(seed: int = 7) -> np.ndarray:
    """Random signs for each symbol, rotated for the first, second and third place of a run."""
    signs = np.random.default_rng(seed).choice(np.array([-1, 1], np.int8), (SYMBOLS, DIMENSIONS))
    return np.stack([np.roll(signs, 2 - place, axis=1) for place in range(3)])


def _symbol_table() -> np.ndarray:
    points = np.arange(PLANES)
    letters = np.fromiter((chr(p).isalpha() for p in points), bool, len(points))
    return np.where(letters, points % (SYMBOLS - 1) + 1, 0).astype(np.uint32)


class Profiler:
    """Turns texts into vectors."""

    def __init__(self):
        self.letters, self.table = letter_vectors(), _symbol_table()

    def vector(self, text: str | None) -> np.ndarray | None:
        """The text's vector per letter run, or None if it has no letter."""
        points = np.frombuffer((text or "").lower().encode("utf-32-le", "replace"), "<u4")
        symbols = self.table[np.minimum(points, len(self.table) - 1)]
        if not symbols.any():
            return None
        symbols = np.concatenate([[0], symbols, [0]]).astype(np.uint32)
        runs = (symbols[:-2] * SYMBOLS + symbols[1:-1]) * SYMBOLS + symbols[2:]
        runs, counts = np.unique(runs[symbols[1:-1] > 0], return_counts=True)
        first, second, third = self.letters
        total = np.zeros(DIMENSIONS, np.float32)
        for at in range(0, len(runs), BLOCK):
            some = runs[at:at + BLOCK]
            bound = first[some >> 16] * second[some >> 8 & 255] * third[some & 255]
            total += counts[at:at + BLOCK].astype(np.float32) @ bound.astype(np.float32)
        return total / counts.sum()


def learn_languages(docs: DataFrame, texts_per_language: int = 1_000) -> dict[str, np.ndarray]:
    """Vectors of the languages in ``docs`` (doc_id, text, lang), from about ``texts_per_language`` texts each.

    Texts are drawn by a hash of their doc_id. Rows without text, lang or
    doc_id teach nothing.
    """
    known = docs.where("lang is not null and doc_id is not null and text is not null").select("doc_id", "text", "lang")
    share = known.groupBy("lang").count().select("lang", (F.lit(texts_per_language) / F.col("count")).alias("share"))
    # One row per language, as in the result that the caller holds in memory.
    drawn = (known.join(F.broadcast(share), "lang").where((F.xxhash64("doc_id").bitwiseAND(0xFFFFF) / 0xFFFFF) <= F.col("share")))

    def summed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        profiler, sums = Profiler(), {}
        for batch in batches:
            for text, lang in zip(batch["text"], batch["lang"]):
                if (vector := profiler.vector(text)) is not None:
                    sums[lang] = sums.get(lang, 0) + vector
        yield pd.DataFrame([(lang, i, float(x)) for lang, v in sums.items() for i, x in enumerate(v)],
                           columns=["lang", "place", "x"])

    sums = (drawn.select("text", "lang").mapInPandas(summed, "lang string, place int, x double")
            .groupBy("lang", "place").agg(F.sum("x").alias("x")).groupBy("lang")
            .agg(F.sort_array(F.collect_list(F.struct("place", "x"))).alias("xs")).select("lang", "xs.x"))
    return {r["lang"]: np.array(r["x"]) for r in sums.orderBy("lang").collect()}


def identify_languages(docs: DataFrame, languages: dict[str, np.ndarray]) -> DataFrame:
    """``docs`` plus lang_pred and score, the cosine with that language (0 if negative).

    Only the text column is looked at. A text that is null or has no letter
    gets ``und`` and score 0, as does every text if no language was learnt.
    An existing column lang_pred or score is replaced.
    """
    names = list(languages)
    profiles = np.array([languages[n] / (np.linalg.norm(languages[n]) or 1) for n in names]).astype(np.float32)

    @F.pandas_udf("lang_pred string, score double")
    def predicted(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        profiler = Profiler()
        for texts in batches:
            rows = []
            for text in texts:
                vector = profiler.vector(text) if names else None
                if vector is None:
                    rows.append((UNKNOWN, 0.0))
                    continue
                cosines = profiles @ vector / (np.linalg.norm(vector) or 1)
                best = int(cosines.argmax())
                rows.append((names[best], float(min(max(cosines[best], 0), 1))))
            yield pd.DataFrame(rows, columns=["lang_pred", "score"])

    others = [c for c in docs.columns if c not in ("lang_pred", "score")]
    rows = docs.select(F.struct(*[docs[f"`{c}`"] for c in others]).alias("row"), predicted(docs["text"]).alias("found"))
    return rows.select(*[F.col("row")[c].alias(c) for c in others], "found.*")


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept back from learning: a fifth of them, by the CRC-32 of the id."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def predict_corpus(docs: DataFrame) -> DataFrame:
    """Learn from four fifths of ``docs`` and predict all: doc_id, held_out, lang_pred and score.

    Every row has a result, repeated ones included. Null texts and texts without
    a letter get ``und``, as does every text of a table without labels. A row
    without doc_id teaches nothing and is not held out. An empty table gives an empty result.
    """
    languages = learn_languages(docs.where(~held_out(F.col("doc_id"))))
    return identify_languages(docs.select("doc_id", "text"), languages).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")
