"""From raw documents to packed training sequences.

Each stage takes (spark, docs, sf_dir) and returns the documents it keeps, with
the columns they came with; the last one returns their places in training
sequences. ``run`` applies the stages to the documents table of a folder and
stores what each returns before the next one reads it.

Rows with a null or empty text go in the first stage, as they have no language.
Of repeated rows one stays. Columns other than doc_id, text, lang and n_chars are
carried along whatever their names. An empty table gives empty results.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.llm import exact_dedup, language_id, packing, passages, simhash
from ledgerloom.llm.storage import saved


Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def _returning_documents(stage: Stage) -> Stage:
    """Let ``stage`` see columns that it does not use under plain names, so that no name can clash with its own columns."""
    @wraps(stage)
    def run_stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
        used = ("doc_id", "text", "lang", "n_chars")
        plain = [c if c in used else f"carried_{i}" for i, c in enumerate(docs.columns)]
        return stage(spark, docs.toDF(*plain), sf_dir).toDF(*docs.columns)
    return run_stage


@_returning_documents
def keep_identified_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose text has a recognisable language; those without any letter go."""
    languages = language_id.learn_languages(docs)
    if not languages:  # nothing is labelled, so no text can be told from another
        return docs.where(F.col("text").rlike(r"\p{L}"))
    found = language_id.identify_languages(docs, languages)
    return found.where(F.col("lang_pred") != language_id.UNKNOWN).select(*docs.columns)


@_returning_documents
def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of equal texts."""
    return exact_dedup.drop_exact_copies(docs)


@_returning_documents
def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return simhash.keep_one_per_group(docs)


@_returning_documents
def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without passages that an earlier one has; n_chars follows the text."""
    cut = passages.drop_repeated_passages(docs)
    n_chars = F.when(F.col("removed_words") > 0, F.length("text")).otherwise(F.col("n_chars"))
    return cut.withColumn("n_chars", n_chars.cast("long")).select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents' token pieces and their places in training sequences."""
    return packing.pack_documents(docs)


STAGES = [
    ("language ID", keep_identified_languages),
    ("exact dedup", drop_exact_copies),
    ("SimHash near-dedup", drop_near_duplicates),
    ("substring dedup", cut_repeated_passages),
    ("best-fit packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``sf_dir``/documents.parquet."""
    docs = spark.read.parquet(f"{sf_dir.rstrip('/')}/documents.parquet")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
