"""The operators applied to a folder of tables: each job takes (spark, data_dir) and returns a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.llm import (bpe, exact_dedup, fill_middle, html_text, language_id, licenses, nearest, packing, passages,
                            sharding, simhash)


def _read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{table}.parquet")


def scan_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents carry which licence notice, so that they can be left out or credited."""
    return licenses.find_licenses(_read(spark, data_dir, "documents"))


def pack_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of each document stands in training sequences of 2048 tokens."""
    return packing.pack_documents(_read(spark, data_dir, "documents"))


def cut_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents, with passages of 50 words or more that an earlier document has cut out."""
    return passages.drop_repeated_passages(_read(spark, data_dir, "documents"))


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document with the row that stays of its group of equal texts."""
    return exact_dedup.find_exact_copies(_read(spark, data_dir, "documents"))


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Checksums of every document's token ids and of the text decoded from them."""
    return bpe.round_trip_digests(_read(spark, data_dir, "documents"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's SimHash fingerprint and its group of near-duplicates."""
    return simhash.near_duplicates(_read(spark, data_dir, "documents"))


def predict_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's language, learnt from four fifths of the labelled ones."""
    return language_id.predict_corpus(_read(spark, data_dir, "documents"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest neighbours of every hundredth embedding."""
    return nearest.nearest_neighbours(_read(spark, data_dir, "embeddings"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every web page."""
    return html_text.extract_main_text(_read(spark, data_dir, "pages"))


def shard_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shard of each document among eight, its place there, and its shard among nine."""
    return sharding.shard_places(_read(spark, data_dir, "documents"))


def fill_in_middle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document arranged for fill-in-the-middle training, as checksums, with a proof that the text can be rebuilt."""
    return fill_middle.digests(_read(spark, data_dir, "documents"))
