"""The corpus operators as jobs over a folder of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from twinledger.llm import (
    credentials,
    decontamination,
    exact_dedup,
    fill_in_middle,
    html_text,
    mixing,
    pii,
    quality,
    repeated_passages,
    sharding,
    simhash,
    vector_search,
)


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document is good text."""
    return quality.quality_scores(_table(spark, folder, "documents"), _table(spark, folder, "labels"))


def secret_report(spark: SparkSession, folder: str) -> DataFrame:
    """Credentials in each document, with copied examples told apart."""
    return credentials.secret_report(_table(spark, folder, "documents"))


def repeated_passage_report(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes of each document that repeat passages of earlier ones."""
    return repeated_passages.repeated_passage_report(_table(spark, folder, "documents"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of each web page."""
    return html_text.page_texts(_table(spark, folder, "pages"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents with nearly equal fingerprints."""
    return simhash.near_duplicate_groups(_table(spark, folder, "documents"))


def mixing_order(spark: SparkSession, folder: str) -> DataFrame:
    """The order in which documents of all sources are read by weight."""
    return mixing.mixing_order(_table(spark, folder, "documents"))


def contamination_report(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark passages in each document."""
    return decontamination.contamination_report(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents with equal texts and the one that stays."""
    return exact_dedup.exact_duplicates(_table(spark, folder, "documents"))


def shard_layout(spark: SparkSession, folder: str) -> DataFrame:
    """The shard and place of each document."""
    return sharding.shard_layout(_table(spark, folder, "documents"))


def pii_report(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in each document."""
    return pii.pii_report(_table(spark, folder, "documents"))


def fill_in_middle_texts(spark: SparkSession, folder: str) -> DataFrame:
    """How each document is rearranged for training on gaps."""
    return fill_in_middle.fill_in_middle_report(_table(spark, folder, "documents"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five closest vectors of every fiftieth one."""
    return vector_search.nearest_vectors(_table(spark, folder, "embeddings"))
