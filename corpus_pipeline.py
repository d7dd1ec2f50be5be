"""Training-corpus pipeline: from raw documents to mixed, shuffled shards."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geosift.llm import decontamination, mixing, near_duplicates, repetition, sharding, tables

SHARDS = 40


def quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short or repeat themselves too much."""
    return repetition.without_repetitive(docs)


def deduplication(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document, the one with the smallest id, of each class of near duplicates."""
    return near_duplicates.without_duplicates(docs)


def decontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    return decontamination.without_leaks(docs, tables.read(spark, sf_dir, "benchmark"))


def mixture(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or thin the documents of each source to its share of the training words."""
    return mixing.mixed(docs, weights=(3, 1, 2), volume=1.5)


def shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All rows in random order, with the shard and slot of each."""
    placed = sharding.shuffled(docs, SHARDS)
    return placed.select("row.*", *[F.col(c).alias(tables.free_name(c, docs.columns)) for c in ("shard", "slot")])


STAGES = [
    ("quality rules", quality),
    ("near duplicates", deduplication),
    ("benchmark decontamination", decontaminated),
    ("source mixture", mixture),
    ("shards", shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages on the table `documents`, each written as Parquet before the next one reads it."""
    docs = tables.read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = tables.stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
