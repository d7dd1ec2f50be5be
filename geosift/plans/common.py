"""Shared pieces of the end-to-end jobs: table loading, vocabularies and publishing."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from geosift.functions.vocab import Vocab, collect_keywords, keyword_dictionary, load_vocab
from geosift.operators.pick import attach_matches, match_rate
from geosift.session import fresh_path, materialize, read_table
from geosift.sources.sinks import csv_sink


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_table(spark, data_dir, name)


def vocab(spark: SparkSession, data_dir: str) -> Vocab:
    return load_vocab(read_table(spark, data_dir, "match_vocab"))


def building_keywords(spark: SparkSession, data_dir: str) -> list[str]:
    return collect_keywords(keyword_dictionary(read_table(spark, data_dir, "building_sheet")))


def require_columns(df: DataFrame, cols: list[str]) -> None:
    missing = [c for c in cols if c not in df.columns]
    if missing:
        raise ValueError(f"input lacks columns {missing}")


def write_matches(
    spark: SparkSession,
    inputs: DataFrame,
    winners: DataFrame,
    label: str,
    result_cols: tuple[str, ...] = ("ll", "matched_key", "score"),
    matched: Column | None = None,
    out_dir: str | None = None,
    miss: dict | None = None,
) -> DataFrame:
    """Attach winners to every input row, write all input columns plus the results as
    UTF-8 CSV, report the match rate, and return what was written.

    The attached table is checkpointed first, so writing, counting and returning it
    read the matching work once."""
    full = materialize(attach_matches(inputs, winners, result_cols, miss=miss))
    path = out_dir or fresh_path(spark, label)
    csv_sink(full, path)
    cond = matched if matched is not None else (F.col("score") > 0)
    rate = match_rate(full, cond).first()
    print(f"{label}: matched {rate['matched']} of {rate['total']} ({rate['pct']}%), written to {path}")
    return full


def publish_matches(
    spark: SparkSession,
    inputs: DataFrame,
    winners: DataFrame,
    label: str,
    result_cols: tuple[str, ...] = ("ll", "matched_key", "score"),
    **options,
) -> DataFrame:
    """As `write_matches`, but returns only `row_id` and the result columns."""
    return write_matches(spark, inputs, winners, label, result_cols, **options).select("row_id", *result_cols)
