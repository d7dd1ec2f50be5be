"""Profiles of address history and key lists: counts, previews, duplicates, categories."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from geosift.operators.candidates import position_by_text, position_by_unique
from geosift.operators.filters import noisy_name
from geosift.operators.places import category_hits
from geosift.functions.text import strip_ws


def _months_frame(spark: SparkSession, months: Sequence[int]) -> DataFrame:
    return spark.createDataFrame([(int(m), i) for i, m in enumerate(months)], "data_date int, _mpos int")


def monthly_counts(history: DataFrame, months: Sequence[int]) -> DataFrame:
    """Rows per listed month, zeros included (the month filter reaches the scan)."""
    counts = history.where(F.col("data_date").isin(list(months))).groupBy("data_date").agg(F.count(F.lit(1)).alias("rows"))
    listed = _months_frame(history.sparkSession, months)
    return listed.join(counts, "data_date", "left").select("data_date", F.coalesce("rows", F.lit(0)).cast("long").alias("rows"))


def monthly_preview(history: DataFrame, months: Sequence[int], n: int = 3, columns: Sequence[str] = ("ord", "address", "postcode", "ll")) -> DataFrame:
    """The `n` lowest-`ord` rows of each listed month, numbered `pos` from 1. The window
    has a rank limit, so each task keeps only `n` rows per month before the shuffle."""
    w = Window.partitionBy("data_date").orderBy("ord")
    return (
        history.where(F.col("data_date").isin(list(months)))
        .withColumn("pos", F.row_number().over(w))
        .where(F.col("pos") <= n)
        .select("data_date", "pos", *columns)
    )


def monthly_history_profile(history: DataFrame, months: Sequence[int], n: int = 3) -> DataFrame:
    """Per listed month its row count and first `n` rows; a month without rows gives one
    row with position 0 and null values."""
    counts = monthly_counts(history, months)
    preview = monthly_preview(history, months, n).withColumnRenamed("pos", "position")
    joined = counts.join(preview, "data_date", "left")
    return joined.select(
        "data_date",
        "rows",
        F.coalesce("position", F.lit(0)).cast("int").alias("position"),
        "ord",
        "address",
        "postcode",
        "ll",
    )


def key_counts(keys: DataFrame, key_col: str = "key") -> DataFrame:
    """Per exact key (nulls skipped): rows and the lowest `ord`."""
    return keys.where(F.col(key_col).isNotNull()).groupBy(key_col).agg(
        F.count(F.lit(1)).alias("count"), F.min("ord").alias("first_ord")
    )


def most_frequent_key(keys: DataFrame, key_col: str = "key") -> DataFrame:
    """The key with most rows; ties to the key seen first. One row, or none without keys."""
    top = key_counts(keys, key_col).agg(
        F.max_by(F.struct(F.col(key_col).alias("key"), "count"), F.struct(F.col("count"), -F.col("first_ord"))).alias("_t")
    )
    return top.select("_t.key", "_t.count").where(F.col("key").isNotNull())


def duplicate_keys(keys: DataFrame, key_col: str = "key") -> DataFrame:
    """Keys seen more than once with their count, first `ord` and `rank` by first
    appearance. Each first `ord` belongs to one row, so the rank is computed in bounded
    `ord` ranges instead of one global sort."""
    dup = key_counts(keys, key_col).where(F.col("count") > 1)
    return position_by_unique(dup, [], "first_ord", "rank").select(F.col(key_col).alias("key"), "count", "first_ord", "rank")


def category_names(keys: DataFrame, categories: Sequence[tuple[str, Sequence[str]]], key_col: str = "key") -> DataFrame:
    """Per category, the distinct trimmed keys that carry it and are not bare street
    names, numbered `pos` in code-point order."""
    trimmed = keys.where(F.col(key_col).isNotNull()).select(strip_ws(key_col).alias("key"))
    kept = trimmed.where(~noisy_name(F.col("key")))
    tagged = kept.select("key", F.explode(category_hits("key", categories)).alias("category")).distinct()
    return position_by_text(tagged, ["category"], "key", "pos").select("category", "key", "pos")


def category_report(names: DataFrame, categories: Sequence[str]) -> DataFrame:
    """The category lists side by side: row `position` holds the n-th key of each list,
    "" where a list is shorter; rows run to the longest list."""
    cats = list(categories)
    wide = names.groupBy(F.col("pos").alias("position")).pivot("category", cats).agg(F.first("key"))
    for c in cats:
        if c not in wide.columns:
            wide = wide.withColumn(c, F.lit(None).cast("string"))
    return wide.select(F.col("position").cast("int"), *[F.coalesce(F.col(c), F.lit("")).alias(c) for c in cats])


def key_summary(keys: DataFrame, key_col: str = "key") -> DataFrame:
    """One row: the commonest key, the first five duplicates joined by ", " (or "-"), the
    number of duplicated keys and all duplicates joined by "; "; no row without keys.

    One aggregate over the per-key counts gives both the top key (`max_by`, combined
    map-side) and the duplicates. `all_duplicates` is one text holding every duplicated
    key, so it grows with the list; for large lists read `duplicate_keys` instead."""
    counts = key_counts(keys, key_col)
    dup = F.when(F.col("count") > 1, F.struct("first_ord", F.col(key_col).alias("k")))
    row = counts.agg(
        F.max_by(F.col(key_col), F.struct(F.col("count"), -F.col("first_ord"))).alias("top_key"),
        F.sort_array(F.collect_list(dup)).alias("_d"),
    )
    names = F.transform("_d", lambda x: x["k"])
    return row.where(F.col("top_key").isNotNull()).select(
        "top_key",
        F.when(F.size(names) > 0, F.array_join(F.slice(names, 1, 5), ", ")).otherwise(F.lit("-")).alias("first_duplicates"),
        F.size(names).cast("long").alias("duplicate_count"),
        F.array_join(names, "; ").alias("all_duplicates"),
    )


#: Cells in a line of the report file, and its first line.
REPORT_WIDTH = 10
REPORT_HEADER = ["", "", "Building", "Education", "Mall", "Hospital", "Extra name 5", "Extra name 6", "Extra name 7", "Extra name 8"]
#: Labels of the summary lines and the columns of `key_summary` they show.
SUMMARY_LINES = [
    ("Most key use", "top_key"),
    ("Duplicate key", "first_duplicates"),
    ("number of duplicate", "duplicate_count"),
    ("list key duplicate", "all_duplicates"),
]


def report_lines(summary: DataFrame, report: DataFrame, categories: Sequence[str]) -> DataFrame:
    """`line` (from 1) and `cells` of the report file: a header and the summary, then from line 6 on
    the category lists in cells 3 to 7. No lines without a summary."""

    def padded(cells: list, before: int = 0):
        texts = [F.lit("")] * before + cells
        return F.array(*texts, *[F.lit("")] * (REPORT_WIDTH - len(texts)))

    top = [padded([F.lit(t) for t in REPORT_HEADER])]
    top += [padded([F.lit(label), F.col(c).cast("string")]) for label, c in SUMMARY_LINES]
    head = summary.select(F.posexplode(F.array(*top)).alias("line", "cells")).select((F.col("line") + 1).alias("line"), "cells")
    lists = report.select((F.col("position") + 1 + len(SUMMARY_LINES)).alias("line"), padded([F.col(c) for c in categories], before=2).alias("cells"))
    return head.unionAll(lists)
