"""Geocoding of addresses as they are uploaded, with each upload batch's match rate kept current.

Uploads are an append-only stream of files. Every trigger matches the rows that are new, stores them
with their results, and publishes the match rates over everything stored. The stored rows, the counts
behind the rates and the stream's progress lie under one path. A trigger that is repeated after a
failure replaces what its first run stored, so a stop loses no row and counts none twice."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from geosift.operators.pick import attach_matches
from geosift.session import materialize
from geosift.sources.parts import add_part, read_parts
from geosift.sources.versions import latest_version, new_version, publish_version

MATCHES = StructType().add("row_id", "long").add("batch", "string").add("ll", "string").add("matched_key", "string").add("score", "double")
COUNTS = StructType().add("batch", "string").add("total", "long").add("matched", "long")
RATES = "batch string, total long, matched long, pct double"

#: How often new uploads are looked for.
REFRESH = "120 seconds"


def store_matches(uploads: DataFrame, winners: Callable[[DataFrame], DataFrame], path: str, part: str) -> None:
    """Match the rows of one trigger, store them as `part` and publish the match rates.

    `winners` takes the uploaded rows and gives `row_id`, `ll`, `matched_key` and `score` of those
    with a match. A row counts as matched if its `ll` is not empty."""
    spark = uploads.sparkSession
    uploads = materialize(uploads)
    matches = materialize(attach_matches(uploads.select("row_id", "batch"), winners(uploads)))
    add_part(matches.select(*MATCHES.names), f"{path}/matches", part)
    found = F.count_if(F.coalesce(F.col("ll") != "", F.lit(False)))
    add_part(matches.groupBy("batch").agg(F.count(F.lit(1)).alias("total"), found.alias("matched")), f"{path}/counts", part)

    counts = read_parts(spark, f"{path}/counts", COUNTS).groupBy("batch").agg(F.sum("total").alias("total"), F.sum("matched").alias("matched"))
    location = new_version(f"{path}/rates")
    counts.withColumn("pct", F.bround(F.lit(100.0) * F.col("matched") / F.col("total"), 1)).write.parquet(location)
    publish_version(spark, f"{path}/rates", location)


def start_upload_matching(
    spark: SparkSession,
    source: str,
    schema: StructType,
    winners: Callable[[DataFrame], DataFrame],
    path: str,
    refresh: str | None = REFRESH,
    files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Follow the Parquet files at `source`, a folder or a glob, and keep matches and rates at `path`.

    Started again with the same `path` it goes on where it stopped. With `refresh=None` it works
    off what is there and ends."""
    reader = spark.readStream.schema(schema)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)

    def trigger(uploads: DataFrame, number: int) -> None:
        store_matches(uploads, winners, path, str(number))

    writer = reader.parquet(source).writeStream.foreachBatch(trigger).option("checkpointLocation", f"{path}/progress")
    return (writer.trigger(availableNow=True) if refresh is None else writer.trigger(processingTime=refresh)).start()


def read_matches(spark: SparkSession, path: str) -> DataFrame:
    """Every uploaded row once, with its result."""
    return read_parts(spark, f"{path}/matches", MATCHES)


def read_match_rates(spark: SparkSession, path: str) -> DataFrame:
    """Rows, matched rows and percentage of each upload batch, as last published."""
    location = latest_version(spark, f"{path}/rates")
    return spark.createDataFrame([], RATES) if location is None else spark.read.schema(RATES).parquet(location)
