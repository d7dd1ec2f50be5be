"""Stores that grow by named parts, each of which counts once however often it is written.

A part is a load or a batch. Its rows go to new files, and only when these are complete is the part
listed. Readers take the newest listed writing of each part. So a part that is written again after a
failure replaces itself, one that broke off is never read, and files of other parts stay untouched."""

from __future__ import annotations

import time
import uuid
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

PARTS = "part string, writing string, written long"


def add_part(rows: DataFrame, path: str, part: str, partition_by: Sequence[str] = ()) -> None:
    """Write `rows` as the part `part` of the store at `path`, in folders by `partition_by`."""
    writing = f"w{uuid.uuid4().hex}"
    marked = rows.withColumn("writing", F.lit(writing))
    marked.write.mode("append").partitionBy(*partition_by, "writing").parquet(f"{path}/rows")
    entry = rows.sparkSession.range(1, numPartitions=1).select(F.lit(part).alias("part"), F.lit(writing).alias("writing"), F.lit(time.time_ns()).alias("written"))
    entry.write.mode("append").parquet(f"{path}/parts")


def _read(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException:  # nothing written yet
        return spark.createDataFrame([], schema)


def has_part(spark: SparkSession, path: str, part: str) -> bool:
    return not _read(spark, f"{path}/parts", PARTS).where(F.col("part") == part).isEmpty()


def read_parts(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """The rows of all parts, with the columns of `schema` in its order."""
    current = _read(spark, f"{path}/parts", PARTS).groupBy("part").agg(F.max_by("writing", "written").alias("writing"))
    rows = _read(spark, f"{path}/rows", StructType([*schema.fields]).add("writing", "string"))
    return rows.join(current, "writing", "left_semi").select(*schema.names)
