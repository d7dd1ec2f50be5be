"""Results that are replaced as a whole, without a moment in which readers find none.

Each write goes to a new folder under the result's path. Only when it is complete is it listed
as a version, and readers take the newest one listed. A write that breaks off is never read.
Older versions stay until their owner removes them: nothing is deleted or overwritten here."""

from __future__ import annotations

import time
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession
from pyspark.sql import functions as F


def new_version(path: str) -> str:
    """An unused folder for the next version of the result at `path`."""
    return f"{path.rstrip('/')}/{uuid.uuid4().hex}"


def publish_version(spark: SparkSession, path: str, location: str) -> None:
    """List the complete folder `location` as the newest version of the result at `path`."""
    entry = spark.range(1, numPartitions=1).select(F.lit(time.time_ns()).alias("written"), F.lit(location).alias("location"))
    entry.write.mode("append").parquet(f"{path.rstrip('/')}/versions")


def latest_version(spark: SparkSession, path: str) -> str | None:
    """The folder of the newest complete version of the result at `path`; None without one."""
    try:
        versions = spark.read.schema("written long, location string").parquet(f"{path.rstrip('/')}/versions")
    except AnalysisException:  # no such folder
        return None
    return versions.agg(F.max_by("location", "written")).first()[0]
