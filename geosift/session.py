"""Session helpers: building a session, reading named tables, shared work folders."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def build_session(
    master: str = "local[*]", shuffle_partitions: int = 8, app: str = "geosift", driver_memory: str = "16g"
) -> SparkSession:
    """A session with the settings the jobs are tuned for.

    Adaptive execution re-plans joins from measured sizes and splits skewed shuffle
    partitions, which matters because one postcode can hold a large share of all rows.
    """
    return (
        SparkSession.builder.master(master)
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.driver.memory", driver_memory)
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table `name` stored as `<data_dir>/<name>.parquet`."""
    return spark.read.parquet(os.path.join(data_dir, f"{name}.parquet"))


def shared_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints and job outputs.

    It is read from `spark.checkpoint.dir` (or the context's checkpoint directory). Only a
    local-mode session without one gets a fresh temporary folder, because there the local
    disk is the whole cluster; on a real cluster the setting is required.
    """
    sc = spark.sparkContext
    path = sc.getCheckpointDir()
    if path is None:
        path = spark.conf.get("spark.checkpoint.dir", None)
    if path is None:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
        path = tempfile.mkdtemp(prefix="geosift-")
        spark.conf.set("spark.checkpoint.dir", path)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(path)
    return path.removeprefix("file:")


def fresh_path(spark: SparkSession, label: str) -> str:
    """A new, unused path under the shared folder for one run's output."""
    return os.path.join(shared_dir(spark), f"{label}-{uuid.uuid4().hex[:12]}")


def materialize(df: DataFrame) -> DataFrame:
    """Cut the lineage of a result that later steps read more than once.

    The checkpoint goes to the shared checkpoint folder, so a lost executor does not force
    the matching work above it to be recomputed.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)
