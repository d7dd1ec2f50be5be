"""Reading tables and writing intermediate results for the corpus jobs."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Table `name` of the folder `data_dir`, which may be in any store Spark can read."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def shared_folder(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`, which driver and executors share."""
    folder = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if folder is None:
        raise RuntimeError("set spark.checkpoint.dir to a folder that the driver and all executors share")
    return folder.rstrip("/")


def new_folder(spark: SparkSession, label: str) -> str:
    """An unused path in the shared folder for what one run writes."""
    return f"{shared_folder(spark)}/{label}-{uuid.uuid4().hex}"


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write a result to the shared folder and read it back.

    Later steps then start from files that survive the loss of executors, and a result
    that several steps read is computed once."""
    path = new_folder(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def free_name(name: str, taken: list[str]) -> str:
    """`name`, with underscores added while one of the `taken` columns has it already.

    Spark ignores case in column names, so this does too."""
    used = {c.lower() for c in taken}
    while name.lower() in used:
        name += "_"
    return name
