"""Writers: CSV results, the history export by month and the postcode-bucketed store."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from geosift.functions.text import clean_postcode
from geosift.sources.versions import latest_version, new_version, publish_version

#: Column that the postcode store adds: the cleaned postcode.
POSTCODE_KEY = "postcode_key"


def csv_sink(df: DataFrame, path: str, partition_by: Sequence[str] = (), header: bool = True) -> None:
    """Write UTF-8 CSV, by default with a header, to a new folder. Fields holding a comma, quote or line break are
    quoted with quotes doubled (RFC 4180), so `read_csv_text` gives the rows back."""
    w = df.write.option("header", header).option("encoding", "UTF-8").option("escape", '"')
    w = w.option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.csv(path)


def read_csv_text(spark: SparkSession, path: str) -> DataFrame:
    """Read CSV written by `csv_sink` back with every column as text. A null is written
    as an empty field, so every empty field reads back as ""."""
    df = (
        spark.read.option("header", True)
        .option("multiLine", True)
        .option("escape", '"')
        .option("encoding", "UTF-8")
        .option("inferSchema", False)
        .csv(path)
    )
    return df.na.fill("")


def parquet_export(df: DataFrame, path: str, partition_col: str = "data_date") -> tuple[int, str]:
    """Write `df` as Parquet with one folder per value of `partition_col`, as the new version
    of the export at `path`. Returns the number of rows written and the folder that holds them.

    The count is taken by an observation on the write itself, so the data is read once.
    No shuffle precedes the write: each task sorts its rows by month and writes one file
    per month it holds, so a large month is written by many tasks in parallel."""
    obs = Observation("export")
    location = new_version(path)
    df.observe(obs, F.count(F.lit(1)).alias("rows")).write.partitionBy(partition_col).parquet(location)
    publish_version(df.sparkSession, path, location)
    return int(obs.get["rows"]), location


def read_export(spark: SparkSession, path: str) -> DataFrame | None:
    """The newest export that `parquet_export` wrote to `path`; earlier ones count no more."""
    location = latest_version(spark, path)
    return None if location is None else spark.read.parquet(location)


def postcode_layout(spark: SparkSession, history: DataFrame, table: str, path: str, buckets: int = 64) -> bool:
    """Store `history` as a table bucketed and sorted by `postcode_key`, the cleaned postcode,
    so `postcode_rows` reads one bucket and a join on that column needs no shuffle of this side.

    Does nothing if the table already exists. If it is unknown to this session's catalog
    but `path` holds a complete store (written by an earlier session), the table is
    registered over that with the same bucketing and nothing is written.
    Returns True when it wrote the table."""
    if spark.catalog.tableExists(table):
        return False
    keyed = history.withColumn(POSTCODE_KEY, clean_postcode("postcode"))
    stored = latest_version(spark, path)
    if stored is not None:
        columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in keyed.schema.fields)
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {table} ({columns}) USING parquet "
            f"CLUSTERED BY ({POSTCODE_KEY}) SORTED BY ({POSTCODE_KEY}) INTO {buckets} BUCKETS LOCATION '{stored}'"
        )
        return False
    location = new_version(path)
    keyed.write.option("path", location).bucketBy(buckets, POSTCODE_KEY).sortBy(POSTCODE_KEY).format("parquet").saveAsTable(table)
    publish_version(spark, path, location)
    return True


def postcode_rows(spark: SparkSession, table: str, postcode: str) -> DataFrame:
    """Rows of one postcode, however it was padded, from a table that `postcode_layout` stored."""
    return spark.table(table).where(F.col(POSTCODE_KEY) == postcode).drop(POSTCODE_KEY)
