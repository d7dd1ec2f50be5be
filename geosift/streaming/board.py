"""The live task board: each day's latest active pool, kept current as task rows arrive.

The task log is read as an append-only stream of files. The streaming state is one small
aggregate per (day, pool): its latest activity and its first row. Every trigger publishes
the per-day winner, picked from those aggregates with the same rule as the batch board,
as a new version of the board, so readers always find a complete one. Late rows always count: there is no watermark, and the
state does not grow with the number of rows, only with the number of pools.

Progress is kept in the checkpoint folder, so a stopped query resumes where it left off;
re-running a batch after a failure rewrites the same result, so nothing is counted twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from geosift.operators.tasks import latest_activity, pick_latest_pool, pool_day
from geosift.session import fresh_path
from geosift.sources.versions import latest_version, new_version, publish_version

TASK_LOG_SCHEMA = (
    "ord long, name string, pool_name string, tab string, start_time string, end_time string, "
    "time_done string, load string, pool_up string"
)

BOARD_SCHEMA = "day date, pool_name string"

# How often the board is refreshed.
REFRESH = "120 seconds"


def day_pool_stats(log: DataFrame) -> DataFrame:
    """Per (day, pool): the latest activity and the first `ord` (a streaming aggregate)."""
    dated = log.withColumn("day", pool_day("pool_name")).where(
        F.col("day").isNotNull() & F.col("pool_name").isNotNull() & (F.col("pool_name") != "")
    )
    return dated.groupBy("day", "pool_name").agg(
        F.max(latest_activity(dated)).alias("latest"), F.min("ord").alias("first_ord")
    )


def start_live_latest_pool(
    spark: SparkSession,
    source: str,
    out_path: str,
    checkpoint: str,
    refresh: str | None = REFRESH,
    schema: str = TASK_LOG_SCHEMA,
    source_format: str = "parquet",
) -> StreamingQuery:
    """Start the board stream over task-log files at `source`, publishing `(day,
    pool_name)` as versions at `out_path`, which `read_board` reads. With `refresh=None` the query processes what is
    available and stops (for scheduled runs and tests)."""
    log = spark.readStream.schema(schema).format(source_format).load(source)
    stats = day_pool_stats(log)

    def publish(batch: DataFrame, epoch_id: int) -> None:
        winners = pick_latest_pool(batch, ("day",)).where(F.col("pool_name").isNotNull())
        location = new_version(out_path)
        winners.select("day", "pool_name").write.parquet(location)
        publish_version(spark, out_path, location)

    writer = stats.writeStream.outputMode("complete").foreachBatch(publish).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if refresh is None else writer.trigger(processingTime=refresh)
    return writer.start()


def read_board(spark: SparkSession, path: str) -> DataFrame:
    """The newest complete board at `path`; empty before the first one is published."""
    location = latest_version(spark, path)
    return spark.createDataFrame([], BOARD_SCHEMA) if location is None else spark.read.schema(BOARD_SCHEMA).parquet(location)


def live_latest_pool(spark: SparkSession, d: str) -> DataFrame:
    """Run the board stream over the task log in `d` until all rows are in, and return
    the published board: one row per day with its latest pool."""
    out = fresh_path(spark, "live_latest_pool")
    # A file stream watches a folder or a glob; the glob selects the task-log file(s).
    source = f"{d}/task_log.parque[t]"
    q = start_live_latest_pool(spark, source, f"{out}/board", f"{out}/checkpoint", refresh=None)
    q.awaitTermination()
    return read_board(spark, f"{out}/board")
