"""Task-board jobs over the processing task log."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from geosift.operators import tasks as TK
from geosift.plans.common import table

# The day the board jobs show when none is given.
BOARD_DAY = dt.date(2025, 6, 15)


def _day_view(spark: SparkSession, d: str, day: dt.date | None) -> DataFrame:
    return TK.task_day_view(table(spark, d, "task_log"), day or BOARD_DAY)


def task_day_view(spark: SparkSession, d: str, day: dt.date | None = None) -> DataFrame:
    """Task rows of one day's pools, last row first."""
    return _day_view(spark, d, day)


def latest_activity(spark: SparkSession, d: str) -> DataFrame:
    """The latest parseable time among each task row's start, end and pool-up times."""
    log = table(spark, d, "task_log")
    return log.select("ord", TK.latest_activity(log).alias("latest"))


def latest_pool(spark: SparkSession, d: str, day: dt.date | None = None) -> DataFrame:
    """The day's pool with the latest activity."""
    return TK.latest_pool(_day_view(spark, d, day))


def task_pool_view(spark: SparkSession, d: str, day: dt.date | None = None, pool: str | None = None) -> DataFrame:
    """Rows of one pool of the day (the latest pool by default), last row first."""
    return TK.task_pool_view(_day_view(spark, d, day), pool)


def pool_names(spark: SparkSession, d: str, day: dt.date | None = None) -> DataFrame:
    """Sorted distinct pool names of the day."""
    return TK.pool_names(_day_view(spark, d, day))


def task_board_daily(spark: SparkSession, d: str) -> DataFrame:
    """For every day at once, the latest pool and its rows, newest first."""
    return TK.task_board(table(spark, d, "task_log"))


# DuckDB statements that state what the task-board jobs return, over the tables as views
# under their own names. The tests compare each job with its statement.

_LATEST = """list_max([
  try_strptime(trim(start_time), ['%Y-%m-%d %H:%M:%S', '%Y-%m-%dT%H:%M:%S', '%d/%m/%Y %H:%M:%S']),
  try_strptime(trim(end_time), ['%Y-%m-%d %H:%M:%S', '%Y-%m-%dT%H:%M:%S', '%d/%m/%Y %H:%M:%S']),
  try_strptime(trim(pool_up), ['%Y-%m-%d %H:%M:%S', '%Y-%m-%dT%H:%M:%S', '%d/%m/%Y %H:%M:%S'])])"""

LATEST_ACTIVITY_SQL = f"SELECT ord, {_LATEST} AS latest FROM task_log"

_DAY_VIEW = "SELECT * FROM task_log WHERE starts_with(pool_name, 'PoolMaster_20250615')"

DAY_VIEW_SQL = f"""
SELECT row_number() OVER (ORDER BY ord DESC) AS "rank", ord, name, pool_name, tab, start_time, end_time, time_done, load, pool_up
FROM ({_DAY_VIEW})
"""

DAY_POOL_NAMES_SQL = f"""
SELECT pool_name, row_number() OVER (ORDER BY pool_name) AS pos
FROM (SELECT DISTINCT pool_name FROM ({_DAY_VIEW}) WHERE pool_name IS NOT NULL)
"""

_DAY_LATEST_POOL = f"""
SELECT pool_name FROM (
  SELECT pool_name, max({_LATEST}) AS latest, min(ord) AS first_ord
  FROM ({_DAY_VIEW}) WHERE pool_name IS NOT NULL AND pool_name <> '' GROUP BY pool_name
) ORDER BY latest DESC NULLS LAST, first_ord DESC LIMIT 1
"""

DAY_LATEST_POOL_SQL = _DAY_LATEST_POOL

DAY_LATEST_POOL_ROWS_SQL = f"""
SELECT row_number() OVER (ORDER BY v.ord DESC) AS "rank", v.ord, v.pool_name
FROM ({_DAY_VIEW}) AS v JOIN ({_DAY_LATEST_POOL}) AS p USING (pool_name)
"""

_DATED = f"""
SELECT *, {_LATEST} AS latest,
  try_strptime(regexp_extract(pool_name, '^PoolMaster_([0-9]{{8}})', 1), '%Y%m%d')::DATE AS day
FROM task_log
"""

_DAILY_WINNERS = f"""
SELECT day, pool_name FROM (
  SELECT day, pool_name, row_number() OVER (PARTITION BY day ORDER BY latest DESC NULLS LAST, first_ord DESC) AS r
  FROM (SELECT day, pool_name, max(latest) AS latest, min(ord) AS first_ord FROM ({_DATED})
        WHERE day IS NOT NULL GROUP BY day, pool_name)
) WHERE r = 1
"""

DAILY_BOARD_SQL = f"""
SELECT d.day, d.pool_name, d.ord, row_number() OVER (PARTITION BY d.day ORDER BY d.ord DESC) AS "rank"
FROM ({_DATED}) AS d JOIN ({_DAILY_WINNERS}) AS w ON d.day = w.day AND d.pool_name = w.pool_name
"""

DAILY_LATEST_POOL_SQL = _DAILY_WINNERS
