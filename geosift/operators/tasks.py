"""Task-log views: day and pool views, latest activity, the latest pool per day."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geosift.functions.text import strip_ws
from geosift.operators.candidates import position_by_text, position_by_unique

POOL_PREFIX = "PoolMaster_"

# Time formats accepted in the task log's start, end and pool-up cells.
TIME_FORMATS = ("yyyy-MM-dd HH:mm:ss", "yyyy-MM-dd'T'HH:mm:ss", "d/M/yyyy H:mm:ss")

TIME_COLUMNS = ("start_time", "end_time", "pool_up")


def parse_time(c: Column | str) -> Column:
    """The first format that parses the trimmed text, else null (`n/a`, "", a bare time)."""
    t = strip_ws(c)
    return F.coalesce(*[F.try_to_timestamp(t, F.lit(f)) for f in TIME_FORMATS])


def latest_activity(log: DataFrame) -> Column:
    """The latest parseable time among start, end and pool-up; null if none parses."""
    return F.greatest(*[parse_time(c) for c in TIME_COLUMNS])


def pool_day(pool_name: Column | str) -> Column:
    """The date in `PoolMaster_<yyyymmdd>...` (case-sensitive prefix), null if not valid."""
    p = F.col(pool_name) if isinstance(pool_name, str) else pool_name
    digits = F.regexp_extract(p, "^" + POOL_PREFIX + "([0-9]{8})", 1)
    return F.when(digits != "", F.try_to_date(digits, "yyyyMMdd"))


def task_day_view(log: DataFrame, day: dt.date | None = None) -> DataFrame:
    """Rows whose pool name starts with `PoolMaster_<yyyymmdd>` for the day (today by
    default), numbered `rank` from 1 at the highest `ord`."""
    day = day or dt.date.today()
    prefix = POOL_PREFIX + day.strftime("%Y%m%d")
    rows = log.where(F.col("pool_name").startswith(prefix))
    return position_by_unique(rows, [], "ord", "rank", descending=True).select("rank", *log.columns)


def pool_stats(day_log: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Per pool (and `by` columns): the latest activity and the first `ord`."""
    named = day_log.where(F.col("pool_name").isNotNull() & (F.col("pool_name") != ""))
    return named.groupBy(*by, "pool_name").agg(
        F.max(latest_activity(named)).alias("latest"), F.min("ord").alias("first_ord")
    )


def pick_latest_pool(stats: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """The pool with the latest activity; ties and days without any parsed time go to the
    pool whose first row comes last. A partial aggregate: no group is sorted."""
    key = F.struct(F.col("latest").isNotNull(), F.col("latest"), F.col("first_ord"))
    return stats.groupBy(*by).agg(F.max_by("pool_name", key).alias("pool_name"))


def latest_pool(day_log: DataFrame) -> DataFrame:
    """One row with the day's latest pool; none if the view is empty."""
    return pick_latest_pool(pool_stats(day_log)).where(F.col("pool_name").isNotNull())


def task_pool_view(day_log: DataFrame, pool: str | None = None) -> DataFrame:
    """Rows of one pool (default: the latest pool), `rank` 1 at the highest `ord`."""
    if pool is None:
        rows = day_log.join(latest_pool(day_log), "pool_name", "left_semi")
    else:
        rows = day_log.where(F.col("pool_name") == F.lit(pool))
    return position_by_unique(rows.select("ord", "pool_name"), [], "ord", "rank", descending=True).select("rank", "ord", "pool_name")


def pool_names(day_log: DataFrame) -> DataFrame:
    """Sorted distinct non-null pool names, numbered `pos` in code-point order."""
    names = day_log.where(F.col("pool_name").isNotNull()).select("pool_name").distinct()
    return position_by_text(names, [], "pool_name", "pos").select("pool_name", "pos")


def task_board(log: DataFrame) -> DataFrame:
    """Every day at once: the day's latest pool and that pool's rows, `rank` 1 at its
    highest `ord`. Days come from the pool names; rows without a valid day are left out."""
    dated = log.withColumn("day", pool_day("pool_name")).where(F.col("day").isNotNull())
    winners = pick_latest_pool(pool_stats(dated, ("day",)), ("day",))
    rows = dated.join(winners, ["day", "pool_name"], "left_semi").select("day", "pool_name", "ord")
    return position_by_unique(rows, ["day", "pool_name"], "ord", "rank", descending=True).select("day", "pool_name", "ord", "rank")
