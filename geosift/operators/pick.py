"""Picking one winner per input and attaching results to the inputs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MISS = {"ll": "", "matched_key": "", "score": 0.0}


def best_candidate(scored: DataFrame, rule: str, payload: Sequence[str], score: str = "score", order: str = "ord", by: str = "row_id") -> DataFrame:
    """One winner per `by` among scored candidate rows, without sorting any group.

    Rules, over candidates visited in `order`:
      * `first`: the first candidate.
      * `highest`: the highest score, the first on ties.
      * `running`: the first becomes best; a later one replaces it when its unrounded
        score exceeds the best's score rounded half to even. So 90.4 then 90.2 picks the
        second. Closed form: with R = round(s), the maximum of
        (R, s > R, s > R ? order : -order) — the last candidate above its rounding among
        those with the top R, else the first with the top R.

    `max_by` is a partial aggregate: each map task keeps one row per key before the shuffle.
    """
    s, o = F.col(score), F.col(order)
    if rule == "first":
        key = -o
    elif rule == "highest":
        key = F.struct(s, -o)
    elif rule == "running":
        r = F.bround(s, 0)
        key = F.struct(r, s > r, F.when(s > r, o).otherwise(-o))
    else:
        raise ValueError(f"unknown rule {rule!r}")
    cols = [order, score, *[p for p in payload if p not in (order, score)]]
    win = F.max_by(F.struct(*[F.col(c) for c in cols]), key)
    return scored.groupBy(by).agg(win.alias("_w")).select(by, *[F.col(f"_w.{c}").alias(c) for c in cols])


def attach_matches(inputs: DataFrame, winners: DataFrame, result_cols: Sequence[str] = ("ll", "matched_key", "score"), by: str = "row_id", miss: dict | None = None) -> DataFrame:
    """Every input row with the result columns of its winner, or the miss values.

    Existing columns of those names are replaced; all other input columns are kept."""
    miss = {**MISS, **(miss or {})}
    result_cols = list(result_cols)
    keep = [c for c in inputs.columns if c not in result_cols]
    w = winners.select(by, *[F.col(c).alias(f"_r_{c}") for c in result_cols])
    joined = inputs.select(*keep).join(w, by, "left")
    return joined.select(*keep, *[F.coalesce(F.col(f"_r_{c}"), F.lit(miss[c])).alias(c) for c in result_cols])


def match_rate(results: DataFrame, matched) -> DataFrame:
    """Matched count, total and percentage (one decimal, half to even; null if empty).

    `matched` is a boolean column expression, e.g. a non-empty coordinate or a score test."""
    agg = results.agg(F.count_if(F.coalesce(matched, F.lit(False))).alias("matched"), F.count(F.lit(1)).alias("total"))
    pct = F.bround(F.try_divide(F.lit(100.0) * F.col("matched"), F.col("total").cast("double")), 1)
    return agg.select(F.col("matched").cast("long"), F.col("total").cast("long"), pct.alias("pct"))
