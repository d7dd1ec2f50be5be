"""Similarity measures over token sets, as column expressions on a table of pairs.

`I` and `K` are the input's and the candidate's distinct token arrays. Everything here is
native except the LCS length inside `token_set_ratio`, which is computed only for pairs
that reach the general case (see `functions.fuzzy`).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geosift.functions.fuzzy import lcs_length_udf
from geosift.functions.text import as_column


def overlap(i: Column | str, k: Column | str) -> Column:
    return F.size(F.array_intersect(as_column(i), as_column(k)))


def share(part: Column, whole: Column) -> Column:
    """part / whole in doubles; 0 when the whole is 0."""
    return F.coalesce(F.try_divide(part.cast("double"), whole.cast("double")), F.lit(0.0))


def jaccard(i: Column | str, k: Column | str) -> Column:
    """|I & K| / |I | K| in doubles; 0 when both are empty."""
    i, k = as_column(i), as_column(k)
    return share(F.size(F.array_intersect(i, k)), F.size(F.array_union(i, k)))


def containment(i: Column | str, k: Column | str) -> Column:
    """|I & K| / |K|; 0 when K is empty."""
    i, k = as_column(i), as_column(k)
    return share(F.size(F.array_intersect(i, k)), F.size(k))


def stop_array(stop: Sequence[str]) -> Column:
    return F.array(*[F.lit(s) for s in stop]) if stop else F.array().cast("array<string>")


def effective_overlap(i: Column | str, k: Column | str, stop: Sequence[str]) -> Column:
    """Number of shared tokens outside the stop list."""
    return F.size(F.array_except(F.array_intersect(as_column(i), as_column(k)), stop_array(stop)))


def primary_overlap(i: Column | str, k: Column | str, stop: Sequence[str]) -> Column:
    """True if a shared token outside the stop list is longer than 2 characters."""
    shared = F.array_except(F.array_intersect(as_column(i), as_column(k)), stop_array(stop))
    return F.exists(shared, lambda t: F.length(t) > 2)


def _indel(d: Column, total: Column) -> Column:
    """100 - 100 * d / total; null when total is 0 (empty sides are decided before)."""
    return F.lit(100.0) - F.try_divide(F.lit(100.0) * d.cast("double"), total.cast("double"))


def with_shared(df: DataFrame, i: str = "I", k: str = "K", out: str = "_shared") -> DataFrame:
    """Add the sorted shared tokens of two distinct token arrays, computed once per pair.
    Overlap, containment, Jaccard and the token-set ratio are all derived from it."""
    return df.withColumn(out, F.array_sort(F.array_intersect(i, k)))


def with_token_set_ratio(df: DataFrame, i: str = "I", k: str = "K", out: str = "token_set", shared: str = "_shared") -> DataFrame:
    """Add the token-set ratio, 0 to 100, of two distinct token arrays.

    0 if either set is empty; 100 if one contains the other. Otherwise, with `x` the
    sorted shared tokens joined by spaces and `a`, `b` = `x` followed by each side's sorted
    remainder, the best of ratio(a, b), ratio(x, a) and ratio(x, b). `x` is a prefix of
    `a` and `b`, so ratio(x, a) and ratio(x, b) need no LCS, and LCS(a, b) is the prefix
    plus the LCS of the two remainders. That LCS (a Python UDF) is computed only when its
    upper bound, the shorter remainder, could beat the other two ratios.

    Each intermediate is its own column, computed once per pair; the helper columns are
    dropped again."""
    d = df if shared in df.columns else with_shared(df, i, k, shared)
    drop_shared = shared not in df.columns
    d = d.select(
        "*",
        F.array_join(F.array_sort(F.array_except(i, k)), " ").alias("_ts_ra"),
        F.array_join(F.array_sort(F.array_except(k, i)), " ").alias("_ts_rb"),
        F.length(F.array_join(shared, " ")).alias("_ts_lx"),
        F.size(i).alias("_ts_ni"),
        F.size(k).alias("_ts_nk"),
        F.size(shared).alias("_ts_no"),
    )
    lx, ra, rb = F.col("_ts_lx"), F.length("_ts_ra"), F.length("_ts_rb")
    prefix = F.when(lx > 0, lx + 1).otherwise(F.lit(0))
    d = d.select(
        "*",
        (prefix + ra).alias("_ts_la"),
        (prefix + rb).alias("_ts_lb"),
        prefix.alias("_ts_prefix"),
        ((F.col("_ts_ni") > F.col("_ts_no")) & (F.col("_ts_nk") > F.col("_ts_no")) & (F.col("_ts_no") >= 0)).alias("_ts_general"),
    )
    la, lb, pre = F.col("_ts_la"), F.col("_ts_lb"), F.col("_ts_prefix")
    native = F.greatest(_indel(la - lx, lx + la), _indel(lb - lx, lx + lb))
    bound = _indel(la + lb - 2 * (pre + F.least(ra, rb)), la + lb)
    d = d.select("*", native.alias("_ts_native"), (F.col("_ts_general") & (bound > native)).alias("_ts_needed"))
    needed = F.col("_ts_needed")
    d = d.withColumn("_ts_lcs", lcs_length_udf(F.when(needed, F.col("_ts_ra")), F.when(needed, F.col("_ts_rb"))))
    r_ab = _indel(la + lb - 2 * (pre + F.col("_ts_lcs")), la + lb)
    ratio = (
        F.when((F.col("_ts_ni") == 0) | (F.col("_ts_nk") == 0), F.lit(0.0))
        .when(~F.col("_ts_general"), F.lit(100.0))
        .when(needed, F.greatest(r_ab, F.col("_ts_native")))
        .otherwise(F.col("_ts_native"))
    )
    d = d.withColumn(out, ratio)
    helpers = [c for c in d.columns if c.startswith("_ts_")] + ([shared] if drop_shared else [])
    return d.drop(*helpers)


def mentioned_terms(text: Column | str, terms: Sequence[str]) -> Column:
    """The terms occurring as substrings of `text`, in list order."""
    return F.filter(stop_array(terms), lambda t: F.instr(as_column(text), t) > 0)


def area_conflict(text_i: Column | str, text_k: Column | str, areas: Sequence[str]) -> Column:
    """True if both texts mention areas (by substring) and the two sets differ."""
    return mentions_differ(mentioned_terms(text_i, areas), mentioned_terms(text_k, areas))


def mentions_differ(a: Column | str, b: Column | str) -> Column:
    """True if neither of two `mentioned_terms` is empty and they differ. Both are in the order of one
    list, so equal sets are equal arrays."""
    a, b = as_column(a), as_column(b)
    return (F.size(a) > 0) & (F.size(b) > 0) & (a != b)


def building_boost(flag_i: Column | str, flag_k: Column | str) -> Column:
    """0.10 when both sides name a building, else 0."""
    return F.when(as_column(flag_i) & as_column(flag_k), F.lit(0.10)).otherwise(F.lit(0.0))


def building_penalty(flag_i: Column | str, flag_k: Column | str) -> Column:
    """0.05 when exactly one side names a building, else 0."""
    return F.when(as_column(flag_i) != as_column(flag_k), F.lit(0.05)).otherwise(F.lit(0.0))


def flag_building_tokens(tokens: Column | str, keywords: Sequence[str]) -> Column:
    """True if the tokens share a word with the keywords (phrases split into words)."""
    kw_words = sorted({w for k in keywords for w in k.split()})
    return F.arrays_overlap(as_column(tokens), stop_array(kw_words)) & F.lit(True)


def flag_building_substring(text: Column | str, keywords: Sequence[str]) -> Column:
    """True if any keyword occurs anywhere in the text."""
    return F.exists(stop_array(list(keywords)), lambda t: F.instr(as_column(text), t) > 0)
