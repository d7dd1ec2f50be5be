"""Row filters and lookups on history, key lists and results."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from geosift.functions.text import clean_postcode, distinct_words, normalize_street, strip_ws, words
from geosift.functions.tokens import token_list_items
from geosift.operators.candidates import position_by_unique


def postcode_lookup(history: DataFrame, postcode: str, limit: int | None = 100) -> DataFrame:
    """History rows of one postcode (trimmed), lowest `ord` first, numbered `n` from 1;
    at most `limit` rows (`None` for all). The limit is applied per task before the final
    merge, so only `limit` rows per task are ever sorted together."""
    rows = history.where(clean_postcode("postcode") == F.lit(postcode.strip()))
    if limit is not None:
        rows = rows.orderBy("ord").limit(limit)
        return rows.withColumn("n", F.row_number().over(Window.orderBy("ord"))).select("n", *history.columns)
    # Without a limit one postcode can be a large share of the history: number it in
    # bounded ord ranges instead of one window over the whole postcode.
    return position_by_unique(rows, [], "ord", "n").select(F.col("n"), *history.columns)


def month_range(history: DataFrame, lo: int, hi: int, columns: Sequence[str] = ("ord", "postcode", "ll", "split", "data_date")) -> DataFrame:
    """Rows with lo <= data_date <= hi (the filter reaches the Parquet scan)."""
    return history.where(F.col("data_date").between(lo, hi)).select(*columns)


def drop_generic_matches(df: DataFrame, key_col: str, states: Sequence[str]) -> DataFrame:
    """Drop rows whose earlier matched key is a token-list literal that, ignoring
    all-digit tokens, has at most 3 tokens and names a state. Unparseable or null keys stay."""
    items = F.filter(token_list_items(key_col), lambda t: ~t.rlike(r"^\p{Nd}+$"))
    lowered = F.transform(items, lambda t: F.lower(t))
    st = F.array(*[F.lit(s) for s in states])
    generic = (F.size(items) <= 3) & F.arrays_overlap(lowered, st)
    return df.where(~F.coalesce(generic, F.lit(False)))


def matched_only(results: DataFrame, min_score: float = 75) -> DataFrame:
    """Rows at or above a score; null scores are dropped."""
    return results.where(F.col("score") >= F.lit(float(min_score)))


def flag_generic_keys(gazetteer: DataFrame) -> DataFrame:
    """`generic`: the street-cleaned key has fewer than 4 distinct tokens and no ASCII digit."""
    cleaned = normalize_street("key")
    generic = (F.size(distinct_words(cleaned)) < 4) & ~cleaned.rlike("[0-9]")
    return gazetteer.select("ord", generic.alias("generic"))


def noisy_name(key) -> F.Column:
    """A bare street name: `jalan <digits>[letter]`, or containing "jalan " with at most 3 words."""
    k = F.lower(strip_ws(key))
    return k.rlike(r"(?U)^jalan\s*[0-9]+[a-z]?$") | ((F.instr(k, "jalan ") > 0) & (F.size(words(k)) <= 3))


def drop_noisy_names(keys: DataFrame, key_col: str = "key") -> DataFrame:
    """Drop bare street names from a key list (rows with null keys are dropped too)."""
    return keys.where(F.col(key_col).isNotNull() & ~noisy_name(F.col(key_col)))
