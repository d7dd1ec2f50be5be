"""Groups of records that are linked directly or through others."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geosift.functions.text import clean_postcode, collapse_postcode_runs, distinct_words, normalize_unicode
from geosift.operators import candidates as C
from geosift.operators import similarity as S
from geosift.session import materialize


def connected_components(links: DataFrame, store: Callable[[DataFrame], DataFrame] = materialize) -> DataFrame:
    """`node` and `label`, the smallest node it is connected with, for all nodes with a link.

    `links` has columns a and b (long). Alternates two steps (Kiveris et al., 2014) until each
    component is a star: each node ties its larger neighbours, then its smaller ones, to the
    smallest neighbour. `store` keeps the result of a round, so that the next one starts from it."""
    edges = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    while True:
        both = edges.unionAll(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("least"))
        small = large.join(least, "a")
        edges = small.select("a", F.col("least").alias("b")).unionAll(small.where("b > least").select(F.col("b").alias("a"), F.col("least").alias("b")))
        edges = store(edges.distinct())
        if _only_stars(edges):
            roots = edges.select(F.col("b").alias("node"), F.col("b").alias("label")).distinct()
            return edges.select(F.col("a").alias("node"), F.col("b").alias("label")).unionAll(roots)


def _only_stars(edges: DataFrame) -> bool:
    """Whether each node is tied to one smaller node at most, which is itself tied to none."""
    ends = edges.select(F.col("a").alias("node"), F.lit(1).alias("up")).unionAll(edges.select("b", F.lit(0)))
    nodes = ends.groupBy("node").agg(F.sum("up").alias("ups"), F.min("up").alias("lowest"))
    return nodes.agg(F.count_if((F.col("ups") > 1) | ((F.col("ups") == 1) & (F.col("lowest") == 0)))).first()[0] == 0


def _similar(pairs: DataFrame, texts: DataFrame, threshold: float) -> DataFrame:
    """Those of `pairs` (a, b) whose tokens have the Jaccard similarity."""
    one = texts.select(F.col("node").alias("a"), F.col("tokens").alias("x"))
    other = texts.select(F.col("node").alias("b"), F.col("tokens").alias("y"))
    return pairs.distinct().join(one, "a").join(other, "b").where(S.jaccard("x", "y") >= threshold).select("a", "b")


def _one_token_apart(texts: DataFrame, threshold: float) -> DataFrame:
    """Links between texts that differ in one token, such as the house numbers of a street.

    Texts that are equal without one of their tokens share a key, and each is tied to the first
    text of its key. So a street with many houses costs one link a house, not one for each pair."""
    total = F.aggregate("tokens", F.lit(0).cast("long"), lambda sum_, t: sum_.bitwiseXOR(F.xxhash64(t)))
    n = F.size("tokens")
    keys = texts.where((n - 1) / (n + 1) >= threshold).withColumn("total", total)
    keys = keys.select("postcode", n.alias("n"), "node", "total", F.explode("tokens").alias("token"))
    keys = keys.select("postcode", "n", F.col("total").bitwiseXOR(F.xxhash64("token")).alias("rest"), F.col("node").alias("a"))
    first = keys.groupBy("postcode", "n", "rest").agg(F.min("a").alias("b"), F.count(F.lit(1)).alias("texts")).where("texts > 1")
    return _similar(keys.join(first, ["postcode", "n", "rest"]).where("a <> b").select("a", "b"), texts, threshold)


def _between_groups(texts: DataFrame, labels: DataFrame, threshold: float) -> DataFrame:
    """All links between texts of different groups, by their rarest tokens.

    Of each token's texts, those outside the largest group look for partners; pairs within a group
    are never made."""
    rarity = C.token_rarity(texts, "tokens", ["postcode"])
    prefix = C.rarest_prefix(texts, "node", "tokens", rarity, C.jaccard_prefix_len(threshold), ["postcode"])
    known = texts.select("node", F.size("tokens").alias("n")).join(labels, "node", "left").withColumn("label", F.coalesce("label", "node"))
    held = materialize(prefix.join(known, "node"))
    key = ["postcode", "token"]
    per_group = held.groupBy(*key, "label").agg(F.count(F.lit(1)).alias("texts"))
    shared = per_group.groupBy(*key).agg(F.max_by("label", F.struct("texts", "label")).alias("main"), F.count(F.lit(1)).alias("groups")).where("groups > 1")
    held = held.join(shared.drop("groups"), key)
    seeking = held.where("label <> main").select(*key, F.col("node").alias("a"), F.col("label").alias("own"), F.col("n").alias("own_n"))
    near = F.least("n", "own_n") >= F.greatest("n", "own_n") * threshold - C.EPS
    once = (F.col("label") == F.col("main")) | (F.col("a") < F.col("node"))
    pairs = seeking.join(held, key).where((F.col("own") != F.col("label")) & near & once)
    return _similar(pairs.select("a", F.col("node").alias("b")), texts, threshold)


def place_groups(history: DataFrame, threshold: float = 0.70) -> DataFrame:
    """`ord`, `place` and `records` for each history record with a postcode and an address.

    Records of one postcode are linked if their addresses share at least `threshold` of all tokens
    that either has, whatever their order, case and punctuation. A group holds all that are linked
    directly or through others; `place` is its lowest `ord`, `records` its number of rows. Each
    different token set takes part once, however many records have it."""
    tokens = F.array_sort(distinct_words(normalize_unicode(collapse_postcode_runs("address"))))
    rows = history.select("ord", clean_postcode("postcode").alias("postcode"), tokens.alias("tokens"))
    rows = materialize(rows.where(F.col("postcode").isNotNull() & (F.size("tokens") > 0)))
    texts = materialize(rows.groupBy("postcode", "tokens").agg(F.min("ord").alias("node"), F.count(F.lit(1)).alias("rows")))
    labels = connected_components(_one_token_apart(texts, threshold))
    more = materialize(_between_groups(texts, labels, threshold))
    labels = connected_components(more.unionAll(labels.toDF("a", "b")))
    grouped = texts.join(labels, "node", "left").withColumn("place", F.coalesce("label", "node"))
    sizes = grouped.groupBy("place").agg(F.sum("rows").alias("records"))
    return rows.join(grouped.select("postcode", "tokens", "place").join(sizes, "place"), ["postcode", "tokens"]).select("ord", "place", "records")
