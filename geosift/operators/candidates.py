"""Candidate pairs for similarity joins.

A similarity join compares each input with reference rows. Comparing every input with
every reference row of its postcode (`block_candidates`) is quadratic in the block size,
and one postcode can hold a large share of all rows, so the matchers instead generate
only pairs that *can* pass their thresholds, then verify them exactly:

* Prefix filtering (Chaudhuri, Ganti and Kaushik, ICDE 2006; Bayardo, Ma and Srikant,
  WWW 2007). Fix one order of all tokens, rarest first. If two token sets must share at
  least `a` tokens, then their first `|x| - a + 1` tokens in that order share one. The
  join therefore runs on a few rare tokens per row instead of all of them, and a hot
  postcode is split across many (postcode, token) keys.
* Containment `|I & K| / |K| >= c` needs `ceil(c |K|)` shared tokens, so one of the
  `|K| - ceil(c |K|) + 1` rarest tokens of `K` must occur anywhere in `I`.

All are lossless: every pair that passes the matcher's gates is generated.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from geosift.functions.text import clean_postcode
from geosift.operators.pick import best_candidate

# Slack for thresholds computed in doubles: a prefix one token longer than needed only
# adds candidates, never loses one.
EPS = 1e-9


def block_join(left: DataFrame, right: DataFrame, key: str = "postcode", left_id: str = "row_id", rows_per_task: int = 50_000) -> DataFrame:
    """Equi-join on a blocking key that may be very unevenly spread (one postcode can
    hold a third of all rows), without sending a hot key's pairs to one task.

    The left rows are counted per key (a map-side combined aggregate, one row per key).
    A key with more than `rows_per_task` left rows is split into `ceil(n / rows_per_task)`
    salt buckets: each left row goes to one bucket by its id, and the right rows of that
    key are copied once per bucket. Other keys have one bucket and join as usual.

    The table of hot keys is small as a rule, and Spark then broadcasts it by its size."""
    counts = left.groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    buckets = counts.select(key, F.greatest(F.lit(1), F.ceil(F.col("_n") / F.lit(rows_per_task))).cast("int").alias("_b"))
    hot = buckets.where(F.col("_b") > 1)
    salted_left = left.join(hot, key, "left").withColumn(
        "_salt", F.pmod(F.xxhash64(F.col(left_id)), F.coalesce(F.col("_b"), F.lit(1))).cast("int")
    ).drop("_b")
    copies = right.join(hot, key, "left").withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), F.coalesce(F.col("_b"), F.lit(1)) - 1))
    ).drop("_b")
    return salted_left.join(copies, [key, "_salt"]).drop("_salt")


def block_candidates(inputs: DataFrame, ref: DataFrame, input_postcode: str = "postcode", ref_postcode: str = "postcode") -> DataFrame:
    """Pair each input with the reference rows of its postcode (trimmed; blank or null
    postcodes pair with nothing). Output: `row_id, ord, postcode`."""
    i = inputs.select("row_id", clean_postcode(input_postcode).alias("postcode")).where(F.col("postcode").isNotNull())
    r = ref.select("ord", clean_postcode(ref_postcode).alias("postcode")).where(F.col("postcode").isNotNull())
    return block_join(i, r).select("row_id", "ord", "postcode")


def recent_candidates(history: DataFrame, months: Sequence[int], cap: int = 12000, bucket_width: int = 1 << 16) -> DataFrame:
    """Per postcode, the first `cap` history rows taking the listed months in list order
    (newest first), then `ord`. Output: `ord, postcode, data_date, pos`.

    Positions are computed without sorting a whole postcode in one task: rows are grouped
    into (postcode, month, ord range) buckets, bucket sizes are summed in order, and only
    each bucket (at most `bucket_width` rows, since `ord` is unique) is ranked locally.
    """
    months = list(months)
    month_pos = F.array_position(F.array(*[F.lit(m) for m in months]), F.col("data_date")).cast("int")
    rows = (
        history.where(F.col("data_date").isin(months))
        .select("ord", clean_postcode("postcode").alias("postcode"), "data_date")
        .where(F.col("postcode").isNotNull())
        .withColumn("_mpos", month_pos)
        .withColumn("_bucket", F.floor(F.col("ord") / F.lit(bucket_width)))
    )
    ranked = rank_in_groups(rows, ["postcode"], ["_mpos", "_bucket"], "ord", "pos")
    return ranked.where(F.col("pos") <= cap).select("ord", "postcode", "data_date", "pos")


def rank_in_groups(rows: DataFrame, group_cols: Sequence[str], bucket_cols: Sequence[str], order_col: str, out: str) -> DataFrame:
    """Row number within `group_cols`, ordered by `bucket_cols` then `order_col`.

    `bucket_cols` split each group into ordered pieces of bounded size. Each piece is
    ranked on its own, and a running sum of the piece sizes (one small row per piece)
    gives its offset, so no task ever sorts a whole hot group.
    """
    keys = list(group_cols) + list(bucket_cols)
    sizes = rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("_size"))
    before = Window.partitionBy(*group_cols).orderBy(*bucket_cols).rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.withColumn("_offset", F.coalesce(F.sum("_size").over(before), F.lit(0))).drop("_size")
    local = Window.partitionBy(*keys).orderBy(order_col)
    return (
        rows.withColumn("_local", F.row_number().over(local))
        .join(offsets, keys)
        .withColumn(out, (F.col("_offset") + F.col("_local")).cast("int"))
        .drop("_local", "_offset", *bucket_cols)
    )


def token_rarity(ref: DataFrame, tokens_col: str, block_cols: Sequence[str] = ()) -> DataFrame:
    """Document frequency of each token among reference rows, per block. Output:
    `*block_cols, token, _df`. The partial aggregation combines map-side."""
    return (
        ref.select(*block_cols, F.explode(tokens_col).alias("token"))
        .groupBy(*block_cols, "token")
        .agg(F.count(F.lit(1)).alias("_df"))
    )


def rarest_prefix(
    rows: DataFrame,
    id_col: str,
    tokens_col: str,
    rarity: DataFrame,
    prefix_len: Callable[[Column], Column],
    block_cols: Sequence[str] = (),
) -> DataFrame:
    """The first `prefix_len(size)` tokens of each row in the global order (rarest first,
    ties by token). Output: `id_col, *block_cols, token`. Tokens unseen in `rarity` sort first."""
    ex = rows.select(id_col, *block_cols, F.explode(tokens_col).alias("token"), F.size(tokens_col).alias("_n"))
    ex = ex.join(rarity, [*block_cols, "token"], "left").withColumn("_df", F.coalesce("_df", F.lit(0)))
    w = Window.partitionBy(id_col).orderBy("_df", "token")
    return (
        ex.withColumn("_rank", F.row_number().over(w))
        .where(F.col("_rank") <= prefix_len(F.col("_n")))
        .select(id_col, *block_cols, "token")
    )


def all_tokens(rows: DataFrame, id_col: str, tokens_col: str, block_cols: Sequence[str] = ()) -> DataFrame:
    return rows.select(id_col, *block_cols, F.explode(tokens_col).alias("token"))


# Tokens that `token_order` ranks by frequency, and the parts its table is split into, because a
# map lookup scans the map's keys.
RANKED_TOKENS = 4096
ORDER_PARTS = 512


def token_order(rows: DataFrame, tokens_col: str) -> Callable[[Column], Column]:
    """One order of all tokens, rarest first, as a function that gives a token's place.

    The commonest tokens of `rows` are ranked by frequency and all others come first. Any fixed order
    finds the same pairs, so a short table will do, and a row's rare tokens are found without a shuffle."""
    part = F.pmod(F.hash("token"), F.lit(ORDER_PARTS))
    counts = rows.select(F.explode(tokens_col).alias("token")).groupBy("token").agg(F.count(F.lit(1)).alias("_df"))
    parts: list[dict[str, int]] = [{} for _ in range(ORDER_PARTS)]
    commonest = counts.orderBy(F.desc("_df"), "token").limit(RANKED_TOKENS).select("token", part.alias("part")).collect()
    for i, row in enumerate(commonest):
        parts[row["part"]][row["token"]] = RANKED_TOKENS - i
    table = F.from_json(F.lit(json.dumps(parts)), "array<map<string,int>>")

    def place(token: Column) -> Column:
        return F.coalesce(F.element_at(F.element_at(table, F.pmod(F.hash(token), F.lit(ORDER_PARTS)) + 1), token), F.lit(0))

    return place


def rare_tokens(tokens_col: str, place: Callable[[Column], Column], n: Column | None = None, block_col: str | None = None) -> Column:
    """The first `n` tokens (default: all) in the order of `place`. The block's own key, which most
    of its rows hold, comes last."""

    def ranked(t: Column) -> Column:
        p = place(t) if block_col is None else F.when(t == F.col(block_col), F.lit(RANKED_TOKENS + 1)).otherwise(place(t))
        return F.struct(p.alias("p"), t.alias("t"))

    in_order = F.transform(F.array_sort(F.transform(tokens_col, ranked)), lambda s: s["t"])
    return in_order if n is None else F.slice(in_order, F.lit(1), n.cast("int"))


def jaccard_pairs(inputs: DataFrame, ref: DataFrame, place: Callable[[Column], Column], threshold: float) -> DataFrame:
    """For each input, the row of its postcode whose token set `K` has the highest Jaccard similarity with
    `I`, ties to the lowest `ord`, if it reaches the threshold. Output: `row_id, ord`.

    A busy street holds many rows that are close to each of its addresses. Pairs are therefore scored where
    they are joined, and only the first row of each score leaves the task."""

    def prefixed(rows: DataFrame, id_col: str, tokens: str, side: str) -> DataFrame:
        n = F.coalesce(F.size(tokens), F.lit(0))
        rows = rows.select(id_col, "postcode", rare_tokens(tokens, place, block_col="postcode").alias(tokens), n.alias(f"n_{side}"))
        prefix = F.slice(tokens, F.lit(1), jaccard_prefix_len(threshold)(F.col(f"n_{side}")).cast("int"))
        return rows.select("*", F.posexplode_outer(prefix).alias(f"at_{side}", "token"))

    total = F.col("n_i") + F.col("n_k")
    # A pair shares no more than the first shared token and those after it.
    most = F.least(F.col("n_i") - F.col("at_i"), F.col("n_k") - F.col("at_k"))
    near = most * F.lit(1 + threshold) >= total * F.lit(threshold) - F.lit(EPS)
    pairs = join_on_first_shared(prefixed(inputs, "row_id", "I", "i"), prefixed(ref, "ord", "K", "k"), ["postcode"], near)
    o = F.size("_shared")
    scored = pairs.select("row_id", "ord", (o.cast("double") / (total - o).cast("double")).alias("j")).where(F.col("j") >= F.lit(threshold))
    return best_candidate(scored.groupBy("row_id", "j").agg(F.min("ord").alias("ord")), "highest", [], score="j").select("row_id", "ord")


def join_on_first_shared(inputs: DataFrame, ref: DataFrame, block_cols: Sequence[str] = (), near: Column | None = None) -> DataFrame:
    """Join rows that have one `token` each of their token sets `I` and `K`, all columns kept, and add
    the sorted shared tokens as `_shared`. Pairs for which `near` does not hold are left out.

    Both sets are in the order of `rare_tokens`, so a pair comes out once, at its first shared token.
    Its gates and scores are worked out right there: pairs are never shuffled, only the rows of both
    sides, their tokens as one text, which takes half the room of an array. The explicit partition count
    keeps adaptive execution from merging this work into a few tasks."""
    keys = [*block_cols, "token"]
    n = int(inputs.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def spread(rows: DataFrame, tokens: str) -> DataFrame:
        rows = rows.withColumn(tokens, F.to_json(tokens)).repartition(n, *keys)
        return rows.withColumn(tokens, F.from_json(tokens, "array<string>"))

    joined = spread(inputs, "I").join(spread(ref, "K").hint("merge"), keys)
    if near is not None:
        joined = joined.where(near)
    shared = joined.withColumn("_shared", F.array_intersect("I", "K")).where(F.get("_shared", F.lit(0)) == F.col("token"))
    return shared.drop("token").withColumn("_shared", F.sort_array("_shared"))


def overlap_prefix_len(min_overlap: int) -> Callable[[Column], Column]:
    """Prefix length for pairs that must share at least `min_overlap` tokens."""
    return lambda n: n - F.lit(min_overlap) + 1


def jaccard_prefix_len(threshold: float) -> Callable[[Column], Column]:
    """Prefix length for Jaccard >= threshold: the overlap is at least threshold * |x|."""
    return lambda n: n - F.ceil(n * F.lit(threshold) - F.lit(EPS)) + 1


def containment_prefix_len(threshold: float) -> Callable[[Column], Column]:
    """Prefix length of K for |I & K| / |K| >= threshold."""
    return lambda n: n - F.ceil(n * F.lit(threshold) - F.lit(EPS)) + 1


def join_candidates(left_tokens: DataFrame, right_tokens: DataFrame, left_id: str, right_id: str, block_cols: Sequence[str] = ()) -> DataFrame:
    """Distinct id pairs sharing a token (within a block).

    The pairs are hash-partitioned by the left id into the session's shuffle-partition
    count before de-duplication, which that partitioning already satisfies. The pairs
    are small rows but each costs real work later (set operations, fuzzy scores), so an
    explicit count keeps adaptive execution from merging them into a few tasks, and the
    join to the left side's features that follows needs no further shuffle of the pairs.

    Neither side is broadcast: Spark judges it by the size of the table it was made from, and a
    text's tokens or character grams take a hundred times the room of the text."""
    pairs = left_tokens.join(right_tokens.hint("merge"), [*block_cols, "token"]).select(left_id, right_id)
    return distinct_pairs(pairs, left_id)


def distinct_pairs(pairs: DataFrame, left_id: str = "row_id") -> DataFrame:
    """Distinct id pairs, spread by the left id over the session's shuffle partitions."""
    n = int(pairs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return pairs.repartition(n, left_id).distinct()


def join_inputs(pairs: DataFrame, inputs: DataFrame) -> DataFrame:
    """Add the inputs' columns to candidate pairs.

    The pairs are spread by input already, so only the inputs are shuffled. They are not broadcast:
    cleaned texts and tokens take far more of the driver's memory than Spark expects from their file."""
    return pairs.join(inputs.hint("merge"), "row_id")


def position_by_unique(rows: DataFrame, group_cols: Sequence[str], order_col: str, out: str, descending: bool = False, bucket_width: int = 1 << 16) -> DataFrame:
    """Row number within `group_cols` ordered by `order_col`, whose values are unique
    integers (an `ord`), ascending or descending. Buckets of `bucket_width` consecutive
    values bound what any one task sorts."""
    key = -F.col(order_col) if descending else F.col(order_col)
    tmp = rows.withColumn("_key", key).withColumn("_bucket", F.floor(F.col("_key") / F.lit(bucket_width)))
    return rank_in_groups(tmp, group_cols, ["_bucket"], "_key", out).drop("_key")


def position_by_text(rows: DataFrame, group_cols: Sequence[str], order_col: str, out: str, prefix_chars: int = 3) -> DataFrame:
    """Row number within `group_cols` in code-point order of a text column. Rows are
    bucketed by their first characters, an order-preserving split, so a large group is
    ranked in many small pieces."""
    tmp = rows.withColumn("_bucket", F.substring(F.col(order_col), 1, prefix_chars))
    return rank_in_groups(tmp, group_cols, ["_bucket"], order_col, out)
