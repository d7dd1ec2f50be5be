"""Top-1 similarity joins that geocode free-text addresses.

Every matcher follows one path: prepare each side once (cleaning, tokens, flags) ->
generate candidate pairs that can pass the gates -> apply the native gates -> compute the
fuzzy ratio only for survivors -> pick one winner per input -> attach to the inputs.

Each returns the winners only, as `row_id, ll, matched_key, score` (plus `source` where
noted); `attach_matches` turns them into one row per input with the miss values
`("", "", 0)`.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from geosift.functions.text import (
    clean_postcode,
    collapse_postcode_runs,
    distinct_words,
    normalize_abbrev,
    normalize_ascii,
    normalize_street,
    normalize_unicode,
    text_or_empty,
    words,
)
from geosift.functions.tokens import parse_token_list
from geosift.operators import candidates as C
from geosift.operators import similarity as S
from geosift.operators.pick import best_candidate
from geosift.session import materialize

RESULT = ["row_id", "ll", "matched_key", "score"]


def spread_by_input(pairs: DataFrame) -> DataFrame:
    """Hash-partition gated pairs by input before the fuzzy score.

    The shuffle that produced the pairs carried only id pairs, so adaptive execution may
    have merged it into a few partitions while each pair now costs a Python LCS call. An
    explicit partition count (the cluster's shuffle setting) is kept as is, spreading the
    scoring over every core; and since the winner is picked per input, the aggregation
    that follows reuses this partitioning with no further shuffle."""
    n = int(pairs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return pairs.repartition(n, "row_id")


def _ll(c: str = "ll"):
    return F.coalesce(F.col(c), F.lit(""))


# --------------------------------------------------------------------------------------
# Jaccard against history in the same postcode
# --------------------------------------------------------------------------------------


def match_jaccard(inputs: DataFrame, history: DataFrame, threshold: float = 0.70) -> DataFrame:
    """Highest token Jaccard against history rows of the same postcode, over all months.

    Input text: postcode runs collapsed, then `normalize_unicode`; `I` its distinct
    tokens. Candidate tokens `K` come from the stored token list, uncleaned; rows without
    tokens are skipped. The winner has the highest Jaccard, ties to the lowest `ord`, and
    is accepted at `threshold` or above. `matched_key` is the candidate's tokens sorted
    and space-joined; `score` is Jaccard x 100 rounded to 2 places, half to even.

    Identical candidates (same postcode and token set) are scored once: under the
    `highest` rule only the one with the lowest `ord` can win.
    """
    hist = (
        history.select("ord", clean_postcode("postcode").alias("postcode"), parse_token_list("split").alias("K"))
        .where(F.col("postcode").isNotNull())
        .groupBy("postcode", F.array_sort("K").alias("K"))
        .agg(F.min("ord").alias("ord"))
    )
    inp = inputs.select(
        "row_id",
        clean_postcode("postcode").alias("postcode"),
        distinct_words(normalize_unicode(collapse_postcode_runs("full_address"))).alias("I"),
    ).where(F.col("postcode").isNotNull() & (F.size("I") > 0))

    place = C.token_order(history.select(parse_token_list("split").alias("K")), "K")
    best = C.jaccard_pairs(inp, hist, place, threshold)
    pairs = C.join_inputs(best, inp.drop("postcode")).join(history.select("ord", F.array_sort(parse_token_list("split")).alias("K"), "ll"), "ord")
    scored = pairs.withColumn("j", S.jaccard("I", "K")).where(F.col("j") >= F.lit(threshold))
    win = best_candidate(scored, "highest", ["ll", "K"], score="j")
    return win.select(
        "row_id",
        _ll().alias("ll"),
        F.array_join("K", " ").alias("matched_key"),
        F.bround(F.col("j") * F.lit(100.0), 2).alias("score"),
    )


# --------------------------------------------------------------------------------------
# Node matchers: containment and token-set blend within a postcode
# --------------------------------------------------------------------------------------


def _node_match(
    inputs: DataFrame,
    nodes: DataFrame,
    clean_input,
    clean_key,
    stop: Sequence[str],
    building_words: Sequence[str],
    min_containment: float,
    min_ratio: float,
    rescale: float,
    threshold: float,
    short_input_or_overlap: tuple[int, int] | None,
) -> DataFrame:
    inp = inputs.select(
        "row_id", clean_postcode("postcode").alias("postcode"), distinct_words(clean_input(F.col("full_address"))).alias("I")
    ).where(F.col("postcode").isNotNull() & (F.size("I") > 0))
    inp = inp.withColumn("flag_i", S.flag_building_tokens("I", building_words))
    nod = nodes.select(
        "ord",
        clean_postcode("postcode").alias("postcode"),
        text_or_empty("key").alias("raw_key"),
        "ll",
        distinct_words(clean_key(F.col("key"))).alias("K"),
    ).where(F.col("postcode").isNotNull() & (F.size("K") > 0))
    nod = nod.withColumn("flag_k", S.flag_building_tokens("K", building_words))

    # A score that rounds to the threshold needs this containment even if the texts are alike and
    # both name a building. |I & K| / |K| >= c needs one of the |K| - ceil(c |K|) + 1 rarest tokens of K in I.
    lowest = ((threshold - 0.5) / 100.0 * rescale - 0.3 - 0.1) / 0.7 - 1e-6
    rarity = C.token_rarity(nod, "K", ["postcode"])
    kp = C.rarest_prefix(nod, "ord", "K", rarity, C.containment_prefix_len(max(min_containment, lowest)), ["postcode"])
    it = C.all_tokens(inp, "row_id", "I", ["postcode"])
    cand = C.join_candidates(it, kp, "row_id", "ord", ["postcode"])

    pairs = S.with_shared(C.join_inputs(cand, inp).join(nod.drop("postcode"), "ord"))
    gated = pairs.withColumn("o", F.size("_shared")).withColumn("c", F.col("o").cast("double") / F.size("K").cast("double"))
    long_shared = F.exists(F.array_except("_shared", S.stop_array(stop)), lambda t: F.length(t) > 2)
    gate = long_shared & (F.col("c") >= F.lit(min_containment))
    if short_input_or_overlap is not None:
        max_short, min_o = short_input_or_overlap
        gate = gate & ((F.size("I") < max_short) | (F.col("o") >= min_o))
    adjust = S.building_boost("flag_i", "flag_k"), S.building_penalty("flag_i", "flag_k")

    def score(r: Column) -> Column:
        blend = F.lit(0.7) * F.col("c") + F.lit(0.3) * r + adjust[0] - adjust[1]
        return (blend if rescale == 1.0 else blend / F.lit(rescale)) * F.lit(100.0)

    # The score grows with r, so pairs that miss the threshold even at r = 1 need no fuzzy ratio.
    gated = spread_by_input(gated.where(gate & (score(F.lit(1.0)) >= F.lit(threshold - 0.5 - 1e-6))))
    scored = S.with_token_set_ratio(gated, out="r100").withColumn("r", F.col("r100") / F.lit(100.0))
    scored = scored.where(F.col("r") >= F.lit(min_ratio)).withColumn("s", score(F.col("r")))
    win = best_candidate(scored, "running", ["ll", "raw_key", "postcode"], score="s")
    return win.where(F.bround("s", 0) >= F.lit(threshold))


def match_nodes(inputs: DataFrame, nodes: DataFrame, stop: Sequence[str], building_words: Sequence[str], threshold: float = 83) -> DataFrame:
    """Containment and token-set blend against curated nodes of the same postcode.

    Both texts cleaned by `normalize_street`. A pair survives if it shares a non-stop
    token longer than 2 characters, containment c >= 0.75 and token-set ratio r >= 0.75.
    s = (0.7c + 0.3r + boost - penalty) x 100; the running rule over nodes by `ord`;
    accepted when round(s) >= threshold. `matched_key` is the raw key and the postcode."""
    win = _node_match(inputs, nodes, normalize_street, normalize_street, stop, building_words, 0.75, 0.75, 1.0, threshold, None)
    return win.select(
        "row_id",
        _ll().alias("ll"),
        F.concat_ws(" ", "raw_key", "postcode").alias("matched_key"),
        F.bround("s", 0).alias("score"),
    )


def match_nodes_strict(inputs: DataFrame, nodes: DataFrame, stop: Sequence[str], building_words: Sequence[str], threshold: float = 90) -> DataFrame:
    """Tier-1 node match: the input cleaned by `normalize_ascii`, the key by
    `normalize_unicode`; an overlap floor (fewer than 7 input tokens, or at least 5
    shared); c >= 0.60, r >= 0.75; the blend divided by 1.1; accepted at
    round(s) >= threshold; `source` is "Nodes"."""
    win = _node_match(inputs, nodes, normalize_ascii, normalize_unicode, stop, building_words, 0.60, 0.75, 1.1, threshold, (7, 5))
    return win.select(
        "row_id",
        _ll().alias("ll"),
        collapse_postcode_runs(F.concat_ws(" ", "raw_key", "postcode")).alias("matched_key"),
        F.bround("s", 0).alias("score"),
        F.lit("Nodes").alias("source"),
    )


# --------------------------------------------------------------------------------------
# History matcher: piecewise Jaccard and token-set blend on recent, capped history
# --------------------------------------------------------------------------------------

TIER2_MONTHS = (202507, 202506, 202505, 202504)


def match_history(
    inputs: DataFrame,
    history: DataFrame,
    stop: Sequence[str],
    building_words: Sequence[str],
    months: Sequence[int] = TIER2_MONTHS,
    cap: int = 12000,
    threshold: float = 87,
    min_overlap: int = 6,
) -> DataFrame:
    """Tier-2 match against the first `cap` history rows per postcode (months in list
    order, then `ord`).

    Input address and candidate token-list text both cleaned by `normalize_unicode`. A
    pair survives if it shares at least `min_overlap` tokens, r >= 0.75, and Jaccard
    j >= 0.7 or at least 3 shared non-stop tokens. b = 0.3j + 0.7r below j = 0.6, else
    0.6j + 0.4r; s = min((b + boost - penalty) x 100, 100). Highest s wins, ties to the
    earliest candidate; accepted when the unrounded s >= threshold.

    Candidates with the same postcode and cleaned text score the same, so only the
    earliest of them (after the cap) is kept.
    """
    recent = C.recent_candidates(history, months, cap)
    hist = (
        recent.join(history.select("ord", "split", "ll"), "ord")
        .select("ord", "postcode", "pos", "ll", normalize_unicode("split").alias("text"))
        .groupBy("postcode", "text")
        .agg(F.min_by(F.struct("pos", "ord", "ll"), "pos").alias("_c"))
        .select("_c.ord", "postcode", "text", "_c.pos", "_c.ll")
        .withColumn("K", distinct_words("text"))
        .where(F.size("K") >= min_overlap)
    )
    inp = inputs.select(
        "row_id", clean_postcode("postcode").alias("postcode"), distinct_words(normalize_unicode("full_address")).alias("I")
    ).where(F.col("postcode").isNotNull() & (F.size("I") >= min_overlap))
    inp = inp.withColumn("flag_i", S.flag_building_tokens("I", building_words))
    hist = hist.withColumn("flag_k", S.flag_building_tokens("K", building_words))

    place = C.token_order(history.where(F.col("data_date").isin(list(months))).select(distinct_words(normalize_unicode("split")).alias("K")), "K")

    def prefixed(rows: DataFrame, tokens: str) -> DataFrame:
        rows = rows.withColumn(tokens, C.rare_tokens(tokens, place, block_col="postcode"))
        return rows.withColumn("token", F.explode_outer(F.slice(tokens, F.lit(1), C.overlap_prefix_len(min_overlap)(F.size(tokens)))))

    pairs = C.join_on_first_shared(prefixed(inp, "I"), prefixed(hist, "K"), ["postcode"])
    o = F.col("o")
    union = F.size("I") + F.size("K") - o
    gated = (
        pairs.withColumn("o", F.size("_shared"))
        .where(o >= min_overlap)
        .withColumn("j", o.cast("double") / union.cast("double"))
        .where((F.col("j") >= F.lit(0.7)) | (F.size(F.array_except("_shared", S.stop_array(stop))) >= 3))
    )
    adjust = S.building_boost("flag_i", "flag_k") - S.building_penalty("flag_i", "flag_k")

    def score(r: Column) -> Column:
        low, high = F.lit(0.3) * F.col("j") + F.lit(0.7) * r, F.lit(0.6) * F.col("j") + F.lit(0.4) * r
        return F.least((F.when(F.col("j") < F.lit(0.6), low).otherwise(high) + adjust) * F.lit(100.0), F.lit(100.0))

    # The score grows with r, so pairs that miss the threshold even at r = 1 need no fuzzy ratio.
    gated = gated.where(score(F.lit(1.0)) >= F.lit(threshold - 1e-6))
    scored = S.with_token_set_ratio(gated, out="r100").withColumn("r", F.col("r100") / F.lit(100.0))
    scored = scored.where(F.col("r") >= F.lit(0.75))
    s = score(F.col("r"))
    scored = scored.withColumn("s", s)
    win = best_candidate(scored, "highest", ["ll", "text", "postcode"], score="s", order="pos")
    return win.where(F.col("s") >= F.lit(threshold)).select(
        "row_id",
        _ll().alias("ll"),
        collapse_postcode_runs(F.concat_ws(" ", "text", "postcode")).alias("matched_key"),
        F.bround("s", 0).alias("score"),
    )


# --------------------------------------------------------------------------------------
# Gazetteer matchers without postcode blocking
# --------------------------------------------------------------------------------------


def match_token_subset(inputs: DataFrame, gazetteer: DataFrame) -> DataFrame:
    """First gazetteer row (lowest `ord`) whose key tokens and area tokens all occur in
    the input's tokens, in any postcode; all texts cleaned by `normalize_street`.

    A subset of the input contains in particular its rarest token, so inputs are joined
    only on each gazetteer row's single rarest token and then checked exactly. Rows with the
    same tokens are reduced to the one with the lowest `ord` first."""
    inp = inputs.select("row_id", distinct_words(normalize_street("full_address")).alias("I")).where(F.size("I") > 0)
    gaz = gazetteer.select(
        "ord",
        normalize_street("key").alias("ck"),
        normalize_street("area").alias("ca"),
        F.regexp_replace(text_or_empty("postcode"), r"(?U)^\s+|\s+$", "").alias("pc"),
        "ll",
    ).withColumn("U", F.array_union(words("ck"), words("ca")))
    gaz = gaz.where(F.size(words("ck")) > 0).groupBy(F.array_sort("U").alias("U"))
    gaz = gaz.agg(F.min_by(F.struct("ord", "ck", "ca", "pc", "ll"), "ord").alias("_c")).select("U", "_c.*")
    rarity = C.token_rarity(gaz, "U")
    gp = C.rarest_prefix(gaz, "ord", "U", rarity, lambda n: F.lit(1))
    it = C.all_tokens(inp, "row_id", "I")
    cand = C.join_candidates(it, gp, "row_id", "ord")
    pairs = C.join_inputs(cand, inp).join(gaz, "ord").where(F.size(F.array_except("U", "I")) == 0)
    pairs = pairs.withColumn("score", F.lit(100.0))
    win = best_candidate(pairs, "first", ["ll", "ck", "ca", "pc"])
    key = F.array_join(F.filter(F.array("ck", "ca", "pc"), lambda x: x != ""), " ")
    return win.select("row_id", _ll().alias("ll"), key.alias("matched_key"), "score")


def _char_grams(c, n: int):
    """Distinct substrings of length n (empty array when the text is shorter)."""
    L = F.length(c)
    return F.when(
        L >= n, F.array_distinct(F.transform(F.sequence(F.lit(1), L - n + 1), lambda i: F.substring(c, i, n)))
    ).otherwise(F.array().cast("array<string>"))


def match_substring(inputs: DataFrame, gazetteer: DataFrame, abbreviations: Sequence[tuple[str, str]]) -> DataFrame:
    """First gazetteer key (lowest `ord`) that occurs in the input address with its first
    occurrence after the first character; both cleaned by `normalize_abbrev`.

    Candidates: a key of 3 or more characters occurs only where all its character
    trigrams occur, so inputs are joined on each key's rarest trigram; keys of 1 or 2
    characters are joined on themselves against the address's characters or bigrams.
    Keys with the same cleaned text are reduced to the one with the lowest `ord` first.
    """
    gaz = (
        gazetteer.select("ord", normalize_abbrev("key", abbreviations).alias("ck"), text_or_empty("key").alias("raw_key"), "ll")
        .where(F.col("ck") != "")
        .groupBy("ck")
        .agg(F.min_by(F.struct("ord", "raw_key", "ll"), "ord").alias("_c"))
        .select("_c.ord", "ck", "_c.raw_key", "_c.ll")
    )
    inp = inputs.select("row_id", normalize_abbrev("full_address", abbreviations).alias("a")).where(F.col("a") != "")

    L = F.length("ck")
    long_keys = gaz.where(L >= 3).withColumn("G", _char_grams(F.col("ck"), 3))
    rarity = C.token_rarity(long_keys, "G")
    long_grams = C.rarest_prefix(long_keys, "ord", "G", rarity, lambda n: F.lit(1))
    short_grams = gaz.where(L < 3).select("ord", F.col("ck").alias("token"))
    key_grams = long_grams.unionByName(short_grams)

    addr_grams = inp.select(
        "row_id",
        F.explode(F.array_union(F.array_union(_char_grams(F.col("a"), 3), _char_grams(F.col("a"), 2)), _char_grams(F.col("a"), 1))).alias("token"),
    )
    cand = C.join_candidates(addr_grams, key_grams, "row_id", "ord")
    pairs = C.join_inputs(cand, inp).join(gaz, "ord").where(F.instr("a", F.col("ck")) > 1)
    pairs = pairs.withColumn("score", F.lit(100.0))
    win = best_candidate(pairs, "first", ["ll", "raw_key"])
    return win.select("row_id", _ll().alias("ll"), F.col("raw_key").alias("matched_key"), "score")


# Key words that mark a well-known development name in the weighted matcher: a key of
# three or more tokens containing either gets +5.
BRAND_WORDS = ("pavilion", "damansara")


def match_weighted(
    inputs: DataFrame,
    gazetteer: DataFrame,
    abbreviations: Sequence[tuple[str, str]],
    keywords: Sequence[str],
    areas: Sequence[str],
    threshold: float = 80,
) -> DataFrame:
    """Weighted gazetteer match, no postcode blocking; both texts cleaned by
    `normalize_abbrev`.

    Survives if c >= 0.6 and r >= 0.6. s = (0.65c + 0.35r) x 100, then +10 if the cleaned
    key occurs in the cleaned address; +5 if the key has 3 or more tokens and contains a
    brand word; +10 if both texts contain a building keyword (substring), -5 if only one
    does; -5 if they name different areas. Running rule by `ord`; accepted at
    round(s) >= threshold.

    The score depends on the cleaned key alone, so each different one is scored once. Of its
    rows, the running rule can only end at the first, or at the last if s exceeds round(s).
    """
    row = F.struct("ord", text_or_empty("key").alias("raw_key"), "ll")
    gaz = gazetteer.groupBy(normalize_abbrev("key", abbreviations).alias("ck")).agg(F.min_by(row, "ord").alias("first"), F.max_by(row, "ord").alias("last"))
    gaz = gaz.select("ck", "first", "last", F.col("first.ord").alias("ord"), distinct_words("ck").alias("K")).where(F.size("K") > 0)
    inp = inputs.select("row_id", normalize_abbrev("full_address", abbreviations).alias("a")).withColumn("I", distinct_words("a"))
    inp = inp.where(F.size("I") > 0)

    rarity = C.token_rarity(gaz, "K")
    kp = C.rarest_prefix(gaz, "ord", "K", rarity, C.containment_prefix_len(0.6))
    it = C.all_tokens(inp, "row_id", "I")
    cand = C.join_candidates(it, kp, "row_id", "ord")
    pairs = S.with_shared(C.join_inputs(cand, inp).join(gaz, "ord"))
    c = F.size("_shared").cast("double") / F.size("K").cast("double")
    gated = spread_by_input(pairs.withColumn("c", c).where(F.col("c") >= F.lit(0.6)))
    scored = S.with_token_set_ratio(gated, out="r100").withColumn("r", F.col("r100") / F.lit(100.0))
    scored = scored.where(F.col("r") >= F.lit(0.6))

    kw_i = S.flag_building_substring("a", keywords)
    kw_k = S.flag_building_substring("ck", keywords)
    brand = F.exists(S.stop_array(list(BRAND_WORDS)), lambda t: F.instr(F.col("ck"), t) > 0)
    s = (F.lit(0.65) * F.col("c") + F.lit(0.35) * F.col("r")) * F.lit(100.0)
    s = s + F.when(F.instr("a", F.col("ck")) > 0, F.lit(10.0)).otherwise(F.lit(0.0))
    s = s + F.when((F.size("K") >= 3) & brand, F.lit(5.0)).otherwise(F.lit(0.0))
    s = s + F.when(kw_i & kw_k, F.lit(10.0)).when(kw_i != kw_k, F.lit(-5.0)).otherwise(F.lit(0.0))
    s = s - F.when(S.area_conflict("a", "ck", areas), F.lit(5.0)).otherwise(F.lit(0.0))
    ends_at = F.when(F.col("s") > F.bround("s", 0), F.col("last")).otherwise(F.col("first"))
    scored = scored.withColumn("s", s).select("row_id", "s", ends_at.alias("_c")).select("row_id", "s", "_c.*")
    win = best_candidate(scored, "running", ["ll", "raw_key"], score="s")
    return win.where(F.bround("s", 0) >= F.lit(threshold)).select(
        "row_id", _ll().alias("ll"), F.col("raw_key").alias("matched_key"), F.bround("s", 0).alias("score")
    )


# --------------------------------------------------------------------------------------
# Character-bigram TF-IDF nearest key
# --------------------------------------------------------------------------------------


def _bigram_counts(rows: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """(id, gram, tf): counts of adjacent character pairs, spaces included."""
    L = F.length(text_col)
    grams = F.when(L >= 2, F.transform(F.sequence(F.lit(1), L - 1), lambda i: F.substring(F.col(text_col), i, 2))).otherwise(
        F.array().cast("array<string>")
    )
    return rows.select(id_col, F.explode(grams).alias("gram")).groupBy(id_col, "gram").agg(F.count(F.lit(1)).alias("tf"))


def tfidf_model(gazetteer: DataFrame, abbreviations: Sequence[tuple[str, str]]) -> tuple[DataFrame, DataFrame]:
    """Fit bigram IDF on cleaned gazetteer keys. Returns `(idf, vectors)`:
    `idf(gram, idf, df)` with idf = ln((1 + n) / (1 + df)) + 1 over n gazetteer rows, and
    `vectors(ord, gram, weight)`, tf x idf scaled to unit length per key."""
    keys = gazetteer.select("ord", normalize_abbrev("key", abbreviations).alias("ck"))
    tf = _bigram_counts(keys, "ord", "ck")
    n = gazetteer.select(F.count(F.lit(1)).cast("double")).scalar()
    idf = tf.groupBy("gram").agg(F.count(F.lit(1)).alias("df")).withColumn(
        "idf", F.log((F.lit(1.0) + n) / (F.lit(1.0) + F.col("df").cast("double"))) + F.lit(1.0)
    )
    vectors = _unit_weights(tf.join(idf, "gram"), "ord")
    return idf, vectors


def _unit_weights(tf_idf: DataFrame, id_col: str) -> DataFrame:
    raw = tf_idf.withColumn("_w", F.col("tf").cast("double") * F.col("idf"))
    norms = raw.groupBy(id_col).agg(F.sqrt(F.sum(F.col("_w") * F.col("_w"))).alias("_norm"))
    return raw.join(norms, id_col).select(id_col, "gram", (F.col("_w") / F.col("_norm")).alias("weight"), "df")


def tfidf_vectors(gazetteer: DataFrame, abbreviations: Sequence[tuple[str, str]]) -> DataFrame:
    """One row per (gazetteer ord, bigram) with its unit-normalised TF-IDF weight."""
    return tfidf_model(gazetteer, abbreviations)[1].select("ord", "gram", "weight")


# A vector is stored as this many small maps, split by bigram hash, because a map lookup
# scans the map's keys: a lookup then scans about |vector| / VECTOR_BUCKETS entries.
VECTOR_BUCKETS = 32


def _bucketed_map(entries: str):
    """Array of VECTOR_BUCKETS maps gram -> weight from (b, gram, weight) entries."""
    return F.transform(
        F.sequence(F.lit(0), F.lit(VECTOR_BUCKETS - 1)),
        lambda b: F.map_from_entries(
            F.transform(F.filter(F.col(entries), lambda e: e["b"] == b), lambda e: F.struct(e["gram"], e["weight"]))
        ),
    )


def _suffix_norms(weights: DataFrame, id_col: str) -> DataFrame:
    """Per row of a vector, the norm of the vector from this bigram on, in the global
    order (rarest first by gazetteer document frequency, then by bigram)."""
    w = Window.partitionBy(id_col).orderBy("df", "gram").rowsBetween(Window.currentRow, Window.unboundedFollowing)
    return weights.withColumn("_rest", F.sqrt(F.sum(F.col("weight") * F.col("weight")).over(w)))


def match_tfidf(
    inputs: DataFrame,
    gazetteer: DataFrame,
    abbreviations: Sequence[tuple[str, str]],
    threshold: float = 80,
    overrides: dict[str, float] | None = None,
) -> DataFrame:
    """Nearest gazetteer key by bigram TF-IDF cosine (fitted on the gazetteer), rounded
    to 9 places; highest wins, ties to the lowest `ord`; accepted when round(cosine x 100)
    reaches the threshold of the input's postcode (`overrides`, default 85 in 53300).

    Candidates (prefix filtering for cosine; Bayardo, Ma and Srikant, WWW 2007): fix one
    order of all bigrams, rarest first. For unit vectors x and y whose first shared
    bigram is p, cos(x, y) <= |x from p| * |y from p|. So a pair reaching the lowest
    accepting cosine t shares a bigram at which both remaining norms, and their product,
    are at least t. Only such bigrams are joined, on both sides; the exact cosine is then
    computed for the surviving pairs. No accepted match is lost.
    """
    overrides = {"53300": 85.0} if overrides is None else overrides
    idf, vectors = tfidf_model(gazetteer, abbreviations)
    low = min([threshold, *overrides.values()])
    min_cos = (low - 0.5) / 100.0 - 1e-6

    key_prefix = _suffix_norms(vectors, "ord").where(F.col("_rest") >= F.lit(min_cos))
    bucket = F.pmod(F.hash("gram"), F.lit(VECTOR_BUCKETS))
    key_vec = vectors.groupBy("ord").agg(F.collect_list(F.struct(bucket.alias("b"), "gram", "weight")).alias("kv"))

    inp = inputs.select("row_id", clean_postcode("postcode").alias("postcode"), normalize_abbrev("full_address", abbreviations).alias("a"))
    in_tf = _bigram_counts(inp, "row_id", "a").join(idf.select("gram", "idf", "df"), "gram")
    in_w = _unit_weights(in_tf, "row_id")
    in_prefix = _suffix_norms(in_w, "row_id").where(F.col("_rest") >= F.lit(min_cos))
    entries = F.collect_list(F.struct(bucket.alias("b"), "gram", "weight"))
    in_vec = in_w.groupBy("row_id").agg(entries.alias("_e")).select("row_id", _bucketed_map("_e").alias("iv"))

    cand = (
        in_prefix.select("row_id", "gram", F.col("_rest").alias("_ri"))
        .join(key_prefix.select("ord", "gram", F.col("_rest").alias("_rk")), "gram")
        .where(F.col("_ri") * F.col("_rk") >= F.lit(min_cos))
        .select("row_id", "ord")
        .distinct()
    )
    pairs = cand.join(in_vec, "row_id").join(key_vec, "ord")
    def weight_in_input(e):
        return F.coalesce(F.element_at(F.element_at(F.col("iv"), e["b"] + 1), e["gram"]), F.lit(0.0))

    dot = F.aggregate("kv", F.lit(0.0), lambda acc, e: acc + e["weight"] * weight_in_input(e))
    scored = pairs.select("row_id", "ord", F.round(dot, 9).alias("cos"))
    win = best_candidate(scored, "highest", [], score="cos")
    keys = gazetteer.select("ord", text_or_empty("key").alias("raw_key"), "ll")
    res = win.join(keys, "ord").join(inp.select("row_id", "postcode"), "row_id")
    s = F.col("cos") * F.lit(100.0)
    need = F.lit(float(threshold))
    for pc, t in overrides.items():
        need = F.when(F.col("postcode") == F.lit(pc), F.lit(float(t))).otherwise(need)
    return res.where(F.bround(s, 0) >= need).select(
        "row_id", _ll().alias("ll"), F.col("raw_key").alias("matched_key"), F.bround(s, 0).alias("score")
    )


# --------------------------------------------------------------------------------------
# Cascades
# --------------------------------------------------------------------------------------


def cascade(first: DataFrame, second_inputs_fn, inputs: DataFrame) -> DataFrame:
    """Winners of `first`, then winners of the second matcher run on the inputs that
    `first` left unmatched. `second_inputs_fn(remaining_inputs)` builds the second tier.

    The first tier is read twice, so it is stored once."""
    first = materialize(first)
    rest = inputs.join(first.select("row_id"), "row_id", "left_anti")
    return first.unionByName(second_inputs_fn(rest), allowMissingColumns=True)
