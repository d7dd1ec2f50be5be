"""Geocoding jobs: each reads the tables in a folder and runs one matcher or cascade.

Each job takes `(spark, data_dir)` and returns one row per input (`row_id` and the result
columns) unless noted. Jobs that publish results also write them with every input column
as UTF-8 CSV under the shared folder and print the match rate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geosift.functions.text import drop_trailing_postcode, clean_postcode
from geosift.functions.tokens import format_token_list
from geosift.operators import matchers as M
from geosift.operators.filters import drop_generic_matches, matched_only
from geosift.operators.pick import attach_matches, match_rate
from geosift.plans.common import building_keywords, publish_matches, require_columns, table, vocab, write_matches
from geosift.session import fresh_path
from geosift.streaming.uploads import read_match_rates, start_upload_matching


def _inputs(spark: SparkSession, d: str) -> DataFrame:
    return table(spark, d, "geo_inputs")


def jaccard_history_winners(spark: SparkSession, d: str) -> DataFrame:
    return M.match_jaccard(_inputs(spark, d), table(spark, d, "geo_history"))


def jaccard_history_matches(spark: SparkSession, d: str) -> DataFrame:
    """One row per input: the Jaccard history match, or the miss values."""
    return attach_matches(_inputs(spark, d).select("row_id"), jaccard_history_winners(spark, d))


def geocode_jaccard_history(spark: SparkSession, d: str) -> DataFrame:
    """Geocode every input by the most Jaccard-similar history record of its postcode,
    write the results with all input columns as CSV and print the matched count."""
    inputs = _inputs(spark, d)
    return publish_matches(spark, inputs, M.match_jaccard(inputs, table(spark, d, "geo_history")), "geocode_jaccard_history")


def attach_jaccard_matches(spark: SparkSession, d: str) -> DataFrame:
    """Every geo_inputs column plus ll, matched_key and score of its Jaccard winner."""
    inputs = _inputs(spark, d)
    winners = M.match_jaccard(inputs, table(spark, d, "geo_history")).where(F.col("score") > 0)
    return attach_matches(inputs, winners)


def jaccard_match_rate(spark: SparkSession, d: str) -> DataFrame:
    """Matched count, total and percentage of the Jaccard history results."""
    return match_rate(jaccard_history_matches(spark, d), (F.col("ll").isNotNull()) & (F.col("ll") != ""))


def _node_vocab(spark, d, strict: bool):
    v = vocab(spark, d)
    if strict:
        return v.terms("stop_b"), v.terms("building_b")
    return v.terms("stop_a"), v.terms("building_a")


def node_winners(spark: SparkSession, d: str) -> DataFrame:
    stop, building = _node_vocab(spark, d, strict=False)
    return M.match_nodes(_inputs(spark, d), table(spark, d, "geo_nodes"), stop, building)


def match_nodes(spark: SparkSession, d: str) -> DataFrame:
    """Node match (containment and token-set blend), one row per input."""
    return attach_matches(_inputs(spark, d).select("row_id"), node_winners(spark, d))


def matched_node_results(spark: SparkSession, d: str) -> DataFrame:
    """Node-match results at or above score 75."""
    return matched_only(match_nodes(spark, d), 75)


def strict_node_winners(spark: SparkSession, d: str, inputs: DataFrame | None = None) -> DataFrame:
    stop, building = _node_vocab(spark, d, strict=True)
    inputs = _inputs(spark, d) if inputs is None else inputs
    return M.match_nodes_strict(inputs, table(spark, d, "geo_nodes"), stop, building)


def match_nodes_strict(spark: SparkSession, d: str) -> DataFrame:
    """Tier-1 strict node match, one row per input (`source` is "" on a miss)."""
    return attach_matches(
        _inputs(spark, d).select("row_id"),
        strict_node_winners(spark, d),
        ("ll", "matched_key", "score", "source"),
        miss={"source": ""},
    )


def geocode_nodes_tier1(spark: SparkSession, d: str) -> DataFrame:
    """Tier-1 job: drop generic earlier matches, strict node match, keep matched rows
    (score >= 75) and show list-literal keys as capitalised token lists."""
    inputs = _inputs(spark, d)
    states = vocab(spark, d).terms("states")
    if "matched_key" in inputs.columns:
        inputs = drop_generic_matches(inputs, "matched_key", states)
    winners = matched_only(strict_node_winners(spark, d, inputs), 75).withColumn("matched_key", format_token_list("matched_key"))
    kept = inputs.join(winners.select("row_id"), "row_id", "left_semi")
    cols = ("ll", "matched_key", "score", "source")
    return publish_matches(spark, kept, winners, "geocode_nodes_tier1", cols, miss={"source": ""})


def history_winners(spark: SparkSession, d: str, inputs: DataFrame | None = None) -> DataFrame:
    v = vocab(spark, d)
    inputs = _inputs(spark, d) if inputs is None else inputs
    return M.match_history(inputs, table(spark, d, "geo_history"), v.terms("stop_b"), v.terms("building_b"))


def match_history(spark: SparkSession, d: str) -> DataFrame:
    """Tier-2 history match, one row per input."""
    return attach_matches(_inputs(spark, d).select("row_id"), history_winners(spark, d))


def geocode_history_tier2(spark: SparkSession, d: str) -> DataFrame:
    """Tier-2 job: check the input columns, match against the last four months of
    history, write the results and report the match rate."""
    inputs = _inputs(spark, d)
    require_columns(inputs, ["full_address", "postcode"])
    return publish_matches(spark, inputs, history_winners(spark, d, inputs), "geocode_history_tier2")


def nodes_then_history_winners(spark: SparkSession, d: str, inputs: DataFrame) -> DataFrame:
    """Strict node match first; the history match for the rows it leaves unmatched."""
    tier1 = matched_only(strict_node_winners(spark, d, inputs), 75)

    def tier2(rest: DataFrame) -> DataFrame:
        return history_winners(spark, d, rest).withColumn("source", F.lit("History"))

    return M.cascade(tier1, tier2, inputs)


def geocode_tier1_then_tier2(spark: SparkSession, d: str) -> DataFrame:
    """One result per input from the strict node match, else from the history match."""
    inputs = _inputs(spark, d)
    winners = nodes_then_history_winners(spark, d, inputs)
    return attach_matches(inputs.select("row_id"), winners, ("ll", "matched_key", "score", "source"), miss={"source": ""})


def geocode_nodes_then_history_written(spark: SparkSession, d: str) -> DataFrame:
    """The same cascade as a published job: every input column with the results, written as CSV, and
    the match rate reported."""
    inputs = _inputs(spark, d)
    require_columns(inputs, ["full_address", "postcode"])
    winners = nodes_then_history_winners(spark, d, inputs)
    return write_matches(spark, inputs, winners, "geocode_nodes_then_history", ("ll", "matched_key", "score", "source"), miss={"source": ""})


def token_subset_winners(spark: SparkSession, d: str, inputs: DataFrame | None = None) -> DataFrame:
    inputs = _inputs(spark, d) if inputs is None else inputs
    return M.match_token_subset(inputs, table(spark, d, "gazetteer"))


def match_token_subset(spark: SparkSession, d: str) -> DataFrame:
    """First gazetteer entry whose key and area tokens all occur in the input."""
    return attach_matches(_inputs(spark, d).select("row_id"), token_subset_winners(spark, d))


def nodes_with_fallback_winners(spark: SparkSession, d: str, inputs: DataFrame) -> DataFrame:
    """Node match, token-subset gazetteer match for the misses, then one trailing postcode dropped
    from a doubled one in the matched key."""
    stop, building = _node_vocab(spark, d, strict=False)
    nodes = M.match_nodes(inputs, table(spark, d, "geo_nodes"), stop, building)
    winners = M.cascade(nodes, lambda rest: token_subset_winners(spark, d, rest), inputs)
    pc = inputs.select("row_id", clean_postcode("postcode").alias("_pc"))
    return winners.join(pc, "row_id").withColumn("matched_key", drop_trailing_postcode("matched_key", "_pc")).drop("_pc")


def geocode_nodes_with_fallback(spark: SparkSession, d: str) -> DataFrame:
    """Node match with the token-subset match for the misses; written and reported."""
    inputs = _inputs(spark, d)
    winners = nodes_with_fallback_winners(spark, d, inputs)
    return publish_matches(spark, inputs, winners, "geocode_nodes_with_fallback", matched=(F.col("ll") != ""))


def live_upload_match_rate(spark: SparkSession, d: str) -> DataFrame:
    """Work off the uploaded addresses as a stream and return the match rate of each upload batch."""
    path = fresh_path(spark, "upload_matches")
    schema = _inputs(spark, d).schema
    # A file stream watches a folder or a glob; this glob stands for the one table.
    source = f"{d}/geo_inputs.parque[t]"
    start_upload_matching(spark, source, schema, lambda new: nodes_with_fallback_winners(new.sparkSession, d, new), path, refresh=None).awaitTermination()
    return read_match_rates(spark, path)


def substring_winners(spark: SparkSession, d: str, inputs: DataFrame | None = None) -> DataFrame:
    inputs = _inputs(spark, d) if inputs is None else inputs
    return M.match_substring(inputs, table(spark, d, "gazetteer"), vocab(spark, d).pairs("abbreviations"))


def match_substring(spark: SparkSession, d: str) -> DataFrame:
    """First gazetteer key found inside the cleaned address after its first character."""
    return attach_matches(_inputs(spark, d).select("row_id"), substring_winners(spark, d))


def weighted_winners(spark: SparkSession, d: str, inputs: DataFrame | None = None) -> DataFrame:
    inputs = _inputs(spark, d) if inputs is None else inputs
    v = vocab(spark, d)
    return M.match_weighted(
        inputs, table(spark, d, "gazetteer"), v.pairs("abbreviations"), building_keywords(spark, d), v.terms("areas")
    )


def match_weighted(spark: SparkSession, d: str) -> DataFrame:
    """Weighted gazetteer match with substring, brand, building and area adjustments."""
    return attach_matches(_inputs(spark, d).select("row_id"), weighted_winners(spark, d))


def geocode_substring_then_weighted(spark: SparkSession, d: str) -> DataFrame:
    """Substring match first, the weighted match for the rest; written as CSV."""
    inputs = _inputs(spark, d)
    winners = M.cascade(substring_winners(spark, d, inputs), lambda rest: weighted_winners(spark, d, rest), inputs)
    return publish_matches(spark, inputs, winners, "geocode_substring_then_weighted")


def tfidf_vectors(spark: SparkSession, d: str) -> DataFrame:
    """Bigram TF-IDF weights of the cleaned gazetteer keys."""
    return M.tfidf_vectors(table(spark, d, "gazetteer"), vocab(spark, d).pairs("abbreviations"))


def geocode_tfidf(spark: SparkSession, d: str) -> DataFrame:
    """Nearest gazetteer key by bigram TF-IDF cosine; written as CSV."""
    inputs = _inputs(spark, d)
    winners = M.match_tfidf(inputs, table(spark, d, "gazetteer"), vocab(spark, d).pairs("abbreviations"))
    return publish_matches(spark, inputs, winners, "geocode_tfidf")
