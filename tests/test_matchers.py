"""Matchers against brute-force versions of their definitions, on whole small tables.

The brute-force versions compare every input with every candidate and fold winners
sequentially, so these tests also show that candidate pruning loses no match and that the
closed-form winner rules equal the sequential ones.
"""

from __future__ import annotations

import pandas as pd
import pytest

import brute
from geosift.operators import candidates, matchers, similarity
from geosift.plans import geocode

FOLDERS = ["small", "odd"]


def as_dict(df, cols=("ll", "matched_key", "score")):
    return {r["row_id"]: tuple(r[c] for c in cols) for r in df.collect()}


def assert_same(got: dict, want: dict) -> None:
    assert set(got) == set(want)
    bad = [(k, got[k], want[k]) for k in want if got[k][:2] != want[k][:2] or abs(got[k][2] - want[k][2]) > 1e-9]
    assert not bad, bad[:5]


@pytest.mark.parametrize("folder", FOLDERS)
def test_jaccard_history(spark, folder, request):
    d = request.getfixturevalue(folder)
    assert_same(as_dict(geocode.jaccard_history_matches(spark, d)), brute.jaccard_history(d))


@pytest.mark.parametrize("folder", FOLDERS)
def test_match_nodes(spark, folder, request):
    d = request.getfixturevalue(folder)
    assert_same(as_dict(geocode.match_nodes(spark, d)), brute.node_match(d, strict=False))


@pytest.mark.parametrize("folder", FOLDERS)
def test_match_nodes_strict(spark, folder, request):
    d = request.getfixturevalue(folder)
    got = as_dict(geocode.match_nodes_strict(spark, d))
    assert_same(got, brute.node_match(d, strict=True))


@pytest.mark.parametrize("folder", FOLDERS)
def test_match_history(spark, folder, request):
    d = request.getfixturevalue(folder)
    assert_same(as_dict(geocode.match_history(spark, d)), brute.history_match(d))


@pytest.mark.parametrize("folder", FOLDERS)
def test_match_token_subset(spark, folder, request):
    d = request.getfixturevalue(folder)
    assert_same(as_dict(geocode.match_token_subset(spark, d)), brute.token_subset(d))


@pytest.mark.parametrize("folder", FOLDERS)
def test_match_substring(spark, folder, request):
    d = request.getfixturevalue(folder)
    assert_same(as_dict(geocode.match_substring(spark, d)), brute.substring_match(d))


@pytest.mark.parametrize("folder", FOLDERS)
def test_match_weighted(spark, folder, request):
    d = request.getfixturevalue(folder)
    assert_same(as_dict(geocode.match_weighted(spark, d)), brute.weighted_match(d))


@pytest.mark.parametrize("folder", FOLDERS)
def test_match_tfidf(spark, folder, request):
    d = request.getfixturevalue(folder)
    from geosift.operators import matchers as M
    from geosift.operators.pick import attach_matches
    from geosift.plans.common import table, vocab

    inputs = table(spark, d, "geo_inputs")
    winners = M.match_tfidf(inputs, table(spark, d, "gazetteer"), vocab(spark, d).pairs("abbreviations"))
    assert_same(as_dict(attach_matches(inputs.select("row_id"), winners)), brute.tfidf_match(d))


@pytest.mark.parametrize("job, expected", [(geocode.match_token_subset, brute.token_subset), (geocode.match_weighted, brute.weighted_match)])
def test_repeated_keys_add_no_candidates(spark, small, tmp_path, monkeypatch, job, expected):
    counts = []
    join = candidates.join_candidates

    def counted(*args):
        found = join(*args)
        counts.append(found.count())
        return found

    monkeypatch.setattr(candidates, "join_candidates", counted)
    for copies in (1, 4):
        folder = tmp_path / str(copies)
        folder.mkdir()
        for name in ("geo_inputs", "gazetteer", "match_vocab", "building_sheet"):
            rows = pd.read_parquet(f"{small}/{name}.parquet")
            if name == "gazetteer":  # each copy has its own position and coordinates
                rows = pd.concat([rows.assign(ord=rows["ord"] + n * len(rows) * 10, ll=f"copy {n}") for n in range(copies)])
            rows.to_parquet(folder / f"{name}.parquet")
        got = as_dict(job(spark, str(folder)))
        assert_same(got, expected(str(folder)))
        coordinates = {ll for ll, _, _ in got.values()}
    assert "copy 0" in coordinates
    assert len(set(counts)) == 1
    if job is geocode.match_weighted:
        assert "copy 3" in coordinates  # scores above their rounding end at the last copy


def test_jaccard_pairs_need_more_than_one_rare_token(spark):
    """Sets that share one rare token and the common ones cannot reach the threshold, so they make no pair."""
    common = ["jalan", "no", "43000", "kajang", "mawar"]
    rows = [(i, "43000", [*common, f"a{i}", f"b{i}", f"c{i}"]) for i in range(50)]
    inputs = spark.createDataFrame(rows, "row_id long, postcode string, I array<string>")
    others = [(i, "43000", [*common, f"x{i}", f"y{i}", f"z{i}"]) for i in range(1, 50)]
    ref = spark.createDataFrame([rows[0], *others], "ord long, postcode string, K array<string>")
    pairs = candidates.jaccard_pairs(inputs, ref, candidates.token_order(ref, "K"), 0.7)
    assert [tuple(r) for r in pairs.collect()] == [(0, 0)]


def test_only_the_best_jaccard_pair_of_an_input_is_kept(spark):
    """All houses of a street are close to each of its addresses, but no more than one pair comes out for each."""
    street = ["jalan", "mawar", "taman", "melati", "43000", "kajang", "selangor", "no"]
    inputs = spark.createDataFrame([(i, "43000", [*street, f"h{i}"]) for i in range(20)], "row_id long, postcode string, I array<string>")
    ref = spark.createDataFrame([(i, "43000", [*street, f"h{i}"]) for i in range(5, 30)] + [(90, "43000", None), (91, "43000", [])], "ord long, postcode string, K array<string>")
    pairs = candidates.jaccard_pairs(inputs, ref, candidates.token_order(ref, "K"), 0.7)
    assert sorted(tuple(r) for r in pairs.collect()) == [(i, max(i, 5)) for i in range(20)]


def test_exploded_tokens_are_not_broadcast(spark):
    """Tokens take far more room than the small table they come from, so neither side goes through the driver."""
    left = spark.sql("SELECT id AS row_id, explode(split('a b c', ' ')) AS token FROM range(5)")
    right = spark.sql("SELECT id AS ord, explode(split('c d', ' ')) AS token FROM range(2)")
    pairs = candidates.join_candidates(left, right, "row_id", "ord")
    assert "Broadcast" not in pairs._jdf.queryExecution().executedPlan().toString()
    assert pairs.count() == 10


def test_pairs_with_several_shared_tokens_come_out_once(spark):
    """A pair that shares several tokens is scored where it is joined, and only at the first of them."""
    inputs = spark.sql("SELECT 1L AS row_id, array('a', 'b', 'c') AS I, explode(array('a', 'b', 'c')) AS token")
    ref = spark.sql("SELECT 7L AS ord, array('b', 'c', 'd') AS K, explode(array('b', 'c', 'd')) AS token")
    pairs = candidates.join_on_first_shared(inputs, ref)
    assert [(r.row_id, r.ord, r._shared) for r in pairs.collect()] == [(1, 7, ["b", "c"])]


def test_tokens_are_shuffled_as_text(spark):
    """Token sets are copied once for each rare token, so they go to their partner as text, and arrive as they were."""
    odd = ["a b", 'say "c"', "caf\u00e9", "back\\slash", ""]
    inputs = spark.createDataFrame([(1, odd, "a b")], "row_id long, I array<string>, token string")
    ref = spark.createDataFrame([(7, odd, "a b")], "ord long, K array<string>, token string")
    pairs = candidates.join_on_first_shared(inputs, ref)
    assert pairs._jdf.queryExecution().analyzed().toString().count("to_json") == 2
    assert [(r.I, r.K, r._shared) for r in pairs.collect()] == [(odd, odd, sorted(odd))]


def test_pairs_below_the_threshold_need_no_fuzzy_ratio(spark, monkeypatch):
    """Where too few tokens are shared, even equal remainders could not lift the score to the threshold."""
    scored = []
    ratio = similarity.with_token_set_ratio

    def counted(pairs, **options):
        scored.append(sorted(r.ord for r in pairs.select("ord").collect()))
        return ratio(pairs, **options)

    monkeypatch.setattr(similarity, "with_token_set_ratio", counted)
    inputs = spark.createDataFrame([(1, "mawar melati kenanga cempaka dahlia", "43000")], "row_id long, full_address string, postcode string")
    keys = [(1, "mawar melati kenanga cempaka dahlia"), (2, "mawar melati kenanga cempaka orkid")]
    places = spark.createDataFrame([(ord_, key, "43000", "3.1,101.7") for ord_, key in keys], "ord long, key string, postcode string, ll string")
    found = matchers.match_nodes_strict(inputs, places, [], [])
    assert scored == [[1]]
    assert [r.matched_key for r in found.collect()] == ["mawar melati kenanga cempaka dahlia 43000"]


def test_inputs_are_not_broadcast_to_their_candidates(spark):
    """Cleaned addresses do not go through the driver, however small their file is."""
    inputs = spark.sql("SELECT id AS row_id, split('a b c', ' ') AS I FROM range(5)")
    pairs = candidates.distinct_pairs(spark.sql("SELECT id AS row_id, id AS ord FROM range(3)"))
    found = candidates.join_inputs(pairs, inputs)
    assert "Broadcast" not in found._jdf.queryExecution().executedPlan().toString()
    assert found.count() == 3
