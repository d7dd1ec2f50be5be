"""Published geocoding jobs and cascades against compositions of the brute-force matchers."""

from __future__ import annotations

import pytest

import brute as B
import brute_jobs as BJ
from geosift.plans import geocode

FOLDERS = ["small", "odd"]


def results(df, cols=("ll", "matched_key", "score")):
    return {r["row_id"]: tuple(r[c] for c in cols) for r in df.collect()}


def close(got: dict, want: dict) -> None:
    assert set(got) == set(want)
    bad = [(k, got[k], want[k]) for k in want if got[k][:2] != want[k][:2] or abs(got[k][2] - want[k][2]) > 1e-9 or got[k][3:] != want[k][3:]]
    assert not bad, bad[:5]


@pytest.mark.parametrize("folder", FOLDERS)
def test_geocode_jaccard_history_and_rate(spark, folder, request):
    d = request.getfixturevalue(folder)
    want = B.jaccard_history(d)
    close(results(geocode.geocode_jaccard_history(spark, d)), want)
    rate = geocode.jaccard_match_rate(spark, d).first()
    matched = sum(1 for v in want.values() if v[0] != "")
    assert (rate["matched"], rate["total"]) == (matched, len(want))
    assert rate["pct"] == (round(100 * matched / len(want), 1) if want else None)


@pytest.mark.parametrize("folder", FOLDERS)
def test_attach_matches_keeps_input_columns(spark, folder, request):
    d = request.getfixturevalue(folder)
    want = B.jaccard_history(d)
    rows = geocode.attach_jaccard_matches(spark, d).collect()
    inputs = {r["row_id"]: r for r in B.load(d, "geo_inputs")}
    assert len(rows) == len(inputs)
    for r in rows:
        src = inputs[r["row_id"]]
        assert (r["full_address"], r["postcode"], r["batch"]) == (src["full_address"], src["postcode"], src["batch"])
        assert (r["ll"], r["matched_key"], r["score"]) == want[r["row_id"]]


@pytest.mark.parametrize("folder", FOLDERS)
def test_matched_only(spark, folder, request):
    d = request.getfixturevalue(folder)
    want = {k: v for k, v in B.node_match(d, strict=False).items() if v[2] >= 75}
    close(results(geocode.matched_node_results(spark, d)), want)


@pytest.mark.parametrize("folder", FOLDERS)
def test_geocode_nodes_with_fallback(spark, folder, request):
    d = request.getfixturevalue(folder)
    nodes, subset = B.node_match(d, strict=False), B.token_subset(d)
    want = {}
    for r in B.load(d, "geo_inputs"):
        ll, key, score = nodes[r["row_id"]] if nodes[r["row_id"]] != B.MISS else subset[r["row_id"]]
        w = key.split()
        pc = None if r["postcode"] is None else r["postcode"].strip()
        if len(w) >= 2 and w[-1] == pc and w[-2] == pc:
            key = " ".join(w[:-1])
        want[r["row_id"]] = (ll, key, score)
    close(results(geocode.geocode_nodes_with_fallback(spark, d)), want)


def _format(key: str) -> str:
    items = B.token_items(key)
    return key if items is None else ", ".join(t[:1].upper() + t[1:].lower() for t in items)


@pytest.mark.parametrize("folder", FOLDERS)
def test_geocode_nodes_tier1(spark, folder, request):
    d = request.getfixturevalue(folder)
    strict = B.node_match(d, strict=True)
    want = {k: (v[0], _format(v[1]), v[2], "Nodes") for k, v in strict.items() if v[2] >= 75}
    close(results(geocode.geocode_nodes_tier1(spark, d), ("ll", "matched_key", "score", "source")), want)


@pytest.mark.parametrize("folder", FOLDERS)
def test_geocode_history_tier2(spark, folder, request):
    d = request.getfixturevalue(folder)
    close(results(geocode.geocode_history_tier2(spark, d)), B.history_match(d))


@pytest.mark.parametrize("folder", FOLDERS)
def test_geocode_tier1_then_tier2(spark, folder, request):
    d = request.getfixturevalue(folder)
    strict, history = B.node_match(d, strict=True), B.history_match(d)
    want = {}
    for rid, v in strict.items():
        if v[2] >= 75:
            want[rid] = (*v, "Nodes")
        elif history[rid][2] > 0:
            want[rid] = (*history[rid], "History")
        else:
            want[rid] = (*B.MISS, "")
    close(results(geocode.geocode_tier1_then_tier2(spark, d), ("ll", "matched_key", "score", "source")), want)


@pytest.mark.parametrize("folder", FOLDERS)
def test_geocode_substring_then_weighted(spark, folder, request):
    d = request.getfixturevalue(folder)
    sub, weighted = B.substring_match(d), B.weighted_match(d)
    want = {k: (v if v != B.MISS else weighted[k]) for k, v in sub.items()}
    close(results(geocode.geocode_substring_then_weighted(spark, d)), want)


@pytest.mark.parametrize("folder", FOLDERS)
def test_geocode_tfidf(spark, folder, request):
    d = request.getfixturevalue(folder)
    close(results(geocode.geocode_tfidf(spark, d)), B.tfidf_match(d))


@pytest.mark.parametrize("folder", FOLDERS)
def test_tfidf_vectors(spark, folder, request):
    d = request.getfixturevalue(folder)
    vectors, _, _ = B.tfidf(d)
    want = {(o, g): w for o, vec in vectors.items() for g, w in vec.items()}
    got = {(r["ord"], r["gram"]): r["weight"] for r in geocode.tfidf_vectors(spark, d).collect()}
    assert set(got) == set(want)
    assert all(abs(got[k] - want[k]) < 1e-9 for k in want)


def test_cascade_rows_are_one_per_input(spark, odd):
    n = len(B.load(odd, "geo_inputs"))
    for job in (geocode.geocode_tier1_then_tier2, geocode.geocode_substring_then_weighted, geocode.geocode_nodes_with_fallback):
        rows = job(spark, odd).collect()
        assert len(rows) == n and len({r["row_id"] for r in rows}) == n


def test_building_mentions_are_counted_per_target(spark, small):
    want = {r["name"]: r["count"] for r in BJ.building_mention_counts(small)}
    from geosift.plans import profiles

    got = {r["name"]: r["count"] for r in profiles.building_mention_counts(spark, small).collect()}
    assert got == want
