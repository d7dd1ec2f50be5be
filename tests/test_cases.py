"""Worked examples: each cleaning step, quirk and matcher rule on a few hand-made rows.

Every address, key, coordinate and task row in this file is made up for the tests."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from geosift.functions import text as X
from geosift.functions.fuzzy import partial_ratio
from geosift.functions.vocab import load_vocab
from geosift.operators import filters as FL
from geosift.operators import matchers as M
from geosift.operators import profile as PR
from geosift.operators import tasks as TK
from geosift.operators.pick import attach_matches
from geosift.operators.places import classify_place
from geosift.operators.similarity import with_token_set_ratio


@pytest.fixture(scope="module")
def vocab(spark, small):
    return load_vocab(spark.read.parquet(f"{small}/match_vocab.parquet"))


def one_col(spark, values, expr):
    df = spark.createDataFrame([(v,) for v in values], "t string")
    return [r[0] for r in df.select(expr(F.col("t"))).collect()]


NORMALISER_CASES = [
    ("No. 12, Jalan Taman-Indah 1/23", "no 12 jalan taman indah 1/23", "no 12 jalan taman indah 1/23", "no 12 jalan taman-indah 1/23", "no 12 jln tmn-indah 1/ 23"),
    ("pertamanan Café_2", "pertamanan café_2", "pertamanan caf 2", "pertmnan café 2", "pertamanan café 2"),
    ("Sekolah Menengah Blok A12", "sekolah menengah blok a12", "sekolah menengah blok a12", "sekolah menengah blok a12", "smk blok a 12"),
    ("jalan 5, Jalan 5", "jalan 5 jalan 5", "jalan 5 jalan 5", "jln 5 jalan", "jln 5"),
]


def test_four_normalisers(spark, vocab):
    raw = [c[0] for c in NORMALISER_CASES]
    abbreviations = vocab.pairs("abbreviations")
    assert one_col(spark, raw, X.normalize_unicode) == [c[1] for c in NORMALISER_CASES]
    assert one_col(spark, raw, X.normalize_ascii) == [c[2] for c in NORMALISER_CASES]
    assert one_col(spark, raw, X.normalize_street) == [c[3] for c in NORMALISER_CASES]
    assert one_col(spark, raw, lambda c: X.normalize_abbrev(c, abbreviations)) == [c[4] for c in NORMALISER_CASES]


def test_small_text_steps(spark):
    assert one_col(spark, ["a 43000 43000 43000", "43000, 43000", "43000 430001", None], X.collapse_postcode_runs) == [
        "a 43000", "43000, 43000", "430001", ""
    ]
    assert one_col(spark, ["a12", "123", "a 12", "12a", None], X.split_trailing_number) == ["a 12", " 123", "a  12", "12a", ""]
    assert one_col(spark, ["x 43000, y", "430001", "43000,", "no"], X.extract_postcode) == ["43000", "", "43000", ""]
    assert one_col(spark, ["b a b  c a", "", None], lambda c: X.dedupe_words(X.text_or_empty(c))) == ["b a c", "", ""]


def test_trailing_postcode(spark):
    df = spark.createDataFrame([("a b 43000 43000", "43000"), ("a  b 43000", "43000"), ("43000 43000", None)], "t string, p string")
    assert [r[0] for r in df.select(X.drop_trailing_postcode("t", F.col("p"))).collect()] == ["a b 43000", "a  b 43000", "43000 43000"]


def test_place_types_are_substring_rules_in_order(spark, vocab):
    rules = vocab.grouped("place_types")
    got = one_col(spark, ["kiosk", "ninjavan hub", "klinik the one", "xyz", None], lambda c: classify_place(c, rules))
    assert got == ["Education", "Shop", "Residence", "Unknown", "Unknown"]


def test_generic_matches_and_noisy_names(spark, vocab):
    df = spark.createDataFrame([(1, "['Johor', '81000']"), (2, "['johor', 'a', 'b', 'c']"), (3, "johor"), (4, None)], "ord long, k string")
    assert sorted(r.ord for r in FL.drop_generic_matches(df, "k", vocab.terms("states")).collect()) == [2, 3, 4]
    keys = spark.createDataFrame([(1, "Jalan12a"), (2, "Jalan Hospital Lama"), (3, "Hospital Jalan Tun Razak"), (4, None)], "ord long, key string")
    assert [r.ord for r in FL.drop_noisy_names(keys).collect()] == [3]


def test_fuzzy_ratios(spark):
    df = spark.createDataFrame([(["menara", "abc"], ["abc", "menara", "kajang"]), (["menara", "abc"], ["menara", "abd"])], "I array<string>, K array<string>")
    assert [round(r[0], 6) for r in with_token_set_ratio(df).select("token_set").collect()] == [100.0, 90.0]
    assert round(partial_ratio("embun residence", "no 1 embun residense kajang"), 2) == 93.33


def test_key_counts(spark):
    keys = spark.createDataFrame([(i + 1, k) for i, k in enumerate(["b", "a", "a", "b", "c"])], "ord long, key string")
    assert tuple(PR.most_frequent_key(keys).first()) == ("b", 2)
    assert [r.key for r in PR.duplicate_keys(keys).orderBy("rank").collect()] == ["b", "a"]
    summary = PR.key_summary(keys).first()
    assert (summary.top_key, summary.first_duplicates, summary.duplicate_count, summary.all_duplicates) == ("b", "b, a", 2, "b; a")
    empty = spark.createDataFrame([], "ord long, key string")
    assert PR.key_summary(empty).count() == 0 and PR.most_frequent_key(empty).count() == 0


def test_latest_pool_falls_back_to_last_started_pool(spark):
    cols = "ord long, name string, pool_name string, tab string, start_time string, end_time string, time_done string, load string, pool_up string"
    rows = [(1, "t", "P1", "", "n/a", "", "", "", ""), (2, "t", "P2", "", "", "", "", "", ""), (3, "t", "P1", "", "9:00:00", "", "", "", "")]
    assert TK.latest_pool(spark.createDataFrame(rows, cols)).first().pool_name == "P2"
    timed = rows + [(4, "t", "P3", "", "7/1/2025 9:00:00", "", "", "", ""), (5, "t", "P4", "", "2025-01-06T23:00:00", "", "", "", "")]
    assert TK.latest_pool(spark.createDataFrame(timed, cols)).first().pool_name == "P3"
    day = dt.date(2025, 1, 7)
    board = spark.createDataFrame([(1, "t", "PoolMaster_20250107_1", "", "", "", "", "", "")], cols)
    assert TK.task_day_view(board, day).count() == 1


def _inputs(spark, rows):
    return spark.createDataFrame(rows, "row_id long, full_address string, postcode string")


def _result(df):
    return [tuple(r) for r in df.orderBy("row_id").collect()]


def test_jaccard_case(spark):
    inputs = _inputs(spark, [(1, "No 1 Jalan Satu Taman Dua 43000 43000", "43000")])
    split = "['no', '1', 'jalan', 'satu', 'taman', 'dua', '43000', 'kajang']"
    history = spark.createDataFrame([(1, "x", "43000", "LL", 202501, split)], "ord long, address string, postcode string, ll string, data_date int, split string")
    assert _result(M.match_jaccard(inputs, history)) == [(1, "LL", "1 43000 dua jalan kajang no satu taman", 87.5)]


def _nodes(spark, rows):
    return spark.createDataFrame(rows, "ord long, key string, postcode string, ll string")


def test_node_cases(spark, vocab):
    a = (vocab.terms("stop_a"), vocab.terms("building_a"))
    b = (vocab.terms("stop_b"), vocab.terms("building_b"))
    twin = _nodes(spark, [(1, "Menara Ria", "43000", "first"), (2, "Menara Ria", "43000", "second")])
    inputs = _inputs(spark, [(1, "No 5 Menara Ria Kajang", "43000")])
    assert _result(M.match_nodes(inputs, twin, *a)) == [(1, "second", "Menara Ria 43000", 110.0)]
    assert _result(M.match_nodes_strict(inputs, twin, *b)) == [(1, "first", "Menara Ria 43000", 100.0, "Nodes")]
    kedai = _nodes(spark, [(1, "Kedai Ali", "43000", "k")])
    inputs = _inputs(spark, [(1, "No 5 Kedai Ali", "43000"), (2, "Menara Kedai Ali", "43000")])
    assert _result(M.match_nodes(inputs, kedai, *a)) == [(1, "k", "Kedai Ali 43000", 100.0), (2, "k", "Kedai Ali 43000", 95.0)]
    assert _result(M.match_nodes_strict(inputs, kedai, *b)) == [(1, "k", "Kedai Ali 43000", 91.0, "Nodes")]


def test_token_subset_case(spark):
    gaz = spark.createDataFrame(
        [(1, "Kedai Ali", "Cheras", "56000", "c"), (2, "Kedai Ali", "Kajang", "43000", "k")], "ord long, key string, area string, postcode string, ll string"
    )
    inputs = _inputs(spark, [(1, "Kajang, Kedai Ali", None)])
    assert _result(M.match_token_subset(inputs, gaz)) == [(1, "k", "kedai ali kajang 43000", 100.0)]


def test_history_cases(spark, vocab):
    split = "['no', '1', 'menara', 'ria', 'jalan', 'satu', '43000']"
    history = spark.createDataFrame(
        [(1, "x", "43000", "LL", 202507, split), (2, "x", "43000", "LL2", 202507, "['menara', 'ria', 'jalan', 'satu', '43000']")],
        "ord long, address string, postcode string, ll string, data_date int, split string",
    )
    inputs = _inputs(spark, [(1, "no 1 menara ria jalan satu 43000", "43000"), (2, "menara ria jalan satu 43000", "43000")])
    got = _result(M.match_history(inputs, history, vocab.terms("stop_b"), vocab.terms("building_b")))
    assert got == [(1, "LL", "no 1 menara ria jalan satu 43000", 100.0)]


def test_substring_then_weighted_cases(spark, vocab):
    gaz = spark.createDataFrame([(1, "Menara Ria", "Kajang", "43000", "m")], "ord long, key string, area string, postcode string, ll string")
    inputs = _inputs(spark, [(1, "Lot 1 Menara Ria", None), (2, "Menara Ria Kajang", None)])
    ab = vocab.pairs("abbreviations")
    assert _result(M.match_substring(inputs, gaz, ab)) == [(1, "m", "Menara Ria", 100.0)]
    weighted = M.match_weighted(inputs.where("row_id = 2"), gaz, ab, ["menara"], vocab.terms("areas"))
    assert _result(weighted) == [(2, "m", "Menara Ria", 120.0)]


def test_tfidf_case(spark, vocab):
    gaz = spark.createDataFrame(
        [(1, "Kedai Ali", "Kajang", "43000", "k"), (2, "Menara Ria", "Kajang", "43000", "first"), (3, "Menara Ria", "Kajang", "43000", "second")],
        "ord long, key string, area string, postcode string, ll string",
    )
    inputs = _inputs(spark, [(1, "Menara Ria", "53300"), (2, "zzz", None)])
    winners = M.match_tfidf(inputs, gaz, vocab.pairs("abbreviations"))
    assert _result(attach_matches(inputs.select("row_id"), winners)) == [(1, "first", "Menara Ria", 100.0), (2, "", "", 0.0)]
