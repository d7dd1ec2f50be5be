"""Property tests: fast algorithms against textbook definitions on random inputs."""

from __future__ import annotations

import random

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

import brute as B
from geosift.functions.fuzzy import lcs_length, partial_ratio, possible_mentions
from geosift.operators.candidates import rank_in_groups
from geosift.operators.pick import best_candidate
from geosift.operators.similarity import with_token_set_ratio

TEXT = st.text(alphabet="abcde ", max_size=30)


@given(TEXT, TEXT)
@settings(max_examples=400, deadline=None)
def test_bit_parallel_lcs(a, b):
    assert lcs_length(a, b) == B.lcs(a, b)


@given(TEXT, TEXT)
@settings(max_examples=300, deadline=None)
def test_partial_ratio(a, b):
    assert abs(partial_ratio(a, b) - B.partial_ratio(a, b)) < 1e-9


def test_pruned_partial_ratio_keeps_hits_above_cutoff():
    rng = random.Random(7)
    for _ in range(500):
        a = "".join(rng.choice("abcd ") for _ in range(rng.randint(0, 12)))
        b = "".join(rng.choice("abcd ") for _ in range(rng.randint(0, 30)))
        full = B.partial_ratio(a, b)
        pruned = partial_ratio(a, b, cutoff=80)
        assert (pruned >= 80) == (full >= 80)
        if full >= 80:
            assert abs(pruned - full) < 1e-9


def test_token_set_ratio_on_random_sets(spark):
    rng = random.Random(3)
    words = ["no", "1", "menara", "ria", "jalan", "satu", "kajang", "taman", "blok", "a", "43000", "residensi", "cheras"]
    rows = []
    for _ in range(400):
        i = list(dict.fromkeys(rng.sample(words, rng.randint(0, 7))))
        k = list(dict.fromkeys(rng.sample(words, rng.randint(0, 7))))
        rows.append((i, k))
    df = spark.createDataFrame(rows, "I array<string>, K array<string>")
    got = [r.token_set for r in with_token_set_ratio(df).collect()]
    want = [B.token_set_ratio(i, k) for i, k in rows]
    assert all(abs(g - w) < 1e-9 for g, w in zip(got, want))


def test_running_rule_closed_form_equals_sequential_fold(spark):
    rng = random.Random(11)
    rows = []
    for rid in range(300):
        for o in rng.sample(range(1, 40), rng.randint(1, 8)):
            rows.append((rid, o, rng.choice([89.5, 90.0, 90.2, 90.4, 90.5, 91.0, 88.7, 110.00000000000001, 110.0])))
    df = spark.createDataFrame(rows, "row_id long, ord long, score double")
    got = {r.row_id: r.ord for r in best_candidate(df, "running", []).collect()}
    by = {}
    for rid, o, s in rows:
        by.setdefault(rid, []).append((o, s, None))
    want = {rid: B.running(c)[0] for rid, c in by.items()}
    assert got == want


def test_bucketed_rank_equals_row_number(spark):
    rng = random.Random(5)
    rows = [(rng.choice(["a", "b", "c"]), o, rng.randint(0, 3)) for o in rng.sample(range(10_000), 3000)]
    df = spark.createDataFrame(rows, "g string, ord long, m int").withColumn("bucket", F.floor(F.col("ord") / 97))
    got = {r.ord: r.pos for r in rank_in_groups(df, ["g"], ["m", "bucket"], "ord", "pos").collect()}
    want = {}
    for g in "abc":
        members = sorted((m, o) for gg, o, m in rows if gg == g)
        want.update({o: i for i, (m, o) in enumerate(members, start=1)})
    assert got == want


def test_no_mention_is_excluded(spark):
    rng = random.Random(5)
    targets = ["menara ria", "wisma", "pangsapuri seri indah", "a", "ab ab ab ab", "blok 7"]
    texts = [""]
    for _ in range(4000):
        name = list(rng.choice(targets))
        for _ in range(rng.randint(0, 4)):
            place = rng.randrange(len(name) + 1)
            name[place : place + rng.randint(0, 1)] = rng.choice(["", "a", "x", " "])
        around = ["".join(rng.choices("abenrx ", k=rng.choice([0, 0, 3, 12]))) for _ in range(2)]
        texts.append(around[0] + "".join(name) + around[1])
    rows = spark.createDataFrame([(t,) for t in texts], "a string")
    for threshold in (90, 75):
        near = {r.a: r.near for r in rows.select("a", possible_mentions(F.col("a"), targets, threshold).alias("near")).collect()}
        hits = [(t, i) for t in near for i, name in enumerate(targets) if partial_ratio(name, t) >= threshold]
        assert len(hits) > 1000
        assert [h for h in hits if h[1] not in near[h[0]]] == []
    other = spark.createDataFrame([("lot 12 jalan bukit 43000",)], "a string")
    assert other.select(possible_mentions(F.col("a"), ["menara ria", "pangsapuri seri indah"], 90)).first()[0] == []
