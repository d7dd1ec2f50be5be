"""Agreement of the matchers, suggested nodes and groups of records of one place."""

from __future__ import annotations

from collections import Counter, defaultdict
from itertools import combinations

import brute as B
from geosift.operators.groups import place_groups

JOBS = ["geocode_jaccard_history", "geocode_nodes_with_fallback", "geocode_tier1_then_tier2", "geocode_substring_then_weighted", "geocode_tfidf"]


def _bare(ll):
    return "".join((ll or "").split())


def _groups(rows):
    """Groups by comparing all pairs of a postcode."""
    sets = {r["ord"]: (B.clean_pc(r["postcode"]), frozenset(B.norm_unicode(B.collapse(r["address"])).split())) for r in rows}
    sets = {k: v for k, v in sets.items() if v[0] and v[1]}
    label, blocks = {k: k for k in sets}, defaultdict(list)

    def root(k):
        while label[k] != k:
            k = label[k]
        return k

    for k, (postcode, _) in sets.items():
        blocks[postcode].append(k)
    for block in blocks.values():
        for a, b in combinations(block, 2):
            x, y = sets[a][1], sets[b][1]
            if len(x & y) / len(x | y) >= 0.7:
                low, high = sorted((root(a), root(b)))
                label[high] = low
    sizes = Counter(map(root, sets))
    return {(k, root(k), sizes[root(k)]) for k in sets}


def test_place_groups_of_streets_chains_and_odd_rows(spark):
    street = [(n, f"No {n} Jalan Mawar Taman Indah Kajang", "43000") for n in range(40)]
    chain = [(100 + k, " ".join(f"w{i}" for i in range(k, k + 12)), " 50000 ") for k in range(0, 12, 2)]
    exact = [(200, "a b c d e f g", "1"), (201, "A, b c d e f g h i j", "1"), (202, "a b c d e f g x y z u", "1")]
    rest = [(300, None, "1"), (301, "...", "1"), (302, "alone", None), (303, "alone", ""), (304, "long " + " ".join(f"t{i}" for i in range(5000)), "1")]
    rows = street + chain + exact + rest
    table = spark.createDataFrame(rows, "ord long, address string, postcode string")
    assert {tuple(r) for r in place_groups(table).collect()} == _groups([dict(zip(("ord", "address", "postcode"), r)) for r in rows])
    assert place_groups(table.limit(0)).collect() == []
