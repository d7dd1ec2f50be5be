"""Comparison of whole blocks, against plain Python over every pair."""

from __future__ import annotations

import random

from geosift.functions.fuzzy import partial_ratio, partial_ratios


def _tables(spark):
    """Made-up token sets: one large block, one small one, one postcode on one side only, empty sets."""
    rng = random.Random(5)
    words = [f"w{i}" for i in range(12)]

    def rows(n, other):
        return [(i, "a" if i % 4 else ("b" if i % 8 else other), rng.sample(words, rng.randrange(0, 9))) for i in range(1, n + 1)]

    left, right = rows(60, "left only"), rows(50, "right only")
    return left, right, spark.createDataFrame(left, "row_id long, postcode string, I array<string>"), spark.createDataFrame(right, "ord long, postcode string, K array<string>")


def test_partial_ratios_of_a_column_are_those_of_each_pair():
    rng = random.Random(7)
    # Made-up texts: few letters give many ties, others need one, two and four bytes.
    for letters, longest, n in (("ab", 9, 800), ("abcdé ", 30, 300), ("ab\U0001f600ж", 12, 300), ("abcdefgh", 300, 20)):
        a, b = ([("".join(rng.choices(letters, k=rng.randrange(longest)))) for _ in range(n)] for _ in range(2))
        assert list(partial_ratios(a, b)) == [partial_ratio(x, y) for x, y in zip(a, b)]
