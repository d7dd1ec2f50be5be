"""The prefix tree against a plain version that lists every beginning of every conversation."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

from geosift.llm.prefix_tree import prefix_tree

SCHEMA = "conv_id long, turns array<struct<role: string, text: string>>, depth string, node long"


def tree(conversations):
    """Rows of the tree for a dict from number to a tuple of (role, text)."""
    members = defaultdict(list)
    for number, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[turns[:depth]].append(number)
    rows = []
    for node, inside in members.items():
        below = [n for n in members if n[: len(node)] == node]
        ends = sorted(c for c in inside if len(conversations[c]) == len(node))
        rows.append((
            min(inside), len(node), min(members[node[:-1]]) if node else None, len(inside),
            sum(len(n) == len(node) + 1 for n in below),
            sum(not any(m != n and m[: len(n)] == n for m in below) for n in below),
            sum((len(members[n]) - 1) * len(n[-1][1]) for n in below if n),
            hashlib.sha256(",".join(map(str, ends)).encode()).hexdigest(),
        ))
    return sorted(rows, key=str)


def found(spark, rows):
    table = spark.createDataFrame([(*r, "x", 1) for r in rows], SCHEMA).repartition(3)
    return sorted((tuple(r) for r in prefix_tree(table).collect()), key=str)


def test_tree_of_made_up_conversations(spark):
    rng = random.Random(4)
    turns = [("user", "hi"), ("user", "hi there é"), ("assistant", "hi"), ("", ""), ("us", "erhi")]
    conversations = {i * 7 % 1000: tuple(rng.choice(turns) for _ in range(rng.randint(0, 4))) for i in range(300)}
    conversations |= {2000 + i: (("user", "hi"),) * 3 for i in range(200)}  # many equal ones
    assert found(spark, conversations.items()) == tree(conversations)


def test_nulls_are_empty_and_rows_without_a_number_are_left_out(spark):
    rows = [(1, [(None, "a")]), (2, [("", "a"), ("x", None)]), (3, None), (None, [("y", "b")])]
    assert found(spark, rows) == tree({1: (("", "a"),), 2: (("", "a"), ("x", "")), 3: ()})


def test_one_turnless_conversation_is_a_leaf_and_no_conversation_no_tree(spark):
    assert found(spark, [(5, [])]) == tree({5: ()})
    assert found(spark, []) == []
