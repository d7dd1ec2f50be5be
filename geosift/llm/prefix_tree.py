"""The tree of beginnings that conversations share.

A node of depth d stands for all conversations with the same first d turns. Training on the tree
instead of on each conversation reads a shared beginning once; `saved_tokens` says how much that
saves.

Equal conversations are collapsed first, into one sequence with a weight and a list of its members.
Sequences that are a beginning of another are no leaves: they are dropped by an anti-join. Then only
the different sequences are spread over their beginnings and their weights added up. Texts are never
shuffled, only a digest of each turn.

A sequence is named after its smallest member. A node's smallest member is also the smallest of
every node below it on that member's path, so (smallest member, depth) names a node too. This spares
joins in which a common beginning would meet all its sequences in one task."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from geosift.llm import tables
from geosift.operators.candidates import block_join


def turn_digest(turn: Column) -> Column:
    """128 bits for the role and text of a turn; null is empty."""
    role, text = (F.coalesce(turn[c].cast("string"), F.lit("")) for c in ("role", "text"))
    return F.unhex(F.md5(F.concat(F.length(role).cast("string"), F.lit(" "), role, text).cast("binary")))


def _halves(depth: Column, digest: Column) -> tuple[Column, Column]:
    """Two hashes of a turn at its place. A beginning is known by the exclusive or of each."""
    return F.xxhash64(depth, digest), F.xxhash64(digest, depth)


def sequences(conversations: DataFrame, key: str, turns: str) -> DataFrame:
    """`member`, `turns` (digest and code points of each) and `ends`, the node where each ends."""
    listed = F.coalesce(F.transform(turns, lambda t: F.struct(turn_digest(t).alias("digest"), F.length(F.coalesce(t["text"].cast("string"), F.lit(""))).alias("chars"))), F.array())
    found = conversations.where(F.col(key).isNotNull()).select(F.col(key).cast("long").alias("member"), listed.alias("turns"))

    def whole(half: int) -> Column:
        placed = F.transform("turns", lambda t, i: _halves(i + 1, t["digest"])[half])
        return F.aggregate(placed, F.lit(0).cast("long"), lambda a, b: a.bitwiseXOR(b))

    return tables.stored(found.withColumn("ends", F.struct(whole(0).alias("x"), whole(1).alias("y"))), "sequences")


def member_digests(members: DataFrame) -> DataFrame:
    """`node` and `ends_sha256`: the hash of the numbers of the conversations that end there, in
    ascending order.

    The members come sorted and are hashed as they pass, so a list of any length takes no memory."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, digest = None, None
        done: list[tuple[int, int, str]] = []
        for batch in batches:
            for x, y, member in zip(*(column.to_pylist() for column in batch.columns)):
                if (x, y) == node:
                    digest.update(b",%d" % member)
                    continue
                if node is not None:
                    done.append((*node, digest.hexdigest()))
                node, digest = (x, y), hashlib.sha256(b"%d" % member)
            yield table(done)
            done = []
        if node is not None:
            yield table([(*node, digest.hexdigest())])

    def table(rows: list[tuple[int, int, str]]) -> pa.RecordBatch:
        return pa.RecordBatch.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)

    schema = pa.schema([("x", pa.int64()), ("y", pa.int64()), ("ends_sha256", pa.string())])
    flat = members.select("ends.x", "ends.y", "member").repartition("x", "y").sortWithinPartitions("x", "y", "member")
    return flat.mapInArrow(run, "x long, y long, ends_sha256 string").select(F.struct("x", "y").alias("node"), "ends_sha256")


def prefix_tree(conversations: DataFrame, key: str = "conv_id", turns: str = "turns") -> DataFrame:
    """One row per node of the tree: the root, and each different beginning of a conversation.

    `turns` is an array of structs with `role` and `text` in their order; null counts as no turns.
    Numbers in `key` are unique; rows without one are left out. An empty table gives no nodes.

    `conv_id` is the smallest member and `parent_conv_id` the parent's (null at the root). `n_convs`
    counts members, `n_children` child nodes, `n_leaves` nodes without children in the subtree.
    `saved_tokens` adds up, over the subtree, (members - 1) times the code points of the node's last
    text. `ends_sha256` is the hash of the members that end at the node, as ascending decimal numbers
    with commas."""
    all_ = sequences(conversations, key, turns)
    weighted = all_.groupBy("ends").agg(F.count(F.lit(1)).alias("weight"), F.min("member").alias("member"))
    distinct = all_.select("member", "turns").join(weighted, "member")

    # Every beginning of every different sequence, the empty one first.
    root = F.array(F.struct(F.lit(None).cast("binary").alias("digest"), F.lit(0).alias("chars")))
    steps = distinct.select("member", "weight", "ends", F.posexplode(F.concat(root, "turns")).alias("depth", "turn"))
    path = Window.partitionBy("member").orderBy("depth")
    x, y = (F.bit_xor(F.when(F.col("depth") > 0, h).otherwise(0)).over(path) for h in _halves(F.col("depth"), F.col("turn.digest")))
    steps = steps.select("member", "weight", "ends", "depth", F.col("turn.chars").alias("chars"), F.struct(x.alias("x"), y.alias("y")).alias("node"))
    steps = steps.withColumn("parent", F.lag("node").over(path))
    inner = steps.where("node <> ends").select("node").distinct()
    leaves = weighted.join(inner, weighted["ends"] == inner["node"], "left_anti").select(F.col("member"), F.lit(1).alias("leaf"))
    steps = tables.stored(steps.drop("ends").join(leaves, "member", "left"), "beginnings")

    nodes = steps.groupBy("node", "parent", "depth", "chars").agg(
        F.min("member").alias("conv_id"), F.sum("weight").alias("n_convs"), F.count("leaf").alias("n_leaves")
    )
    nodes = tables.stored(nodes, "nodes")

    # What a node saves is put on the path of its smallest member, and each path is added up from its end.
    own = nodes.select(F.col("conv_id").alias("member"), "depth", ((F.col("n_convs") - 1) * F.col("chars")).alias("own"))
    on_path = steps.select("member", "depth", "node").join(own, ["member", "depth"], "left").na.fill(0, ["own"])
    below = F.sum("own").over(Window.partitionBy("member")) - F.sum("own").over(path) + F.col("own")
    saved = on_path.select("node", below.alias("below")).groupBy("node").agg(F.sum("below").alias("saved_tokens"))

    children = nodes.where("depth > 0").groupBy(F.col("parent").alias("node")).agg(F.count(F.lit(1)).alias("n_children"))
    names = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    below_root = block_join(nodes.where("depth > 0").select("node", "parent", "conv_id"), names, "parent", "node")
    joined = nodes.join(below_root.select("node", "parent_conv_id"), "node", "left").join(children, "node", "left")
    joined = joined.join(saved, "node").join(member_digests(all_), "node", "left")
    return joined.select(
        "conv_id",
        F.col("depth").cast("long").alias("depth"),
        "parent_conv_id",
        "n_convs",
        F.coalesce("n_children", F.lit(0)).cast("long").alias("n_children"),
        "n_leaves",
        "saved_tokens",
        F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"),
    )
