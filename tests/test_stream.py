"""The live task board: stream equals batch, and a stop and restart loses and repeats nothing."""

from __future__ import annotations

import os
import tempfile

from geosift.operators.tasks import task_board
from geosift.streaming.board import read_board, start_live_latest_pool


def _board(spark, path):
    return sorted(tuple(r) for r in read_board(spark, path).collect())


def test_stream_restart_equals_batch(spark, small):
    log = spark.read.parquet(f"{small}/task_log.parquet")
    root = tempfile.mkdtemp(prefix="geosift-stream-")
    landing, out, ckpt = (os.path.join(root, x) for x in ("landing", "board", "ckpt"))
    first, second = log.where("ord % 2 = 0"), log.where("ord % 2 = 1")
    assert _board(spark, out) == []
    first.write.parquet(os.path.join(landing, "part1"))
    start_live_latest_pool(spark, f"{landing}/*", out, ckpt, refresh=None).awaitTermination()
    partial = _board(spark, out)
    want_partial = sorted(tuple(r) for r in task_board(first).where("rank = 1").select("day", "pool_name").collect())
    assert partial == want_partial

    second.write.parquet(os.path.join(landing, "part2"))
    start_live_latest_pool(spark, f"{landing}/*", out, ckpt, refresh=None).awaitTermination()
    want = sorted(tuple(r) for r in task_board(log).where("rank = 1").select("day", "pool_name").collect())
    assert _board(spark, out) == want
