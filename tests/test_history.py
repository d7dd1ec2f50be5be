"""Monthly loads, known addresses, accuracy on held-out months and postcode repair."""

from __future__ import annotations

import datetime as dt
import os

import pyarrow.parquet as pq
import pytest

import brute as B
from geosift.operators.matchers import match_history
from geosift.sources.parts import add_part, read_parts

HISTORY = "ord long, address string, postcode string, ll string, data_date int, split string, loaded_at timestamp_ntz"


def _files(folder):
    return {os.path.join(d, f): os.path.getmtime(os.path.join(d, f)) for d, _, names in os.walk(folder) for f in names if "_SUCCESS" not in f}


def test_a_part_that_broke_off_is_not_read_and_one_written_twice_counts_once(spark, tmp_path):
    store, rows = str(tmp_path / "store"), spark.range(3)
    assert read_parts(spark, store, rows.schema).count() == 0
    add_part(rows, store, "1")
    add_part(rows, store, "1")
    rows.selectExpr("id", "'unlisted' AS writing").write.mode("append").partitionBy("writing").parquet(f"{store}/rows")
    assert sorted(r.id for r in read_parts(spark, store, rows.schema).collect()) == [0, 1, 2]
