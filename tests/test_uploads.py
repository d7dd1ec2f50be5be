"""Geocoding of uploads: stops, restarts and repeated triggers change neither rows nor rates."""

from __future__ import annotations

from pyspark.sql import functions as F

from geosift.plans.geocode import geocode_nodes_with_fallback, nodes_with_fallback_winners
from geosift.streaming.uploads import read_match_rates, read_matches, start_upload_matching, store_matches


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_restart_between_two_pieces_of_a_batch_equals_one_batch_run(spark, small, tmp_path):
    uploads = spark.read.parquet(f"{small}/geo_inputs.parquet")
    landing, path = tmp_path / "landing", str(tmp_path / "matches")
    winners = lambda new: nodes_with_fallback_winners(new.sparkSession, small, new)
    assert _rows(read_match_rates(spark, path)) == []
    for piece in (0, 1):  # every batch has rows in both pieces
        uploads.where(F.col("row_id") % 2 == piece).coalesce(1).write.parquet(str(landing / f"piece{piece}"))
        start_upload_matching(spark, f"{landing}/*", uploads.schema, winners, path, refresh=None).awaitTermination()

    want = geocode_nodes_with_fallback(spark, small)
    assert _rows(read_matches(spark, path).drop("batch")) == _rows(want)
    rated = want.join(uploads.select("row_id", "batch"), "row_id").groupBy("batch")
    counts = rated.agg(F.count(F.lit(1)).alias("total"), F.count_if(F.col("ll") != "").alias("matched"))
    rates = counts.withColumn("pct", F.bround(100.0 * F.col("matched") / F.col("total"), 1))
    assert _rows(read_match_rates(spark, path)) == _rows(rates)


def test_a_repeated_trigger_replaces_its_first_run(spark, tmp_path):
    path = str(tmp_path / "matches")
    uploads = spark.createDataFrame([(1, "a"), (2, "a"), (3, "b")], "row_id long, batch string")
    found = lambda rows: rows.where("row_id = 1").selectExpr("row_id", "'1,2' AS ll", "'k' AS matched_key", "90D AS score")
    store_matches(uploads, found, path, "0")
    store_matches(uploads, found, path, "0")
    store_matches(uploads.where("row_id = 3").withColumn("row_id", F.lit(4).cast("long")), found, path, "1")
    assert _rows(read_matches(spark, path)) == [(1, "a", "1,2", "k", 90.0), (2, "a", "", "", 0.0), (3, "b", "", "", 0.0), (4, "b", "", "", 0.0)]
    assert _rows(read_match_rates(spark, path)) == [("a", 2, 1, 50.0), ("b", 2, 0, 0.0)]
