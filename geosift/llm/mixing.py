"""Mixing sources to target weights by repeating or thinning their documents.

Each source gets a share of the words to train on. Its repetition rate is that share over its
own words: a document is taken floor(rate) times, and once more with a chance equal to the
fraction, drawn from a seeded hash of the document."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from geosift.llm import tables

WORD = r"[^\x20\x09-\x0D]+"


def source_targets(sizes: DataFrame, weights: tuple[int, ...], volume: float, most: float) -> DataFrame:
    """Words to take from each source: `source`, `source_size`, `target`.

    `sizes` has one row for each source. The sources, by code point and null last, take the
    `weights` in turn and share `volume` times all words. A target stops at `most` times its
    source's size, and the others share the excess by weight. So the target is the smaller of
    that cap and level * weight, with the one level at which all targets add up. A source is
    capped if the volume suffices when the level is at the source's own cap / weight."""
    everything = Window.partitionBy()
    turn = (F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1) % len(weights)
    weighed = sizes.select(
        "*",
        F.element_at(F.array(*map(F.lit, weights)), (turn + 1).cast("int")).cast("double").alias("weight"),
        (F.col("source_size") * most).cast("double").alias("cap"),
        (F.sum("source_size").over(everything) * volume).alias("volume"),
    ).withColumn("own_level", F.col("cap") / F.col("weight"))
    before = Window.orderBy("own_level").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    open_weight = F.sum("weight").over(everything) - F.sum("weight").over(before)
    needed = F.sum("cap").over(before) + F.col("own_level") * open_weight
    capped = weighed.withColumn("capped", needed <= F.col("volume"))
    rest = F.col("volume") - F.sum(F.when(F.col("capped"), F.col("cap")).otherwise(0.0)).over(everything)
    level = F.try_divide(rest, F.sum(F.when(F.col("capped"), 0.0).otherwise(F.col("weight"))).over(everything))
    target = F.when(F.col("capped"), F.col("cap")).otherwise(F.least("cap", level * F.col("weight")))
    return capped.select("source", "source_size", target.alias("target"))


def drawn(seed: int, *columns: str) -> Column:
    """A number in [0, 1) that the seed and the values decide."""
    values = [x for c in columns for x in (F.isnull(F.col(c)), F.col(c))]
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), *values), 11) * F.lit(2.0**-53)


def repetitions(
    docs: DataFrame,
    weights: tuple[int, ...],
    volume: float,
    most: float = 2.0,
    seed: int = 0,
    key: str = "doc_id",
    text: str = "text",
    source: str = "source",
) -> DataFrame:
    """How often the mix takes each row: `row` (all columns), `size` (words), `source_size`,
    `target` and `copies`.

    Every row of the input gives one row. Null sources form a source of their own. A null text
    has no words; a source without words has target 0 and none of its rows are taken. Rows that
    repeat id and text are taken alike. Sources are summed before anything is shuffled."""
    sized = docs.select(
        F.struct("*").alias("row"),
        F.col(source).alias("source"),
        F.coalesce(F.regexp_count(F.col(text), F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
        drawn(seed, key, text).alias("drawn"),
    )
    sizes = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = source_targets(sizes, weights, volume, most).withColumnRenamed("source", "target_source")
    rate = F.coalesce(F.try_divide(F.col("target"), F.col("source_size")), F.lit(0.0))
    copies = F.floor(rate) + (F.col("drawn") < rate - F.floor(rate)).cast("int")
    joined = sized.join(targets, F.col("source").eqNullSafe(F.col("target_source")))
    return joined.select("row", "size", "source_size", "target", copies.cast("int").alias("copies"))


def mixed(docs: DataFrame, weights: tuple[int, ...], volume: float, **options) -> DataFrame:
    """The mix itself: each row of the input as often as it is taken, with all its columns."""
    taken = repetitions(docs, weights, volume, **options).where("copies > 0")
    return taken.select("row", F.explode(F.sequence(F.lit(1), "copies"))).select("row.*")


def document_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that a mix of one and a half times the corpus takes from each document."""
    docs = tables.read(spark, data_dir, "documents").select("doc_id", "text", "source")
    plan = repetitions(docs, weights=(3, 1, 2), volume=1.5)
    return plan.select("row.doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))
