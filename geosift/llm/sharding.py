"""Global shuffle of a corpus into training shards of equal row counts.

A shuffle in two passes: seeded hashes scatter the rows over buckets that fit in a task's
memory, then a Fisher-Yates shuffle orders each bucket. The buckets, read one after another,
are a random order of the whole corpus, and each shard is an equal slice of that order."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from geosift.llm import tables

#: Bytes of text in one bucket of the shuffle.
BUCKET_BYTES = 64 << 20
#: Bytes that a row takes besides its text.
ROW_BYTES = 16


def row_size(text: str) -> Column:
    """UTF-8 bytes of the text (none if null) plus a fixed share for the row."""
    return F.coalesce(F.octet_length(F.col(text)), F.lit(0)).cast("long") + ROW_BYTES


def shuffled(
    docs: DataFrame, shards: int, seed: int = 0, key: str = "doc_id", text: str = "text", bucket_bytes: int = BUCKET_BYTES
) -> DataFrame:
    """Rows of `row` (all columns of the input), `shard` and `slot`.

    Row counts of shards differ by one at most; slots count from 0 in each shard without
    gaps. The same rows and seed give the same shards. A bucket is chosen by id and text, so
    copies of one text spread over all buckets; rows that repeat both share a bucket. Null ids
    and texts are values like any other. The driver holds one row count for each bucket."""
    drawn = F.xxhash64(F.lit(seed), F.isnull(F.col(key)), F.col(key), F.isnull(F.col(text)), F.col(text))
    total = docs.agg(F.sum(row_size(text))).first()[0] or 0
    buckets = max(1, math.ceil(total / bucket_bytes))
    counts = np.zeros(buckets, np.int64)
    for bucket, n in docs.groupBy(F.pmod(drawn, F.lit(buckets)).alias("bucket")).count().collect():
        counts[bucket] = n
    first = np.cumsum(counts) - counts
    starts = np.arange(shards) * counts.sum() // shards

    def shuffle(bucket: pa.Table) -> pa.Table:
        number = bucket.column("bucket")[0].as_py()
        order = np.argsort(bucket.column("drawn").to_numpy(), kind="stable")  # as the rows arrive in any order
        np.random.default_rng([seed, number]).shuffle(order)  # Fisher-Yates
        place = first[number] + np.arange(len(order))
        shard = np.searchsorted(starts, place, side="right") - 1
        return pa.table({"row": bucket.column("row").take(pa.array(order)), "shard": pa.array(shard, pa.int32()), "slot": place - starts[shard]})

    rows = docs.select(F.struct("*").alias("row"), drawn.alias("drawn")).withColumn("bucket", F.pmod("drawn", F.lit(buckets)))
    schema = StructType().add("row", rows.schema["row"].dataType).add("shard", "integer").add("slot", "long")
    return rows.groupBy("bucket").applyInArrow(shuffle, schema)


def write_shards(docs: DataFrame, folder: str, shards: int, **options) -> DataFrame:
    """Shuffle and write the rows to `folder`, one sub-folder for each shard, and read them back.

    The result has all columns of the input, then `shard` and `slot` (with an underscore added
    where the input has a column of that name)."""
    shard, slot = (tables.free_name(c, docs.columns) for c in ("shard", "slot"))
    placed = shuffled(docs, shards, **options).select("row.*", F.col("shard").alias(shard), F.col("slot").alias(slot))
    placed.sortWithinPartitions(shard, slot).write.partitionBy(shard).parquet(folder)
    fields = StructType([f for f in placed.schema if f.name != shard]).add(shard, "integer")
    return docs.sparkSession.read.schema(fields).parquet(folder).select(*docs.columns, shard, slot)


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shard and slot of each document, as found in the written shards."""
    docs = tables.read(spark, data_dir, "documents").select("doc_id", "text")
    written = write_shards(docs, tables.new_folder(spark, "shards"), 40)
    return written.select(
        "doc_id",
        row_size("text").alias("size"),
        F.coalesce(F.crc32(F.col("text").cast("binary")), F.lit(0)).cast("long").alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
