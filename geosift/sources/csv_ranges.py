"""CSV files of any size, each read by many tasks.

Spark cuts a text file into ranges of whole lines. A quoted field may hold line breaks, so a line is
not always a record. Quotes come in pairs, so a line begins inside a field if the number of quotes
before it is odd. Counting the quotes of each range first tells how each range begins. Then all ranges
are parsed at once. Only records that cross the border of a range are put together afterwards."""

from __future__ import annotations

import csv
import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from geosift.functions.text import strip_ws
from geosift.session import fresh_path
from geosift.sources.csv import cp1252_text

#: What a range gives: whole records, and pieces of records that begin or end in another range.
RECORD, BEGINS, GOES_ON = 0, 1, 2
PARSED = "file string, start long, place long, kind int, fields array<string>, piece string"


def parse_records(lines: list[str]) -> list[list[str]]:
    """The fields of each record in some lines, which have lost their line feeds; blank lines give none."""
    csv.field_size_limit(sys.maxsize)
    return [record for record in csv.reader(line + "\n" for line in lines) if record]


def _numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """All lines with their file, the start of their range, their order and their quotes."""
    lines = spark.read.option("lineSep", "\n").text(path)
    quotes = F.octet_length("value") - F.octet_length(F.replace("value", F.lit('"')))
    where = [F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("start")]
    return lines.select(*where, F.monotonically_increasing_id().alias("line"), quotes.alias("quotes"), "value")


def _parse_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Records and pieces of records for lines sorted by range; `inside` says how a range begins."""
    state = {"range": None, "inside": False, "place": 0, "waiting": [], "kind": BEGINS}

    def rows(found: list[tuple]) -> pa.RecordBatch:
        file, start = state["range"]
        columns = list(zip(*found)) or [(), (), (), ()]
        place, kind, fields, piece = columns
        return pa.RecordBatch.from_arrays(
            [pa.array([file] * len(found), pa.string()), pa.array([start] * len(found), pa.int64()), pa.array(place, pa.int64()),
             pa.array(kind, pa.int32()), pa.array(fields, pa.list_(pa.string())), pa.array(piece, pa.string())],
            ["file", "start", "place", "kind", "fields", "piece"],
        )

    def rest() -> Iterator[pa.RecordBatch]:
        if state["waiting"]:
            yield rows([(state["place"], state["kind"], None, "\n".join(state["waiting"]))])

    for batch in batches:
        file, start = batch.column("file"), batch.column("start").to_numpy()
        codes = file.dictionary_encode().indices.to_numpy()
        new = np.flatnonzero((codes[1:] != codes[:-1]) | (start[1:] != start[:-1])) + 1
        for low, high in zip([0, *new], [*new, batch.num_rows]):
            here = (file[low].as_py(), int(start[low])) if high > low else state["range"]
            if here != state["range"]:
                yield from rest()
                inside = batch.column("inside")[low].as_py()
                state.update(range=here, inside=inside, place=0, waiting=[], kind=GOES_ON if inside else BEGINS)
            lines = batch.column("value").slice(low, high - low).to_pylist()
            odd = (np.cumsum(batch.column("quotes").slice(low, high - low).to_numpy()) + state["inside"]) % 2 == 1
            ends = np.flatnonzero(~odd)
            if not len(ends):
                state["waiting"] += lines
                continue
            found = []
            if state["kind"] == GOES_ON:  # the end of a record from an earlier range
                found.append((-1, GOES_ON, None, "\n".join([*state["waiting"], *lines[: ends[0] + 1]])))
                lines_from, state["waiting"], state["kind"] = ends[0] + 1, [], BEGINS
            else:
                lines_from = 0
            whole = parse_records([*state["waiting"], *lines[lines_from : ends[-1] + 1]])
            found += [(state["place"] + i, RECORD, fields, None) for i, fields in enumerate(whole)]
            state.update(inside=bool(odd[-1]), place=state["place"] + len(whole), waiting=lines[ends[-1] + 1 :])
            yield rows(found)
    yield from rest()


def _joined(pieces: DataFrame) -> DataFrame:
    """Records put together from pieces. There are at most two pieces for each range."""
    order = Window.partitionBy("file").orderBy("start", "place")
    numbered = pieces.withColumn("record", F.sum(F.when(F.col("kind") == BEGINS, 1).otherwise(0)).over(order))
    parts = F.sort_array(F.collect_list(F.struct("start", "place", "piece")))
    whole = numbered.groupBy("file", "record").agg(parts.alias("parts"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            records = [parse_records(text.split("\n")) for text in batch.column("text").to_pylist()]
            fields = pa.array([found[0] if found else None for found in records], pa.list_(pa.string()))
            yield pa.RecordBatch.from_arrays([*batch.select(["file", "start", "place"]).columns, fields], ["file", "start", "place", "fields"])

    first = whole.select("file", F.col("parts")[0]["start"].alias("start"), F.col("parts")[0]["place"].alias("place"), F.array_join("parts.piece", "\n").alias("text"))
    return first.mapInArrow(run, "file string, start long, place long, fields array<string>").where("fields IS NOT NULL")


def csv_records(spark: SparkSession, path: str) -> DataFrame:
    """`file`, `number` (from 0, the header) and `fields` of each record of the files at `path`.

    Files are UTF-8, or else windows-1252 as a whole. Fields that hold a comma, quote or line break are
    quoted, quotes in them doubled; lines end with LF or CRLF. Blank lines are skipped."""
    lines = _numbered_lines(spark, path)
    ranges = lines.groupBy("file", "start").agg(F.sum("quotes").alias("quotes"), F.every(F.is_valid_utf8("value")).alias("valid"))
    before = Window.partitionBy("file").orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    begins = ranges.select(
        "file", "start", (F.coalesce(F.sum("quotes").over(before), F.lit(0)) % 2 == 1).alias("inside"), F.every("valid").over(Window.partitionBy("file")).alias("valid")
    )
    text = F.when(F.col("valid"), F.col("value")).otherwise(cp1252_text(F.col("value").cast("binary")))
    known = lines.join(begins, ["file", "start"]).withColumn("value", text)
    # The join may have moved the lines, but never those of one range to different tasks.
    sorted_ = known.sortWithinPartitions("file", "start", "line").select("file", "start", "inside", "quotes", "value")
    stored = fresh_path(spark, "csv_records")
    sorted_.mapInArrow(_parse_ranges, PARSED).write.parquet(stored)
    parsed = spark.read.schema(PARSED).parquet(stored)

    columns = ["file", "start", "place", "fields"]
    records = parsed.where(F.col("kind") == RECORD).select(*columns).unionByName(_joined(parsed.where(F.col("kind") != RECORD)))
    counts = records.groupBy("file", "start").agg(F.count(F.lit(1)).alias("n"))
    offsets = counts.select("file", "start", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("offset"))
    return records.join(offsets, ["file", "start"]).select("file", (F.col("offset") + F.col("place")).alias("number"), "fields")


def csv_table(spark: SparkSession, path: str, columns: dict[str, str]) -> DataFrame:
    """`file`, `row_no` (from 1) and the named columns as text for each data record at `path`.

    `columns` maps header names, compared after trimming, to output names. Each file has its own
    header. A field that is empty or missing is ""."""
    records = csv_records(spark, path)

    def clean(name: Column) -> Column:
        return strip_ws(F.regexp_replace(name, "^﻿", ""))  # a byte order mark

    headers = records.where("number = 0").select("file", F.transform("fields", clean).alias("header"))
    rows = records.where("number > 0").join(headers, "file")

    def field(name: str) -> Column:
        at = F.array_position("header", F.lit(name)).cast("int")
        return F.coalesce(F.when(at > 0, F.try_element_at("fields", at)), F.lit(""))

    return rows.select("file", F.col("number").alias("row_no"), *[field(h).alias(c) for h, c in columns.items()])
