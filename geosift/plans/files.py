"""Jobs that read landed files and stored pages, or write exports and stores.

Outputs go under the cluster's shared folder (`spark.checkpoint.dir`): exports that
replace an earlier run are new versions at a fixed path there, one-off outputs have a fresh path.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geosift.operators import places as P
from geosift.operators.filters import month_range
from geosift.operators.pick import match_rate
from geosift.operators.place_names import Tagger, learn_names, tagged_name
from geosift.plans.common import table, vocab
from geosift.plans.geocode import geocode_jaccard_history
from geosift.session import fresh_path, materialize, shared_dir
from geosift.sources.csv import csv_parse_bodies
from geosift.sources.csv_ranges import csv_table
from geosift.sources.html import html_postcode_directory, html_tables, table_csv_lines
from geosift.sources.sinks import POSTCODE_KEY, csv_sink, parquet_export, postcode_layout, read_csv_text

# Header names of the landed place files and the output columns they fill.
PLACE_FILE_COLUMNS = {"Address": "address", "Contact": "contact", "Notes": "notes"}


def csv_sink_round_trip(spark: SparkSession, d: str) -> DataFrame:
    """Write the Jaccard geocoding results, with the input address and postcode, as UTF-8
    CSV and return what reading the folder back gives, every column as text."""
    results = geocode_jaccard_history(spark, d)
    inputs = table(spark, d, "geo_inputs").select("row_id", "full_address", "postcode")
    rows = inputs.join(results, "row_id").select(
        F.col("row_id").cast("string"), "full_address", "postcode", "ll", "matched_key", F.col("score").cast("string")
    )
    path = fresh_path(spark, "csv_sink")
    csv_sink(rows, path)
    return read_csv_text(spark, path)


def history_year_export(spark: SparkSession, d: str, lo: int = 202501, hi: int = 202512) -> DataFrame:
    """Export the history of months `lo` to `hi` to Parquet, one folder per month,
    replacing an earlier export of the same range; print the row count and return the
    exported rows as read back."""
    rows = month_range(table(spark, d, "geo_history"), lo, hi, ("postcode", "ll", "split", "data_date"))
    source = hashlib.sha1(d.rstrip("/").encode()).hexdigest()[:12]  # as given: it may be in any store
    path = os.path.join(shared_dir(spark), "exports", source, f"history_{lo}_{hi}")
    n, location = parquet_export(rows, path, "data_date")
    print(f"history_year_export: {n} rows written to {location}")
    return spark.read.schema(rows.schema).parquet(location).select("postcode", "ll", "split", "data_date")


def history_postcode_layout(spark: SparkSession, d: str, name: str | None = None) -> DataFrame:
    """Store the history bucketed and sorted by cleaned postcode; if the table already exists,
    leave it untouched. Returns the stored rows as read back."""
    history = table(spark, d, "geo_history").select("ord", "address", "postcode", "ll", "data_date", "split")
    name = name or "history_by_postcode_" + hashlib.sha1(d.rstrip("/").encode()).hexdigest()[:12]
    path = os.path.join(shared_dir(spark), "tables", name)
    wrote = postcode_layout(spark, history, name, path)
    again = postcode_layout(spark, history, name, path)
    print(f"history_postcode_layout: table {name} written={wrote}, second run wrote={again}")
    return spark.table(name).drop(POSTCODE_KEY)


def csv_scan_fallback(spark: SparkSession, d: str) -> DataFrame:
    """Landed place files parsed as CSV, each decoded as UTF-8 or else windows-1252."""
    return csv_parse_bodies(table(spark, d, "csv_files"), PLACE_FILE_COLUMNS)


def name_tagger(spark: SparkSession, d: str) -> Tagger:
    """A tagger for place names, trained on the history and the known places of a folder."""
    keys = table(spark, d, "gazetteer").select("key").unionAll(table(spark, d, "geo_nodes").select("key"))
    return learn_names(table(spark, d, "geo_history"), keys)


def extract_place_name(spark: SparkSession, d: str) -> DataFrame:
    """The name of a place in each input address, capitalised, else ""."""
    return table(spark, d, "geo_inputs").select("row_id", tagged_name("full_address", name_tagger(spark, d)).alias("name"))


def with_place_columns(places: DataFrame, tagger: Tagger, types: Sequence[tuple[str, Sequence[str]]], type_column: str) -> DataFrame:
    """Rows with an `address`, given the name in it, its place type and its postcode."""
    return places.select(
        "*",
        tagged_name("address", tagger).alias("name"),
        P.classify_place("address", types).alias(type_column),
        P.extract_postcode(F.col("address")).alias("postcode_extracted"),
    )


def place_file_enrichment(spark: SparkSession, d: str) -> DataFrame:
    """Landed place files read with the encoding fallback, each address given a place
    name, a place type and its postcode."""
    places = csv_scan_fallback(spark, d).select("file_id", "row_no", "address")
    return with_place_columns(places, name_tagger(spark, d), vocab(spark, d).grouped("place_types"), "place_type")


def place_file_export(spark: SparkSession, folder: str, tagger: Tagger, types: Sequence[tuple[str, Sequence[str]]]) -> DataFrame:
    """Enrich the place files in a folder, write every record as CSV and report how many got a name.

    Files are named by their number, `<file_id>.csv`, and may be of any size."""
    records = csv_table(spark, folder, PLACE_FILE_COLUMNS)
    number = F.regexp_extract("file", r"([0-9]+)\.csv$", 1).cast("long")
    texts = [F.translate(c, P.NBSP, " ").alias(c) for c in PLACE_FILE_COLUMNS.values()]
    places = records.select(number.alias("file_id"), F.col("row_no").cast("int").alias("row_no"), *texts)
    enriched = materialize(with_place_columns(places, tagger, types, "validation"))
    path = fresh_path(spark, "place_files")
    csv_sink(enriched, path)
    rate = match_rate(enriched, F.col("name") != "").first()
    print(f"place_file_export: {rate['matched']} of {rate['total']} places got a name ({rate['pct']}%), written to {path}")
    return enriched


def history_file_ingest(spark: SparkSession, path: str) -> DataFrame:
    """Load an address history that landed as CSV, with each record's position as `row_no`."""
    names = ["address", "postcode", "ll", "data_date", "split"]
    found = csv_table(spark, path, {name: name for name in names})
    return found.select("row_no", *names).withColumn("data_date", F.col("data_date").cast("int"))


def html_table_extract(spark: SparkSession, d: str) -> DataFrame:
    """Every table of every stored page as numbered rows; writes one CSV per (page,
    table) and prints how many pages hold no table."""
    pages = table(spark, d, "web_pages")
    path = fresh_path(spark, "html_tables")
    found = html_tables(pages)
    found.write.parquet(f"{path}/rows")  # written once, then read by the steps below and by the caller
    tables = spark.read.schema(found.schema).parquet(f"{path}/rows")
    lines = table_csv_lines(tables).repartition("page_id", "table_no").sortWithinPartitions("page_id", "table_no", "row_no")
    lines.select("page_id", "table_no", "line").write.partitionBy("page_id", "table_no").text(f"{path}/csv")
    without = pages.join(tables.select("page_id").distinct(), "page_id", "left_anti").count()
    print(f"html_table_extract: tables written to {path}/csv; {without} pages without tables")
    return tables


def postcode_directory_scrape(spark: SparkSession, d: str) -> DataFrame:
    """Place and postcode pairs from the stored directory pages, also written as CSV."""
    directory = html_postcode_directory(table(spark, d, "web_pages"))
    path = fresh_path(spark, "postcode_directory")
    csv_sink(directory.select("place", "postcode"), path)
    return directory
