"""CSV sources: landed files with fixed column names, and files of mixed encodings.

`csv_scan` reads files through Spark's own CSV reader. `csv_parse_bodies` parses file
bodies already held in a table (one row per file, as a binary column), decoding each
file as UTF-8 when it is valid and as windows-1252 otherwise. Both the decoding and the
record and field splitting are native expressions, and one task parses a file. Files of any
size are read from a folder by `csv_ranges`.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def csv_scan(spark: SparkSession, path: str, names: Sequence[str] | None = None) -> DataFrame:
    """Read CSV files with a header row, double-quote quoting and quoted line breaks.

    With `names`, the header is replaced (not used): every column is read as text, the
    column count must equal `len(names)`, blank fields become "" (never null) and `ord`
    gives the record position from 1, counted across files in path order."""
    reader = spark.read.option("header", True).option("multiLine", True).option("escape", '"')
    reader = reader.option("encoding", "UTF-8").option("mode", "PERMISSIVE")
    df = reader.csv(path)
    if names is None:
        return df
    names = list(names)
    if len(df.columns) != len(names):
        raise ValueError(f"expected {len(names)} columns {names}, found {len(df.columns)}: {df.columns}")
    df = df.toDF(*names).na.fill("")
    return with_record_position(df, "ord")


def with_record_position(df: DataFrame, out: str) -> DataFrame:
    """Number the records of files from 1, in file-path order then record order.

    A multi-line CSV file is never split, so its records are contiguous in one
    partition and their monotonically increasing ids are consecutive. The position is
    the id's offset within its file plus the row count of the files before it; only the
    per-file counts (one row per file) are ordered together."""
    tagged = df.withColumn("_file", F.input_file_name()).withColumn("_id", F.monotonically_increasing_id())
    files = tagged.groupBy("_file").agg(F.min("_id").alias("_first"), F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_file").rowsBetween(Window.unboundedPreceding, -1)
    files = files.withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    pos = (F.col("_id") - F.col("_first") + F.col("_offset") + 1).cast("long")
    return tagged.join(files, "_file").select(pos.alias(out), *df.columns)


def _cp1252_c1() -> tuple[str, str]:
    """windows-1252 differs from ISO-8859-1 only in bytes 0x80-0x9F. Returns the
    ISO-8859-1 characters of those bytes and their windows-1252 characters; the five
    bytes windows-1252 leaves undefined keep their ISO-8859-1 meaning."""
    src, dst = [], []
    for b in range(0x80, 0xA0):
        try:
            ch = bytes([b]).decode("cp1252")
        except UnicodeDecodeError:
            ch = chr(b)
        src.append(chr(b))
        dst.append(ch)
    return "".join(src), "".join(dst)


_C1_LATIN1, _C1_CP1252 = _cp1252_c1()


def cp1252_text(body: Column) -> Column:
    """Decode bytes as windows-1252."""
    return F.translate(F.decode(body, "ISO-8859-1"), _C1_LATIN1, _C1_CP1252)


def decode_utf8_or_cp1252(body: Column | str) -> Column:
    """Decode bytes as UTF-8 when they are valid UTF-8, else as windows-1252."""
    b = F.col(body) if isinstance(body, str) else body
    raw = b.cast("string")
    return F.when(F.is_valid_utf8(raw), raw).otherwise(cp1252_text(b))


# RFC 4180 fields: a quoted field ("" escapes a quote, line breaks allowed) or an unquoted run
# without comma, quote or line break. The loops are possessive (`*+`), so the regex engine keeps
# no way back for each round, however long a field is.
_QUOTED = r'"(?:[^"]|"")*+"'
_RECORD = rf'(?:{_QUOTED}|[^",\r\n]*+)(?:,(?:{_QUOTED}|[^",\r\n]*+))*+'
_FIELD = rf',({_QUOTED}|[^",]*+)'


def csv_fields(record: Column) -> Column:
    """The unquoted field values of one CSV record."""
    # With a comma before the first field too, no match is empty and none is skipped.
    raw = F.regexp_extract_all(F.concat(F.lit(","), record), F.lit(_FIELD), 1)
    return F.transform(
        raw,
        lambda f: F.when(
            f.startswith('"') & f.endswith('"') & (F.length(f) >= 2),
            F.replace(F.substring(f, 2, F.length(f) - 2), F.lit('""'), F.lit('"')),
        ).otherwise(f),
    )


def csv_parse_bodies(
    files: DataFrame,
    columns: dict[str, str],
    id_col: str = "file_id",
    body_col: str = "body",
    nbsp_to_space: bool = True,
) -> DataFrame:
    """Parse one CSV file per row of `files` into one row per data record.

    `columns` maps header names (compared after trimming) to output names. Output:
    `id_col, row_no` (data record number from 1) and the mapped columns as text, ""
    where a field is empty or missing. Blank lines are skipped."""
    text = F.regexp_replace(decode_utf8_or_cp1252(body_col), "^\ufeff", "")  # a byte order mark
    records = F.filter(F.regexp_extract_all(text, F.lit(_RECORD), 0), lambda r: r != "")
    parsed = files.select(F.col(id_col), records.alias("_recs"))
    parsed = parsed.select(
        id_col,
        F.transform(csv_fields(F.element_at("_recs", 1)), lambda h: F.regexp_replace(h, r"(?U)^\s+|\s+$", "")).alias("_header"),
        F.slice("_recs", 2, F.greatest(F.size("_recs") - 1, F.lit(0))).alias("_data"),
    )
    rows = parsed.select(id_col, "_header", F.posexplode("_data").alias("_pos", "_rec"))
    fields = csv_fields(F.col("_rec"))
    out = [F.col(id_col), (F.col("_pos") + 1).cast("int").alias("row_no")]
    for header, name in columns.items():
        idx = F.array_position(F.col("_header"), F.lit(header)).cast("int")
        value = F.coalesce(F.when(idx > 0, F.try_element_at(fields, idx)), F.lit(""))
        if nbsp_to_space:
            value = F.translate(value, "\u00a0", " ")
        out.append(value.alias(name))
    return rows.select(*out)
