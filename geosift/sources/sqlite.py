"""SQLite source: a parallel extract of one table, split into `rowid` ranges.

A Python data source: the driver reads only the table's lowest and highest `rowid`; each
partition then opens the file read-only on an executor and reads its own range, so the
extract runs in parallel and no rows pass through the driver. A table too large for one file
may be spread over the `.db` files of a folder. The files must sit on storage every executor
can read. The optional `where` filter is SQL run inside SQLite, so it is applied before rows
leave the file.
"""

from __future__ import annotations

import glob
import os
import sqlite3
from collections.abc import Iterator, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition
from pyspark.sql.types import StructType


def _quote(name: str) -> str:
    return '"' + name.replace('"', '""') + '"'


class RowidRange(InputPartition):
    def __init__(self, path: str, lo: int, hi: int) -> None:
        self.path = path
        self.lo = lo
        self.hi = hi


class SqliteTableReader(DataSourceReader):
    def __init__(self, options: dict[str, str], schema: StructType) -> None:
        self.path = options["path"]
        self.table = options["table"]
        self.columns = [c for c in options["columns"].split(",") if c]
        self.where = options.get("where") or ""
        self.partitions_wanted = int(options.get("numPartitions", "8"))
        self.schema = schema

    def _connect(self, path: str) -> sqlite3.Connection:
        return sqlite3.connect(f"file:{path}?mode=ro", uri=True)

    def partitions(self) -> Sequence[InputPartition]:
        files = sorted(glob.glob(os.path.join(glob.escape(self.path), "*.db"))) if os.path.isdir(self.path) else [self.path]
        return [r for path in files for r in self._ranges(path)] or [RowidRange(self.path, 1, 0)]

    def _ranges(self, path: str) -> list[RowidRange]:
        con = self._connect(path)
        try:
            lo, hi = con.execute(f"SELECT min(rowid), max(rowid) FROM {_quote(self.table)}").fetchone()
        finally:
            con.close()
        if lo is None:
            return []
        n = max(1, min(self.partitions_wanted, hi - lo + 1))
        step = (hi - lo + 1 + n - 1) // n
        return [RowidRange(path, lo + i * step, min(hi, lo + (i + 1) * step - 1)) for i in range(n)]

    def read(self, partition: RowidRange) -> Iterator[tuple]:
        if partition.lo > partition.hi:
            return
        cols = ", ".join(["rowid"] + [_quote(c) for c in self.columns])
        sql = f"SELECT {cols} FROM {_quote(self.table)} WHERE rowid BETWEEN ? AND ?"
        if self.where:
            sql += f" AND ({self.where})"
        con = self._connect(partition.path)
        try:
            for row in con.execute(sql, (partition.lo, partition.hi)):
                yield tuple(row)
        finally:
            con.close()


class SqliteTableSource(DataSource):
    """`spark.read.format("sqlite_table")` with options `path`, `table`, `columns`
    (comma-separated), optional `where` and `numPartitions`, and a schema whose first
    field receives the `rowid`."""

    @classmethod
    def name(cls) -> str:
        return "sqlite_table"

    def schema(self) -> str:
        raise ValueError("sqlite_table needs an explicit schema")

    def reader(self, schema: StructType) -> DataSourceReader:
        return SqliteTableReader(self.options, schema)


def sqlite_extract(
    spark: SparkSession,
    path: str,
    table: str,
    columns: Sequence[str],
    schema: str,
    where: str | None = None,
    partitions: int = 8,
) -> DataFrame:
    """Read `columns` of `table` from the SQLite file at `path`, or from all `.db` files of the
    folder `path`, with the `rowid` as the first schema field, in `partitions` parallel `rowid`
    ranges of each file. `schema` is a DDL string
    naming the output columns (rowid first), e.g. `"ord long, postcode string"`."""
    spark.dataSource.register(SqliteTableSource)
    reader = (
        spark.read.format("sqlite_table")
        .schema(schema)
        .option("path", path)
        .option("table", table)
        .option("columns", ",".join(columns))
        .option("numPartitions", str(partitions))
    )
    if where:
        reader = reader.option("where", where)
    return reader.load()
