"""Workbook (.xlsx) source: one named sheet from every workbook in a folder.

Workbooks are read as binary files and parsed on the executors with the standard
library (`zipfile` and `xml.etree`), one file per row, in parallel across files. A sheet is
parsed row by row, so its size does not matter. Only the cell values are read: shared strings,
inline strings and plain values.
"""

from __future__ import annotations

import io
import re
import zipfile
from collections.abc import Iterator, Sequence
from itertools import islice
from xml.etree import ElementTree as ET

import pandas as pd
from pyspark.sql import DataFrame, SparkSession

_NS = {
    "m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main",
    "r": "http://schemas.openxmlformats.org/officeDocument/2006/relationships",
    "p": "http://schemas.openxmlformats.org/package/2006/relationships",
}
#: Rows that one batch of the result holds at most.
BATCH_ROWS = 10_000
_REF = re.compile(r"^([A-Z]+)([0-9]+)$")


def _col_index(letters: str) -> int:
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def _text(el) -> str:
    return "".join(t.text or "" for t in el.iter(f"{{{_NS['m']}}}t"))


def _sheet_path(z: zipfile.ZipFile, sheet: str | None) -> str | None:
    wb = ET.fromstring(z.read("xl/workbook.xml"))
    sheets = wb.findall("m:sheets/m:sheet", _NS)
    if not sheets:
        return None
    chosen = sheets[0] if sheet is None else next((s for s in sheets if s.get("name") == sheet), None)
    if chosen is None:
        return None
    rid = chosen.get(f"{{{_NS['r']}}}id")
    rels = ET.fromstring(z.read("xl/_rels/workbook.xml.rels"))
    for rel in rels.findall("p:Relationship", _NS):
        if rel.get("Id") == rid:
            target = rel.get("Target")
            return target.lstrip("/") if target.startswith("/") else "xl/" + target
    return None


def read_sheet(data: bytes, sheet: str | None) -> Iterator[tuple[int, list[str]]]:
    """Rows of one sheet as `(sheet row number, cell texts by column)`; none if the sheet is absent."""
    with zipfile.ZipFile(io.BytesIO(data)) as z:
        path = _sheet_path(z, sheet)
        if path is None:
            return
        shared: list[str] = []
        if "xl/sharedStrings.xml" in z.namelist():
            sst = ET.fromstring(z.read("xl/sharedStrings.xml"))
            shared = [_text(si) for si in sst.findall("m:si", _NS)]
        with z.open(path) as f:
            held = None
            for event, el in ET.iterparse(f, ("start", "end")):
                if el.tag == f"{{{_NS['m']}}}sheetData":
                    held = el
                elif event == "end" and held is not None and el.tag == f"{{{_NS['m']}}}row":
                    yield int(el.get("r")), _cells(el, shared)
                    held.clear()  # rows that were given out are not kept


def _cells(row: ET.Element, shared: list[str]) -> list[str]:
    cells: dict[int, str] = {}
    for i, c in enumerate(row.findall("m:c", _NS)):
        m = _REF.match(c.get("r") or "")
        col = _col_index(m.group(1)) if m else i
        kind = c.get("t")
        if kind == "inlineStr":
            is_el = c.find("m:is", _NS)
            value = _text(is_el) if is_el is not None else ""
        else:
            v = c.find("m:v", _NS)
            value = v.text or "" if v is not None else ""
            if kind == "s" and value:
                value = shared[int(value)]
        cells[col] = value
    width = max(cells) + 1 if cells else 0
    return [cells.get(i, "") for i in range(width)]


def workbook_ingest(spark: SparkSession, path: str, sheet: str | None, columns: Sequence[str], glob: str = "*.xlsx") -> DataFrame:
    """Load sheet `sheet` (the first sheet when None) of every workbook under `path` as
    one table: `file, row_no` (sheet row, header row excluded, from 1) and `columns`,
    picked by their header-row names, as text with empty cells as ""."""
    columns = list(columns)
    schema = "file string, row_no int, " + ", ".join(f"`{c}` string" for c in columns)
    files = spark.read.format("binaryFile").option("pathGlobFilter", glob).load(path).select("path", "content")

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            for fpath, content in zip(pdf["path"], pdf["content"]):
                rows = read_sheet(bytes(content), sheet)
                header_row, header = next(rows, (0, []))
                idx = {name.strip(): i for i, name in enumerate(header)}
                name = fpath.rsplit("/", 1)[-1]
                while some := list(islice(rows, BATCH_ROWS)):
                    out: dict[str, list] = {"file": [name] * len(some), "row_no": [rnum - header_row for rnum, _ in some]}
                    for c in columns:
                        i = idx.get(c)
                        out[c] = [cells[i] if i is not None and i < len(cells) else "" for _, cells in some]
                    yield pd.DataFrame(out)

    return files.mapInPandas(run, schema)
