"""Tables and directory lists from stored web pages.

Pages are parsed with the standard library's HTML parser, one page at a time on the
executors (`mapInPandas`, Arrow batches of pages). Only the tag walk runs in Python;
numbering, splitting and writing are Spark expressions.
"""

from __future__ import annotations

from collections.abc import Iterator
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

TABLE_SCHEMA = "page_id long, table_no int, row_no int, is_header boolean, cells array<string>"
ITEM_SCHEMA = "page_id long, item_no int, text string"


def _span(attrs: list[tuple[str, str | None]], name: str) -> int:
    for k, v in attrs:
        if k == name and v is not None:
            try:
                return max(1, int(v.strip()))
            except ValueError:
                return 1
    return 1


class _Table:
    def __init__(self) -> None:
        self.rows: list[tuple[bool, list[str]]] = []
        self.row: list[tuple[str, bool]] | None = None
        self.cell: list[str] | None = None
        self.cell_th = False
        self.cell_colspan = 1
        self.cell_rowspan = 1
        self.pending: dict[int, tuple[int, str, bool]] = {}  # column -> (rows left, text, th)
        self.spans: list[tuple[int, int, str, bool]] = []  # cells of this row that span down

    def start_row(self) -> None:
        self.end_row()
        self.row = []
        self.spans = []

    def _fill_pending(self) -> None:
        while len(self.row) in self.pending:
            col = len(self.row)
            left, text, th = self.pending[col]
            self.row.append((text, th))
            if left <= 1:
                del self.pending[col]
            else:
                self.pending[col] = (left - 1, text, th)

    def start_cell(self, th: bool, colspan: int, rowspan: int) -> None:
        self.end_cell()
        if self.row is None:
            self.start_row()
        self.cell = []
        self.cell_th = th
        self.cell_colspan = colspan
        self.cell_rowspan = rowspan

    def end_cell(self) -> None:
        if self.cell is None:
            return
        text = "".join(self.cell).strip()
        self._fill_pending()
        for _ in range(self.cell_colspan):
            if self.cell_rowspan > 1:
                self.spans.append((len(self.row), self.cell_rowspan - 1, text, self.cell_th))
            self.row.append((text, self.cell_th))
            self._fill_pending()
        self.cell = None

    def end_row(self) -> None:
        self.end_cell()
        if self.row is None:
            return
        self._fill_pending()
        while any(col > len(self.row) for col in self.pending):  # a short row under a rowspan
            self.row.append(("", True))  # an empty place leaves the kind of row to the others
            self._fill_pending()
        if self.row:
            self.rows.append((all(th for _, th in self.row), [t for t, _ in self.row]))
        for col, left, text, th in self.spans:
            self.pending[col] = (left, text, th)
        self.row = None
        self.spans = []


class TableParser(HTMLParser):
    """Collects every `<table>` of a page, numbered in document order of their start tags.

    Rows and cells follow the usual HTML rules: a new row or the end of a table closes
    the open cell and row, a cell outside a row opens one, `colspan` repeats a cell and
    `rowspan` repeats it in the rows below at its column. A table left unclosed ends at
    the end of the page."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.tables: list[_Table] = []
        self.stack: list[_Table] = []

    def handle_starttag(self, tag: str, attrs) -> None:
        if tag == "table":
            t = _Table()
            self.tables.append(t)
            self.stack.append(t)
        elif not self.stack:
            return
        elif tag == "tr":
            self.stack[-1].start_row()
        elif tag in ("td", "th"):
            self.stack[-1].start_cell(tag == "th", _span(attrs, "colspan"), _span(attrs, "rowspan"))

    def handle_endtag(self, tag: str) -> None:
        if not self.stack:
            return
        if tag == "table":
            self.stack.pop().end_row()
        elif tag == "tr":
            self.stack[-1].end_row()
        elif tag in ("td", "th"):
            self.stack[-1].end_cell()

    def handle_data(self, data: str) -> None:
        if self.stack and self.stack[-1].cell is not None:
            self.stack[-1].cell.append(data)

    def finish(self) -> list[list[tuple[bool, list[str]]]]:
        self.close()
        while self.stack:
            self.stack.pop().end_row()
        return [t.rows for t in self.tables]


def parse_tables(html: str) -> list[list[tuple[bool, list[str]]]]:
    """Per table (document order), its rows as `(is_header, cells)`. A page that fails to
    parse yields the tables completed before the failure."""
    p = TableParser()
    try:
        p.feed(html or "")
        return p.finish()
    except Exception:
        return [t.rows for t in p.tables if t not in p.stack]


class ListItemParser(HTMLParser):
    """Text of each `<li>` whose nearest enclosing `<ul>` has the class `list-unstyled`."""

    def __init__(self, css_class: str = "list-unstyled") -> None:
        super().__init__(convert_charrefs=True)
        self.css_class = css_class
        self.lists: list[bool] = []
        self.items: list[str] = []
        self.current: list[str] | None = None
        self.depth = 0  # depth of the list holding the open item

    def _close_item(self) -> None:
        if self.current is not None:
            self.items.append("".join(self.current).strip())
            self.current = None

    def handle_starttag(self, tag: str, attrs) -> None:
        if tag in ("ul", "ol"):
            classes = next((v or "" for k, v in attrs if k == "class"), "").split()
            self.lists.append(tag == "ul" and self.css_class in classes)
        elif tag == "li" and self.lists:
            if self.current is not None and len(self.lists) == self.depth:
                self._close_item()
            if self.current is None and self.lists[-1]:
                self.current = []
                self.depth = len(self.lists)

    def handle_endtag(self, tag: str) -> None:
        if tag in ("ul", "ol") and self.lists:
            if self.current is not None and len(self.lists) == self.depth:
                self._close_item()
            self.lists.pop()
        elif tag == "li" and self.current is not None and len(self.lists) == self.depth:
            self._close_item()

    def handle_data(self, data: str) -> None:
        if self.current is not None:
            self.current.append(data)

    def finish(self) -> list[str]:
        self.close()
        self._close_item()
        return self.items


def parse_list_items(html: str, css_class: str = "list-unstyled") -> list[str]:
    p = ListItemParser(css_class)
    try:
        p.feed(html or "")
    except Exception:
        pass
    return p.finish()


def html_tables(pages: DataFrame, id_col: str = "page_id", html_col: str = "html") -> DataFrame:
    """Every table of every page as numbered rows of cell texts. Output:
    `page_id, table_no, row_no, is_header, cells`; pages without tables give no rows."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            out = {"page_id": [], "table_no": [], "row_no": [], "is_header": [], "cells": []}
            for pid, html in zip(pdf[id_col], pdf[html_col]):
                for tno, rows in enumerate(parse_tables(html), start=1):
                    for rno, (is_header, cells) in enumerate(rows, start=1):
                        out["page_id"].append(int(pid))
                        out["table_no"].append(tno)
                        out["row_no"].append(rno)
                        out["is_header"].append(bool(is_header))
                        out["cells"].append(cells)
            if out["page_id"]:
                yield pd.DataFrame(out)

    return pages.select(id_col, html_col).mapInPandas(run, TABLE_SCHEMA)


def list_items(pages: DataFrame, id_col: str = "page_id", html_col: str = "html", css_class: str = "list-unstyled") -> DataFrame:
    """Text of each item of the pages' `ul.<css_class>` lists. Output: `page_id, item_no, text`."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            out = {"page_id": [], "item_no": [], "text": []}
            for pid, html in zip(pdf[id_col], pdf[html_col]):
                for n, text in enumerate(parse_list_items(html, css_class), start=1):
                    out["page_id"].append(int(pid))
                    out["item_no"].append(n)
                    out["text"].append(text)
            if out["page_id"]:
                yield pd.DataFrame(out)

    return pages.select(id_col, html_col).mapInPandas(run, ITEM_SCHEMA)


def html_postcode_directory(pages: DataFrame, id_col: str = "page_id", html_col: str = "html") -> DataFrame:
    """Place and postcode pairs from unstyled list items: items with a comma are split at
    the last comma and both parts trimmed; the postcode is not validated. Items are
    numbered per page from 1 over the kept items. Output: `page_id, item_no, place, postcode`."""
    items = list_items(pages, id_col, html_col).where(F.col("text").contains(","))
    w = F.row_number().over(_page_window(id_col))
    place = F.regexp_extract("text", r"(?s)^(.*),([^,]*)$", 1)
    postcode = F.regexp_extract("text", r"(?s)^(.*),([^,]*)$", 2)
    return items.select(
        F.col(id_col).alias("page_id"),
        w.cast("int").alias("item_no"),
        _strip(place).alias("place"),
        _strip(postcode).alias("postcode"),
    )


def _page_window(id_col: str) -> Window:
    return Window.partitionBy(id_col).orderBy("item_no")


def _strip(c):
    return F.regexp_replace(c, r"(?U)^\s+|\s+$", "")


def table_csv_lines(tables: DataFrame) -> DataFrame:
    """Each table row as one CSV line (fields quoted where needed, quotes doubled), for
    writing one CSV file per (page, table)."""

    def quote(c):
        needs = c.rlike('[",\r\n]')
        return F.when(needs, F.concat(F.lit('"'), F.replace(c, F.lit('"'), F.lit('""')), F.lit('"'))).otherwise(c)

    line = F.array_join(F.transform("cells", quote), ",")
    return tables.select("page_id", "table_no", "row_no", line.alias("line"))
