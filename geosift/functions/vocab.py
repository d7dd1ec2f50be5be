"""Rule vocabularies.

Vocabularies (building words, stop tokens, states, areas, abbreviations, place types,
categories, mention targets) are configuration, stored as a table of
`(list_name, position, term, label)` rows. They are small and fixed in size, so they are
read on the driver and turned into literal expressions.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Vocab:
    """Ordered lists by name; each entry is `(term, label)`."""

    lists: dict[str, list[tuple[str, str | None]]]

    def terms(self, name: str) -> list[str]:
        return [t for t, _ in self.lists.get(name, [])]

    def pairs(self, name: str) -> list[tuple[str, str]]:
        """`(term, label)` in position order. A term without a label (a replacement or
        a type) cannot be applied, so it is left out."""
        return [(t, lab) for t, lab in self.lists.get(name, []) if lab is not None]

    def grouped(self, name: str) -> list[tuple[str, list[str]]]:
        """Labels in order of their first (lowest-position) term, each with its terms.
        Terms without a label are left out."""
        out: dict[str, list[str]] = {}
        for t, lab in self.pairs(name):
            out.setdefault(lab, []).append(t)
        return list(out.items())


def load_vocab(match_vocab: DataFrame) -> Vocab:
    """Read the vocabulary table. Copies of one `(list_name, position)` collapse to one."""
    rows = match_vocab.select("list_name", "position", "term", "label").dropDuplicates(["list_name", "position"]).collect()
    lists: dict[str, list[tuple[int, str, str | None]]] = {}
    for r in rows:
        lists.setdefault(r["list_name"], []).append((r["position"], r["term"], r["label"]))
    return Vocab({k: [(t, lab) for _, t, lab in sorted(v, key=lambda x: x[0])] for k, v in lists.items()})


def keyword_dictionary(sheet: DataFrame, exclude: tuple[str, ...] = ("row_no",)) -> DataFrame:
    """All non-blank cells of every string column of a keyword sheet, lower-cased and
    trimmed, one row per distinct keyword."""
    cols = [f.name for f in sheet.schema.fields if f.name not in exclude and f.dataType.simpleString() == "string"]
    cells = sheet.select(F.explode(F.array(*[F.col(f"`{c}`") for c in cols])).alias("cell"))
    kw = F.lower(F.regexp_replace(F.col("cell"), r"(?U)^\s+|\s+$", ""))
    return cells.select(kw.alias("keyword")).where(F.col("keyword").isNotNull() & (F.col("keyword") != "")).distinct()


def collect_keywords(keywords: DataFrame) -> list[str]:
    """The keyword list for inlining, in code-point order."""
    return [r["keyword"] for r in keywords.orderBy("keyword").collect()]
