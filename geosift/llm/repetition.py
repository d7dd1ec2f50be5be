"""Quality rules on repetition inside a text.

Copied menus, logs and broken crawls repeat long word strings. The suffix array of a text's
words, with its longest-common-prefix intervals, finds every maximal repeated string. Their
spans are united, and two limits apply: the share of words that lie in a repeat, and the
length of the longest repeat."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import BooleanType, LongType, StructType

from geosift.llm import tables
from geosift.llm.batches import codes, measured, per_text, words
from geosift.llm.suffixes import covered, longest_repeats

RESULT = StructType()
for _name in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "longest_repeat"):
    RESULT.add(_name, LongType())
RESULT.add("base_failed", BooleanType()).add("kept", BooleanType())

#: Columns of the report: the counts and the verdict, then the length of the longest repeat.
REPORTED = ["measured." + c for c in RESULT.names if c != "longest_repeat"] + ["measured.longest_repeat"]


@dataclass(frozen=True)
class Rules:
    """Limits of the quality rules.

    A repeat counts from `repeat_words` words. A text fails with fewer than `least_words`
    words, with more than `covered_percent` % of its words in repeats, or with one repeat
    that is over `longest_words` words and over `longest_percent` % of the text."""

    least_words: int = 10
    repeat_words: int = 5
    covered_percent: int = 20
    longest_words: int = 20
    longest_percent: int = 10


def _duplicate_lines(texts: pa.Array) -> np.ndarray:
    """Per text, its lines that hold a word and equal an earlier line."""
    split = pc.split_pattern(texts, "\n")
    lines, owner = split.flatten(), pc.list_parent_indices(split).to_numpy().astype(np.int64)
    full = pc.match_substring_regex(lines, r"[^\x20\x09-\x0D]").to_numpy(zero_copy_only=False)
    owner = owner[full]
    line = codes(lines.filter(pa.array(full)))
    unique = np.unique(owner * (line.max(initial=0) + 1) + line) // (line.max(initial=0) + 1)
    return per_text(owner, len(texts)) - np.bincount(unique, minlength=len(texts))


def measure(texts: pa.Array, rules: Rules) -> pa.Array:
    """Counts and verdict for each text of an Arrow array."""
    n = len(texts)
    found, owner = words(texts)
    repeats = longest_repeats(codes(found), owner, rules.repeat_words)
    longest = np.zeros(n, np.int64)
    np.maximum.at(longest, owner, repeats)
    n_words = per_text(owner, n)
    n_repeat = per_text(owner, n, covered(repeats))
    failed = (n_words < rules.least_words) | (100 * n_repeat > rules.covered_percent * n_words)
    long = (longest > rules.longest_words) & (100 * longest > rules.longest_percent * n_words)
    columns = [
        n_words,
        per_text(owner, n, pc.utf8_length(found).to_numpy()),
        pc.fill_null(pc.count_substring_regex(texts, r"[#*$%&|<>]"), 0).to_numpy(),
        _duplicate_lines(texts),
        n_repeat,
        longest,
    ]
    arrays = [pa.array(c, pa.int64()) for c in columns] + [pa.array(failed), pa.array(~failed & ~long)]
    return pa.StructArray.from_arrays(arrays, RESULT.names)


def repetition(docs: DataFrame, keep: list[str], text: str = "text", rules: Rules = Rules()) -> DataFrame:
    """Rows of `row` (the columns `keep`) and `measured` (counts and verdict of the text).

    Every row gives one row: repeated rows stay repeated, a null text counts as one without
    words, and a text without words fails. Map-only: nothing is shuffled."""
    return measured(docs, keep, text, lambda texts: measure(texts, rules), RESULT)


def repetition_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repetition counts and verdict for each of the documents."""
    found = repetition(tables.read(spark, data_dir, "documents"), ["doc_id"])
    return found.select("row.doc_id", *REPORTED)


def without_repetitive(docs: DataFrame, text: str = "text", rules: Rules = Rules()) -> DataFrame:
    """The rows whose text passes the rules, with all their columns."""
    return repetition(docs, docs.columns, text, rules).where("measured.kept").select("row.*")
