"""Place enrichment: no-break space scrubbing, place typing, categories, names, postcodes."""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from geosift.functions.text import as_column, extract_postcode, text_or_empty, title_runs, whole_word_pattern

NBSP = "\u00a0"


def scrub_nbsp(df: DataFrame) -> DataFrame:
    """Every column cast to text (timestamps as `yyyy-MM-dd HH:mm:ss[.ffffff]`), no-break
    spaces replaced by spaces in values and column names; nulls stay null."""
    cols = []
    for f in df.schema.fields:
        c = F.col(f"`{f.name}`")
        kind = f.dataType.typeName()
        if kind in ("timestamp", "timestamp_ntz"):
            text = F.when(
                F.date_format(c, "SSSSSS") != "000000", F.date_format(c, "yyyy-MM-dd HH:mm:ss.SSSSSS")
            ).otherwise(F.date_format(c, "yyyy-MM-dd HH:mm:ss"))
        else:
            text = c.cast("string")
        cols.append(F.translate(text, NBSP, " ").alias(f.name.replace(NBSP, " ")))
    return df.select(*cols)


def classify_place(text: Column | str, rules: Sequence[tuple[str, Sequence[str]]]) -> Column:
    """The first type, in rule order, with a keyword occurring as a plain substring of the
    lower-cased text, else "Unknown" (so `kiosk` is Education through `sk`)."""
    t = F.lower(text_or_empty(text))
    out = F.lit("Unknown")
    for label, terms in reversed(list(rules)):
        hit = F.lit(False)
        for term in terms:
            hit = hit | (F.instr(t, term) > 0)
        out = F.when(hit, F.lit(label)).otherwise(out)
    return out


def category_hits(key: Column | str, categories: Sequence[tuple[str, Sequence[str]]]) -> Column:
    """Array of the categories with a whole-word (or whole-phrase) keyword hit in the
    lower-cased key."""
    k = F.lower(as_column(key))
    tags = []
    for label, terms in categories:
        pattern = r"(?U)\b(?:" + "|".join(re.escape(t) for t in terms) + r")\b"
        tags.append(F.when(k.rlike(pattern), F.lit(label)))
    return F.array_compact(F.array(*tags))


def tag_categories(keys: DataFrame, categories: Sequence[tuple[str, Sequence[str]]], key_col: str = "key", id_col: str = "ord") -> DataFrame:
    """One row per (id, category) with a hit; keys without hits give no rows."""
    return keys.where(F.col(key_col).isNotNull()).select(id_col, F.explode(category_hits(key_col, categories)).alias("category"))


def extract_place_name(text: Column | str, keywords: Sequence[str]) -> Column:
    """The first comma-separated part of the address that names a place (contains one of
    `keywords` as a whole word), title-cased with each run of letters capitalised; "" if none.

    This keyword-anchored rule stands in for an entity recogniser; callers with a model
    can use `extract_place_name_with` instead."""
    t = F.lower(text_or_empty(text))
    parts = F.transform(F.regexp_extract_all(t, F.lit(r"[^,\n]+"), 0), lambda p: F.trim(p))
    pattern = r"(?U)\b(?:" + "|".join(re.escape(k) for k in keywords) + r")\b" if keywords else r"(?!)"
    named = F.filter(parts, lambda p: p.rlike(pattern))
    first = F.coalesce(F.try_element_at(named, F.lit(1)), F.lit(""))
    return title_runs(first)


def extract_place_name_with(df: DataFrame, text_col: str, extractor: Callable[[str], str], out: str = "name") -> DataFrame:
    """Run a caller's per-text name extractor (e.g. an entity model) on executors in
    Arrow batches; the model is loaded once per task by the callable's closure."""
    import pandas as pd

    schema = StructType([*df.schema.fields, StructField(out, StringType())])

    def run(batches):
        for pdf in batches:
            pdf[out] = [extractor(t or "") for t in pdf[text_col]]
            yield pdf

    return df.mapInPandas(run, schema)


def place_name_keywords(rules: Sequence[tuple[str, Sequence[str]]], building_words: Sequence[str]) -> list[str]:
    """Words that mark a named place: the place-type keywords and the building words.

    Words of the type `Street` are left out, as nearly every address names its street."""
    seen: dict[str, None] = {}
    for kind, terms in rules:
        for t in terms if kind != "Street" else ():
            seen.setdefault(t, None)
    for t in building_words:
        seen.setdefault(t, None)
    return list(seen)


__all__ = [
    "scrub_nbsp",
    "classify_place",
    "category_hits",
    "tag_categories",
    "extract_place_name",
    "extract_place_name_with",
    "place_name_keywords",
    "whole_word_pattern",
]
