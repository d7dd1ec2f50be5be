"""Address cleaning as native column expressions.

Every function takes and returns a `Column`, so cleaning runs inside whole-stage code
generation with no Python on the executors. The four normalisers give different results
on purpose: each matcher was tuned against its own cleaning.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# The characters the street and abbreviation cleaners turn into spaces, one for one:
# , . _ ; ' { } [ ] \ ? ! * : and newline. Hyphen, slash, brackets, hash, ampersand and
# double quote are kept.
PUNCTUATION = ",._;'{}[]\\?!*:\n"

# A maximal run of non-white-space characters; Unicode white space, no-break space included.
WORD = r"(?U)\S+"


def as_column(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def text_or_empty(c: Column | str) -> Column:
    """Missing text is the empty string, so that it never matches the word "nan" or "null"."""
    return F.coalesce(as_column(c), F.lit(""))


def strip_ws(c: Column | str) -> Column:
    """Remove leading and trailing Unicode white space (Spark's trim removes only spaces)."""
    return F.regexp_replace(as_column(c), r"(?U)^\s+|\s+$", "")


def words(c: Column | str) -> Column:
    """The white-space separated words, in order, repeats kept; empty text gives []."""
    return F.regexp_extract_all(as_column(c), F.lit(WORD), 0)


def distinct_words(c: Column | str) -> Column:
    """The distinct words in order of first occurrence."""
    return F.array_distinct(words(c))


def normalize_unicode(c: Column | str) -> Column:
    """Lower-case; every run of characters other than Unicode letters, digits, `_` and `/`
    becomes one space; trimmed."""
    return F.trim(F.regexp_replace(F.lower(text_or_empty(c)), r"[^\p{L}\p{N}_/]+", " "))


def normalize_ascii(c: Column | str) -> Column:
    """As `normalize_unicode`, keeping only ASCII letters, digits and `/`."""
    return F.trim(F.regexp_replace(F.lower(text_or_empty(c)), r"[^a-z0-9/]+", " "))


def punctuation_to_spaces(c: Column | str) -> Column:
    return F.translate(text_or_empty(c), PUNCTUATION, " " * len(PUNCTUATION))


def dedupe_words(c: Column | str) -> Column:
    """Keep the first occurrence of each word, in order, joined by single spaces."""
    return F.array_join(distinct_words(c), " ")


# Street words shortened by the street cleaner, in the order they are applied. The
# replacement is case-sensitive and also happens inside longer words.
STREET_WORDS = [("taman", "tmn"), ("lorong", "lrg"), ("kampung", "kg"), ("jalan", "jln")]


def normalize_street(c: Column | str) -> Column:
    """Punctuation to spaces, case-sensitive street-word abbreviation (also inside words),
    lower-case, then word de-duplication. `Jalan` keeps its letters; `pertamanan` becomes
    `pertmnan`."""
    out = punctuation_to_spaces(c)
    for long, short in STREET_WORDS:
        out = F.replace(out, F.lit(long), F.lit(short))
    return dedupe_words(F.lower(out))


def split_trailing_number(c: Column | str) -> Column:
    """Insert a space before a run of ASCII digits that ends the text: `a12` -> `a 12`."""
    return F.regexp_replace(text_or_empty(c), r"([0-9]+)\z", " $1")


def whole_word_pattern(term: str) -> str:
    """A regex matching `term` as a whole word or phrase (word boundaries at both ends)."""
    return r"(?U)\b" + re.escape(term) + r"\b"


def normalize_abbrev(c: Column | str, abbreviations: Sequence[tuple[str, str]]) -> Column:
    """Punctuation to spaces, lower-case, whole-word abbreviations applied in order, a
    space before a trailing number, and word de-duplication. Phrases match only across
    single spaces."""
    out = F.lower(punctuation_to_spaces(c))
    for term, label in abbreviations:
        out = F.regexp_replace(out, whole_word_pattern(term), label.replace("\\", "\\\\").replace("$", "\\$"))
    return dedupe_words(split_trailing_number(out))


def collapse_postcode_runs(c: Column | str) -> Column:
    """Collapse a standalone five-digit number repeated across white space to one copy.
    No boundary is needed after the repeats, so `43000 430001` becomes `430001`."""
    return F.regexp_replace(text_or_empty(c), r"(?U)(\b[0-9]{5}\b)(\s+\1)+", "$1")


def drop_trailing_postcode(c: Column | str, postcode: Column | str) -> Column:
    """If the last two words both equal the postcode, drop one and rejoin with single
    spaces; otherwise the text is unchanged, spacing included."""
    text = text_or_empty(c)
    w = words(text)
    n = F.size(w)
    twice = (n >= 2) & (F.element_at(w, -1) == as_column(postcode)) & (F.element_at(w, -2) == as_column(postcode))
    return F.when(F.coalesce(twice, F.lit(False)), F.array_join(F.slice(w, 1, n - 1), " ")).otherwise(text)


def extract_postcode(c: Column | str) -> Column:
    """The first standalone run of exactly five ASCII digits, else ""."""
    return F.regexp_extract(text_or_empty(c), r"(?U)\b[0-9]{5}\b", 0)


def clean_postcode(c: Column | str) -> Column:
    """Postcodes are compared as trimmed text; blank becomes null so that it joins nothing."""
    p = strip_ws(as_column(c))
    return F.when(p != "", p)


def tokens_without(tokens: Column, stop: Iterable[str]) -> Column:
    """The tokens that are not stop tokens, order kept."""
    stop = list(stop)
    if not stop:
        return tokens
    return F.array_except(tokens, F.array(*[F.lit(s) for s in stop]))


def capitalize_words(arr: Column) -> Column:
    """Each element with its first character upper-cased and the rest lower-cased."""
    return F.transform(arr, lambda t: F.concat(F.upper(F.substring(t, 1, 1)), F.lower(F.substring(t, 2, 1 << 30))))


def title_runs(c: Column | str) -> Column:
    """Capitalise each run of letters and lower-case the rest of it: `7-eleven` -> `7-Eleven`."""
    lowered = F.lower(as_column(c))
    pieces = F.regexp_extract_all(lowered, F.lit(r"\p{L}+|[^\p{L}]+"), 0)
    return F.array_join(capitalize_words(pieces), "")
