"""Per-row cleaning, tokenising and tagging jobs.

Each job reads one table from a folder of tables and returns one row per source row with
the cleaned or derived value, so a caller can check or reuse one step of a matcher in
isolation. All of it is native column expressions: no Python runs on the executors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geosift.functions import text as X
from geosift.functions.tokens import format_token_list as format_list_expr
from geosift.functions.tokens import parse_token_list as parse_list_expr
from geosift.functions.vocab import keyword_dictionary as keyword_dictionary_op
from geosift.operators import places as P
from geosift.operators import similarity as S
from geosift.plans.common import table, vocab


def _text_job(spark: SparkSession, d: str, expr) -> DataFrame:
    inputs = table(spark, d, "geo_inputs")
    return inputs.select("row_id", expr(F.col("full_address")).alias("text"))


def normalize_unicode(spark: SparkSession, d: str) -> DataFrame:
    """Input addresses lower-cased, non-word runs (except `/`) turned into one space, trimmed."""
    return _text_job(spark, d, X.normalize_unicode)


def normalize_ascii(spark: SparkSession, d: str) -> DataFrame:
    """Input addresses reduced to ASCII letters, digits and `/`, single-spaced."""
    return _text_job(spark, d, X.normalize_ascii)


def normalize_street(spark: SparkSession, d: str) -> DataFrame:
    """Input addresses with street words shortened (case-sensitive, also inside words)."""
    return _text_job(spark, d, X.normalize_street)


def normalize_abbrev(spark: SparkSession, d: str) -> DataFrame:
    """Input addresses with the vocabulary's abbreviations applied as whole words."""
    abbreviations = vocab(spark, d).pairs("abbreviations")
    return _text_job(spark, d, lambda c: X.normalize_abbrev(c, abbreviations))


def dedupe_words(spark: SparkSession, d: str) -> DataFrame:
    """Input addresses keeping the first occurrence of each word."""
    return _text_job(spark, d, lambda c: X.dedupe_words(X.text_or_empty(c)))


def split_trailing_number(spark: SparkSession, d: str) -> DataFrame:
    """Input addresses with a space before a digit run that ends the text."""
    return _text_job(spark, d, X.split_trailing_number)


def collapse_postcode_runs(spark: SparkSession, d: str) -> DataFrame:
    """Input addresses with repeated five-digit numbers collapsed to one copy."""
    return _text_job(spark, d, X.collapse_postcode_runs)


def drop_trailing_postcode(spark: SparkSession, d: str) -> DataFrame:
    """Input addresses with one copy of the row's postcode dropped when it ends the text twice."""
    inputs = table(spark, d, "geo_inputs")
    return inputs.select(
        "row_id", X.drop_trailing_postcode("full_address", X.strip_ws(F.col("postcode"))).alias("text")
    )


def extract_postcode(spark: SparkSession, d: str) -> DataFrame:
    """The first standalone five-digit number of each input address, else ""."""
    inputs = table(spark, d, "geo_inputs")
    return inputs.select("row_id", X.extract_postcode("full_address").alias("postcode"))


def scrub_nbsp(spark: SparkSession, d: str) -> DataFrame:
    """Input rows as text with no-break spaces replaced, in values and column names."""
    return P.scrub_nbsp(table(spark, d, "geo_inputs"))


def tokenize(spark: SparkSession, d: str) -> DataFrame:
    """Distinct white-space tokens of each input address and the tokens outside the stop list."""
    stop = vocab(spark, d).terms("stop_a")
    tokens = X.distinct_words(X.text_or_empty("full_address"))
    inputs = table(spark, d, "geo_inputs").select("row_id", tokens.alias("tokens"))
    return inputs.select("row_id", "tokens", X.tokens_without(F.col("tokens"), stop).alias("effective"))


def parse_token_list(spark: SparkSession, d: str) -> DataFrame:
    """The stored token list of each history row as a distinct token array (null if malformed)."""
    return table(spark, d, "geo_history").select("ord", parse_list_expr("split").alias("tokens"))


def format_token_list(spark: SparkSession, d: str) -> DataFrame:
    """History token lists shown as capitalised tokens joined by ", "; other values unchanged."""
    return table(spark, d, "geo_history").select("ord", format_list_expr("split").alias("text"))


def keyword_dictionary(spark: SparkSession, d: str) -> DataFrame:
    """Distinct building keywords from every cell of the keyword sheet."""
    return keyword_dictionary_op(table(spark, d, "building_sheet"))


def flag_building(spark: SparkSession, d: str) -> DataFrame:
    """Whether each cleaned input address names a building, by shared word and by substring."""
    keywords = vocab(spark, d).terms("building_b")
    inputs = table(spark, d, "geo_inputs").select("row_id", X.normalize_unicode("full_address").alias("t"))
    return inputs.select(
        "row_id",
        S.flag_building_tokens(X.words("t"), keywords).alias("token_flag"),
        S.flag_building_substring("t", keywords).alias("substring_flag"),
    )


def classify_place(spark: SparkSession, d: str) -> DataFrame:
    """The first place type whose keyword occurs in each input address, else Unknown."""
    rules = vocab(spark, d).grouped("place_types")
    inputs = table(spark, d, "geo_inputs")
    return inputs.select("row_id", P.classify_place("full_address", rules).alias("place_type"))


def tag_categories(spark: SparkSession, d: str) -> DataFrame:
    """Every key-list category with a whole-word keyword hit in each gazetteer key."""
    categories = vocab(spark, d).grouped("categories")
    return P.tag_categories(table(spark, d, "gazetteer"), categories)


def enrich_places(spark: SparkSession, d: str) -> DataFrame:
    """Place type and extracted postcode of each input address after scrubbing no-break spaces."""
    rules = vocab(spark, d).grouped("place_types")
    inputs = table(spark, d, "geo_inputs")
    address = F.translate(X.text_or_empty("full_address"), P.NBSP, " ")
    return inputs.select(
        "row_id",
        P.classify_place(address, rules).alias("place_type"),
        X.extract_postcode(address).alias("postcode_extracted"),
    )


# DuckDB statements that state what the cleaning jobs return, over the tables as views
# under their own names. The tests compare each job with its statement. `_WS` is Unicode
# white space as Python and Java see it.

_WS = "\\s\\x{0b}\\x{85}\\p{Z}"


def _words_sql(expr: str) -> str:
    return "regexp_extract_all(" + expr + ", '[^" + _WS + "]+')"



UNICODE_CLEAN_SQL = """
SELECT row_id, trim(regexp_replace(lower(COALESCE(full_address, '')), '[^\\p{L}\\p{N}_/]+', ' ', 'g')) AS text FROM geo_inputs
"""

ASCII_CLEAN_SQL = """
SELECT row_id, trim(regexp_replace(lower(COALESCE(full_address, '')), '[^a-z0-9/]+', ' ', 'g')) AS text FROM geo_inputs
"""

FIRST_WORDS_SQL = (
    "WITH w AS (SELECT row_id, " + _words_sql("COALESCE(full_address, '')") + " AS ws FROM geo_inputs)\n"
    "SELECT row_id, array_to_string(list_filter(ws, lambda x, i: list_position(ws, x) = i), ' ') AS text FROM w"
)

TRAILING_NUMBER_SPLIT_SQL = """
SELECT row_id, regexp_replace(COALESCE(full_address, ''), '([0-9]+)$', ' \\1') AS text FROM geo_inputs
"""

FIRST_POSTCODE_SQL = """
SELECT row_id, regexp_extract(COALESCE(full_address, ''), '\\b[0-9]{5}\\b', 0) AS postcode FROM geo_inputs
"""

ADDRESS_TOKENS_SQL = (
    "WITH w AS (SELECT row_id, " + _words_sql("COALESCE(full_address, '')") + " AS ws FROM geo_inputs),\n"
    "t AS (SELECT row_id, list_filter(ws, lambda x, i: list_position(ws, x) = i) AS tokens FROM w),\n"
    "stop AS (SELECT list(term) AS s FROM match_vocab WHERE list_name = 'stop_a')\n"
    "SELECT row_id, tokens, list_filter(tokens, lambda x: NOT list_contains(stop.s, x)) AS effective FROM t, stop"
)

SHEET_KEYWORDS_SQL = (
    "SELECT DISTINCT lower(regexp_replace(v, '^[" + _WS + "]+|[" + _WS + "]+$', '', 'g')) AS keyword\n"
    "FROM (UNPIVOT building_sheet ON COLUMNS(* EXCLUDE (row_no)) INTO NAME c VALUE v)\n"
    "WHERE v IS NOT NULL AND regexp_replace(v, '^[" + _WS + "]+|[" + _WS + "]+$', '', 'g') <> ''"
)

BUILDING_FLAGS_SQL = """
WITH kw AS (SELECT list(term) AS terms, list_distinct(flatten(list(string_split(term, ' ')))) AS words
            FROM match_vocab WHERE list_name = 'building_b'),
t AS (SELECT row_id, trim(regexp_replace(lower(COALESCE(full_address, '')), '[^\\p{L}\\p{N}_/]+', ' ', 'g')) AS t FROM geo_inputs)
SELECT row_id, list_has_any(string_split(t, ' '), kw.words) AS token_flag,
       len(list_filter(kw.terms, lambda k: contains(t, k))) > 0 AS substring_flag
FROM t, kw
"""

_PLACE_RULES = """
rules AS (SELECT DISTINCT label, term, min(position) OVER (PARTITION BY label) AS label_rank
          FROM match_vocab WHERE list_name = 'place_types' AND label IS NOT NULL)
"""

PLACE_TYPES_SQL = "WITH a AS (SELECT row_id, lower(COALESCE(full_address, '')) AS a FROM geo_inputs)," + _PLACE_RULES + """
SELECT a.row_id, COALESCE(h.label, 'Unknown') AS place_type FROM a LEFT JOIN (
  SELECT a.row_id, arg_min(r.label, r.label_rank) AS label FROM a JOIN rules AS r ON contains(a.a, r.term) GROUP BY a.row_id
) AS h USING (row_id)
"""

PLACE_ENRICHMENT_SQL = (
    "WITH a AS (SELECT row_id, replace(COALESCE(full_address, ''), chr(160), ' ') AS raw FROM geo_inputs),"
    + _PLACE_RULES
    + """
SELECT a.row_id, COALESCE(h.label, 'Unknown') AS place_type, regexp_extract(a.raw, '\\b[0-9]{5}\\b', 0) AS postcode_extracted
FROM a LEFT JOIN (
  SELECT a.row_id, arg_min(r.label, r.label_rank) AS label FROM a JOIN rules AS r ON contains(lower(a.raw), r.term) GROUP BY a.row_id
) AS h USING (row_id)
"""
)

KEY_CATEGORIES_SQL = """
WITH cats AS (SELECT DISTINCT label AS category, term FROM match_vocab WHERE list_name = 'categories' AND label IS NOT NULL)
SELECT DISTINCT g.ord, c.category FROM gazetteer AS g JOIN cats AS c ON regexp_matches(lower(g.key), '\\b' || c.term || '\\b')
WHERE g.key IS NOT NULL
"""

NBSP_SCRUBBED_SQL = """
SELECT CAST(row_id AS VARCHAR) AS row_id,
  replace(full_address, chr(160), ' ') AS full_address,
  replace(postcode, chr(160), ' ') AS postcode,
  replace(batch, chr(160), ' ') AS batch,
  CASE WHEN microsecond(received_at) % 1000000 = 0 THEN strftime(received_at, '%Y-%m-%d %H:%M:%S')
       ELSE strftime(received_at, '%Y-%m-%d %H:%M:%S.%f') END AS received_at
FROM geo_inputs
"""

TRAILING_POSTCODE_DROPPED_SQL = (
    "WITH w AS (SELECT row_id, COALESCE(full_address, '') AS t, "
    + _words_sql("COALESCE(full_address, '')")
    + " AS ws, regexp_replace(postcode, '^[" + _WS + "]+|[" + _WS + "]+$', '', 'g') AS pc FROM geo_inputs)\n"
    "SELECT row_id, CASE WHEN len(ws) >= 2 AND ws[len(ws)] = pc AND ws[len(ws) - 1] = pc\n"
    "  THEN array_to_string(ws[1:len(ws) - 1], ' ') ELSE t END AS text FROM w"
)

STREET_CLEAN_SQL = (
    "WITH s AS (SELECT row_id, lower(replace(replace(replace(replace(\n"
    "  translate(COALESCE(full_address, ''), ',._;''{}[]\\?!*:' || chr(10), '               '),\n"
    "  'taman', 'tmn'), 'lorong', 'lrg'), 'kampung', 'kg'), 'jalan', 'jln')) AS t FROM geo_inputs),\n"
    "w AS (SELECT row_id, " + _words_sql("t") + " AS ws FROM s)\n"
    "SELECT row_id, array_to_string(list_filter(ws, lambda x, i: list_position(ws, x) = i), ' ') AS text FROM w"
)
