"""Profiles and lookups over address history, key lists and match results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geosift.functions.fuzzy import partial_hits_udf, possible_mentions
from geosift.functions.text import clean_postcode, strip_ws
from geosift.operators import filters as FL
from geosift.operators import profile as PR
from geosift.plans.common import table, vocab
from geosift.session import fresh_path, materialize
from geosift.sources.sinks import csv_sink

# Months the history profiles look at by default: the four most recent months of 2025
# that the tier-2 matcher reads.
PROFILE_MONTHS = (202504, 202505, 202506, 202507)


def monthly_counts(spark: SparkSession, d: str) -> DataFrame:
    """History rows per listed month, zeros included."""
    return PR.monthly_counts(table(spark, d, "geo_history"), PROFILE_MONTHS)


def monthly_preview(spark: SparkSession, d: str) -> DataFrame:
    """The three lowest-ord history rows of each listed month."""
    return PR.monthly_preview(table(spark, d, "geo_history"), PROFILE_MONTHS, 3)


def monthly_history_profile(spark: SparkSession, d: str) -> DataFrame:
    """Row count of each listed month with its first three rows."""
    return PR.monthly_history_profile(table(spark, d, "geo_history"), PROFILE_MONTHS, 3)


def postcode_record_view(spark: SparkSession, d: str, postcode: str = "43000", limit: int | None = 100) -> DataFrame:
    """Numbered history rows of one postcode, lowest ord first."""
    history = table(spark, d, "geo_history").drop("loaded_at")
    return FL.postcode_lookup(history, postcode, limit)


def postcode_record_view_all(spark: SparkSession, d: str) -> DataFrame:
    """All history rows of the default postcode, numbered by ord."""
    return postcode_record_view(spark, d, limit=None)


def month_range(spark: SparkSession, d: str, lo: int = 202501, hi: int = 202512) -> DataFrame:
    """History rows of an inclusive month range: postcode, coordinates, token list, month."""
    return FL.month_range(table(spark, d, "geo_history"), lo, hi)


def drop_generic_matches(spark: SparkSession, d: str) -> DataFrame:
    """History rows kept after dropping those whose stored token list names only a state.

    The stored token list plays the part of an earlier matched key here."""
    states = vocab(spark, d).terms("states")
    return FL.drop_generic_matches(table(spark, d, "geo_history"), "split", states).select("ord")


def flag_generic_keys(spark: SparkSession, d: str) -> DataFrame:
    """Whether each gazetteer key is too generic to trust."""
    return FL.flag_generic_keys(table(spark, d, "gazetteer"))


def drop_noisy_names(spark: SparkSession, d: str) -> DataFrame:
    """Gazetteer keys left after dropping bare street names."""
    return FL.drop_noisy_names(table(spark, d, "gazetteer")).select("ord", "key")


def most_frequent_key(spark: SparkSession, d: str) -> DataFrame:
    """The commonest gazetteer key; the first seen wins ties."""
    return PR.most_frequent_key(table(spark, d, "gazetteer"))


def duplicate_keys(spark: SparkSession, d: str) -> DataFrame:
    """Gazetteer keys seen more than once, ranked by first appearance."""
    return PR.duplicate_keys(table(spark, d, "gazetteer"))


def key_summary(spark: SparkSession, d: str) -> DataFrame:
    """One-row summary of the gazetteer key list."""
    return PR.key_summary(table(spark, d, "gazetteer"))


def category_names(spark: SparkSession, d: str) -> DataFrame:
    """Per category, the distinct trimmed keys carrying it that are not bare street names."""
    categories = vocab(spark, d).grouped("categories")
    return PR.category_names(table(spark, d, "gazetteer"), categories)


def key_list_report(spark: SparkSession, d: str) -> DataFrame:
    """The category lists side by side, aligned by position and padded with "", also
    written as UTF-8 CSV under the shared folder."""
    categories = vocab(spark, d).grouped("categories")
    names = PR.category_names(table(spark, d, "gazetteer"), categories)
    report = PR.category_report(names, [c for c, _ in categories])
    path = fresh_path(spark, "key_list_report")
    csv_sink(report.orderBy("position"), path)
    print(f"key_list_report: written to {path}")
    return report


def key_list_file(spark: SparkSession, d: str) -> DataFrame:
    """The key list report as one file: the summary on top, the category lists below.

    The file is written by one task, line by line, from rows that were sorted by many."""
    categories = vocab(spark, d).grouped("categories")
    keys = table(spark, d, "gazetteer")
    names = [c for c, _ in categories]
    report = PR.category_report(PR.category_names(keys, categories), names)
    lines = materialize(PR.report_lines(PR.key_summary(keys), report, names))
    path = fresh_path(spark, "key_list_file")
    texts = lines.orderBy("line").select(*[F.col("cells")[i].alias(f"column_{i + 1}") for i in range(PR.REPORT_WIDTH)])
    csv_sink(texts.coalesce(1), path, header=False)
    print(f"key_list_file: written to {path}")
    return lines


def building_mention_counts(spark: SparkSession, d: str, postcode: str = "43000", threshold: float = 90) -> DataFrame:
    """Per target building name, the distinct addresses of one postcode that mention it
    fuzzily (partial ratio at or above the threshold); zero counts kept.

    Addresses are reduced to distinct lower-cased texts first (a partial aggregate), so a
    repeated address is scored once. Only addresses that hold a piece of a target unchanged are
    scored, against the targets in question; the hits are exploded and counted per target.
    The cleaned texts are stored first, as the search for pieces reads them many times."""
    targets = vocab(spark, d).terms("mention_targets")
    history = table(spark, d, "geo_history")
    addresses = (
        history.where((clean_postcode("postcode") == F.lit(postcode)) & F.col("address").isNotNull())
        .select(F.lower(strip_ws(F.col("address"))).alias("a"))
        .distinct()
    )
    near = materialize(addresses).withColumn("near", possible_mentions(F.col("a"), targets, threshold)).where(F.size("near") > 0)
    near = near.repartition(int(spark.conf.get("spark.sql.shuffle.partitions")), "a")  # few bytes, but long scoring
    hits = near.select(F.explode(partial_hits_udf(targets, threshold)("a", "near")).alias("i"))
    counts = hits.groupBy("i").agg(F.count(F.lit(1)).alias("count"))
    names = spark.createDataFrame([(i, t) for i, t in enumerate(targets)], "i int, name string")
    return names.join(counts, "i", "left").select("name", F.coalesce("count", F.lit(0)).cast("long").alias("count"))


# DuckDB statements that state what the profile jobs return, over the tables as views
# under their own names. The tests compare each job with its statement.

MONTHLY_ROW_COUNTS_SQL = """
SELECT m.data_date, COALESCE(c.n, 0) AS "rows"
FROM (VALUES (202504), (202505), (202506), (202507)) AS m(data_date)
LEFT JOIN (SELECT data_date, count(*) AS n FROM geo_history GROUP BY data_date) AS c USING (data_date)
"""

MONTHLY_FIRST_ROWS_SQL = """
SELECT data_date, pos, ord, address, postcode, ll FROM (
  SELECT *, row_number() OVER (PARTITION BY data_date ORDER BY ord) AS pos
  FROM geo_history WHERE data_date IN (202504, 202505, 202506, 202507)
) WHERE pos <= 3
"""

MONTHLY_PROFILE_SQL = """
WITH months(data_date) AS (VALUES (202504), (202505), (202506), (202507)),
counts AS (
  SELECT m.data_date, COALESCE(c.n, 0) AS n FROM months AS m
  LEFT JOIN (SELECT data_date, count(*) AS n FROM geo_history GROUP BY data_date) AS c USING (data_date)
),
firsts AS (
  SELECT * FROM (
    SELECT data_date, row_number() OVER (PARTITION BY data_date ORDER BY ord) AS position, ord, address, postcode, ll
    FROM geo_history WHERE data_date IN (202504, 202505, 202506, 202507)
  ) WHERE position <= 3
)
SELECT c.data_date, c.n AS "rows", COALESCE(f.position, 0) AS position, f.ord, f.address, f.postcode, f.ll
FROM counts AS c LEFT JOIN firsts AS f USING (data_date)
"""

POSTCODE_RECORDS_SQL = """
SELECT row_number() OVER (ORDER BY ord) AS n, ord, address, postcode, ll, data_date, split FROM (
  SELECT * FROM geo_history
  WHERE regexp_replace(postcode, '^\\s+|\\s+$', '', 'g') = '43000' ORDER BY ord LIMIT 100
)
"""

HISTORY_MONTH_RANGE_SQL = """
SELECT ord, postcode, ll, split, data_date FROM geo_history WHERE data_date BETWEEN 202501 AND 202512
"""

COMMONEST_KEY_SQL = """
SELECT key, n AS "count" FROM (
  SELECT key, count(*) AS n, min(ord) AS first_ord FROM gazetteer WHERE key IS NOT NULL GROUP BY key
) ORDER BY n DESC, first_ord LIMIT 1
"""

REPEATED_KEYS_SQL = """
SELECT key, n AS "count", first_ord, row_number() OVER (ORDER BY first_ord) AS "rank" FROM (
  SELECT key, count(*) AS n, min(ord) AS first_ord FROM gazetteer WHERE key IS NOT NULL GROUP BY key
) WHERE n > 1
"""

KEY_LIST_SUMMARY_SQL = """
WITH k AS (SELECT key, count(*) AS n, min(ord) AS first_ord FROM gazetteer WHERE key IS NOT NULL GROUP BY key),
top AS (SELECT key FROM k ORDER BY n DESC, first_ord LIMIT 1),
d AS (SELECT COALESCE(list(key ORDER BY first_ord), []) AS ks FROM k WHERE n > 1)
SELECT top.key AS top_key,
  CASE WHEN len(d.ks) = 0 THEN '-' ELSE array_to_string(d.ks[1:5], ', ') END AS first_duplicates,
  len(d.ks)::BIGINT AS duplicate_count,
  array_to_string(d.ks, '; ') AS all_duplicates
FROM top, d
"""

GENERIC_KEYS_SQL = """
WITH k AS (
  SELECT ord, lower(replace(replace(replace(replace(
    translate(COALESCE(key, ''), ',._;''{}[]\\?!*:' || chr(10), '               '),
    'taman', 'tmn'), 'lorong', 'lrg'), 'kampung', 'kg'), 'jalan', 'jln')) AS t
  FROM gazetteer
)
SELECT ord, len(list_distinct(regexp_extract_all(t, '[^\\s\\x{0b}\\x{85}\\p{Z}]+'))) < 4 AND NOT regexp_matches(t, '[0-9]') AS generic
FROM k
"""

BARE_STREET_NAMES_DROPPED_SQL = """
WITH k AS (SELECT ord, key, lower(regexp_replace(key, '^[\\s\\x{0b}\\x{85}\\p{Z}]+|[\\s\\x{0b}\\x{85}\\p{Z}]+$', '', 'g')) AS k
           FROM gazetteer WHERE key IS NOT NULL)
SELECT ord, key FROM k
WHERE NOT (regexp_full_match(k, 'jalan[\\s\\x{0b}\\x{85}\\p{Z}]*[0-9]+[a-z]?')
           OR (contains(k, 'jalan ') AND len(regexp_extract_all(k, '[^\\s\\x{0b}\\x{85}\\p{Z}]+')) <= 3))
"""

CATEGORY_KEYS_SQL = """
WITH cats AS (SELECT DISTINCT label AS category, term FROM match_vocab WHERE list_name = 'categories' AND label IS NOT NULL),
keys AS (SELECT DISTINCT regexp_replace(key, '^[\\s\\x{0b}\\x{85}\\p{Z}]+|[\\s\\x{0b}\\x{85}\\p{Z}]+$', '', 'g') AS key
         FROM gazetteer WHERE key IS NOT NULL),
kept AS (SELECT key, lower(key) AS k FROM keys
         WHERE NOT (regexp_full_match(lower(key), 'jalan[\\s\\x{0b}\\x{85}\\p{Z}]*[0-9]+[a-z]?')
                    OR (contains(lower(key), 'jalan ') AND len(regexp_extract_all(lower(key), '[^\\s\\x{0b}\\x{85}\\p{Z}]+')) <= 3))),
tagged AS (SELECT DISTINCT c.category, kept.key FROM kept JOIN cats AS c ON regexp_matches(kept.k, '\\b' || c.term || '\\b'))
SELECT category, key, row_number() OVER (PARTITION BY category ORDER BY key) AS pos FROM tagged
"""

CATEGORY_REPORT_SQL = """
WITH names AS (""" + CATEGORY_KEYS_SQL + """),
positions AS (SELECT DISTINCT pos FROM names)
SELECT p.pos AS position,
  COALESCE(max(CASE WHEN n.category = 'building' THEN n.key END), '') AS building,
  COALESCE(max(CASE WHEN n.category = 'education' THEN n.key END), '') AS education,
  COALESCE(max(CASE WHEN n.category = 'mall' THEN n.key END), '') AS mall,
  COALESCE(max(CASE WHEN n.category = 'hospital' THEN n.key END), '') AS hospital,
  COALESCE(max(CASE WHEN n.category = 'extra' THEN n.key END), '') AS extra
FROM positions AS p JOIN names AS n USING (pos) GROUP BY p.pos
"""
