"""Jobs against DuckDB statements of what they return, on whole table folders."""

from __future__ import annotations

import datetime as dt
import glob
import math
import os
from collections import Counter

import duckdb
import pytest

from conftest import DATA
from geosift.plans import cleaning, profiles, tasks

ORACLES = {
    "monthly_counts": (profiles.monthly_counts, profiles.MONTHLY_ROW_COUNTS_SQL),
    "monthly_preview": (profiles.monthly_preview, profiles.MONTHLY_FIRST_ROWS_SQL),
    "monthly_history_profile": (profiles.monthly_history_profile, profiles.MONTHLY_PROFILE_SQL),
    "postcode_record_view": (profiles.postcode_record_view, profiles.POSTCODE_RECORDS_SQL),
    "month_range": (profiles.month_range, profiles.HISTORY_MONTH_RANGE_SQL),
    "most_frequent_key": (profiles.most_frequent_key, profiles.COMMONEST_KEY_SQL),
    "duplicate_keys": (profiles.duplicate_keys, profiles.REPEATED_KEYS_SQL),
    "key_summary": (profiles.key_summary, profiles.KEY_LIST_SUMMARY_SQL),
    "flag_generic_keys": (profiles.flag_generic_keys, profiles.GENERIC_KEYS_SQL),
    "drop_noisy_names": (profiles.drop_noisy_names, profiles.BARE_STREET_NAMES_DROPPED_SQL),
    "category_names": (profiles.category_names, profiles.CATEGORY_KEYS_SQL),
    "key_list_report": (profiles.key_list_report, profiles.CATEGORY_REPORT_SQL),
    "latest_activity": (tasks.latest_activity, tasks.LATEST_ACTIVITY_SQL),
    "task_day_view": (tasks.task_day_view, tasks.DAY_VIEW_SQL),
    "pool_names": (tasks.pool_names, tasks.DAY_POOL_NAMES_SQL),
    "latest_pool": (tasks.latest_pool, tasks.DAY_LATEST_POOL_SQL),
    "task_pool_view": (tasks.task_pool_view, tasks.DAY_LATEST_POOL_ROWS_SQL),
    "task_board_daily": (tasks.task_board_daily, tasks.DAILY_BOARD_SQL),
    "normalize_unicode": (cleaning.normalize_unicode, cleaning.UNICODE_CLEAN_SQL),
    "normalize_ascii": (cleaning.normalize_ascii, cleaning.ASCII_CLEAN_SQL),
    "dedupe_words": (cleaning.dedupe_words, cleaning.FIRST_WORDS_SQL),
    "split_trailing_number": (cleaning.split_trailing_number, cleaning.TRAILING_NUMBER_SPLIT_SQL),
    "extract_postcode": (cleaning.extract_postcode, cleaning.FIRST_POSTCODE_SQL),
    "tokenize": (cleaning.tokenize, cleaning.ADDRESS_TOKENS_SQL),
    "keyword_dictionary": (cleaning.keyword_dictionary, cleaning.SHEET_KEYWORDS_SQL),
    "flag_building": (cleaning.flag_building, cleaning.BUILDING_FLAGS_SQL),
    "classify_place": (cleaning.classify_place, cleaning.PLACE_TYPES_SQL),
    "enrich_places": (cleaning.enrich_places, cleaning.PLACE_ENRICHMENT_SQL),
    "tag_categories": (cleaning.tag_categories, cleaning.KEY_CATEGORIES_SQL),
    "scrub_nbsp": (cleaning.scrub_nbsp, cleaning.NBSP_SCRUBBED_SQL),
    "drop_trailing_postcode": (cleaning.drop_trailing_postcode, cleaning.TRAILING_POSTCODE_DROPPED_SQL),
    "normalize_street": (cleaning.normalize_street, cleaning.STREET_CLEAN_SQL),
}


def norm(v):
    if isinstance(v, float):
        return round(v, 9) if not math.isnan(v) else "nan"
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def duck(folder: str, sql: str):
    con = duckdb.connect()
    for path in glob.glob(os.path.join(folder, "*.parquet")):
        name = os.path.basename(path).removesuffix(".parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [c[0] for c in cur.description]
    return cols, [tuple(norm(v) for v in row) for row in cur.fetchall()]


@pytest.mark.parametrize("folder", ["sf0.001", "odd", "sf0.01"])
@pytest.mark.parametrize("name", sorted(ORACLES))
def test_job_matches_duckdb(spark, name, folder):
    d = os.path.join(DATA, folder)
    job, sql = ORACLES[name]
    cols, want = duck(d, sql)
    df = job(spark, d)
    assert df.columns == cols
    got = [tuple(norm(v) for v in r) for r in df.collect()]
    missing, extra = Counter(want) - Counter(got), Counter(got) - Counter(want)
    assert not missing and not extra, (list(missing.items())[:3], list(extra.items())[:3])
