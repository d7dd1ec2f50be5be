"""Corpus operators on rows with nulls, empty and long texts, repeats and clashing columns."""

from __future__ import annotations

import pyarrow as pa
import pytest

from geosift.llm import decontamination, licences, mixing, near_duplicates, repeated_passages, repetition, secrets, sharding, warc

SCHEMA = "doc_id long, text string, lang string, source string, row string, shard string, slot int, id int, size int, digest string"
ITEM = "which of these answers is the right one for question seven"


def words(first: int, n: int) -> str:
    return " ".join(f"w{i}" for i in range(first, first + n))


@pytest.fixture(scope="module")
def odd(spark):
    """Made-up documents; the columns after `source` have names that the operators use too."""
    rest = ("r", "s", 1, 2, 3, "d")
    rows = [
        (1, words(0, 40), "en", "a", *rest),
        (1, words(0, 40), "en", "a", *rest),
        (2, words(0, 40), None, None, *(None,) * 6),
        (3, None, "en", "a", *rest),
        (None, None, None, None, *(None,) * 6),
        (None, words(500, 30), "en", "b", *rest),
        (4, "", "en", "b", *rest),
        (5, " \n\t ", "en", "b", *rest),
        (6, words(1000, 60_000), "en", "a", *rest),
        (7, "x " * 3000, "en", "c", *rest),
        (8, words(700, 20) + " " + ITEM, "en", "c", *rest),
    ]
    return spark.createDataFrame(rows, SCHEMA)


def ids(df):
    return sorted((r.doc_id is None, r.doc_id or 0) for r in df.collect())


def expected(*values):
    return sorted((v is None, v or 0) for v in values)


def test_rows_without_enough_words_or_with_repeats_fail(odd):
    kept = repetition.without_repetitive(odd)
    assert kept.columns == odd.columns
    assert ids(kept) == expected(1, 1, 2, None, 6, 8)


def test_one_row_of_equal_texts_stays_and_null_texts_are_alone(odd):
    kept = near_duplicates.without_duplicates(odd)
    assert kept.columns == odd.columns
    assert ids(kept) == expected(1, 3, None, None, 4, 5, 6, 7, 8)


@pytest.mark.parametrize("n", range(1, 6))
def test_a_batch_of_few_words_has_one_shingle(n):
    text, shingle = near_duplicates.shingles(pa.array([None, words(0, n), ""]), 5)
    assert text.tolist() == [1] and len(shingle) == 1


def test_only_the_leaky_row_goes(spark, odd):
    benchmark = spark.createDataFrame([(9, ITEM.upper()), (10, None), (11, "short")], "item_id long, text string")
    kept = decontamination.without_leaks(odd, benchmark)
    assert kept.columns == odd.columns
    assert ids(kept) == expected(1, 1, 2, 3, None, None, 4, 5, 6, 7)


def test_mix_takes_every_row_twice_at_the_cap(odd):
    taken = mixing.mixed(odd, weights=(1,), volume=2.0)
    assert taken.columns == odd.columns
    with_words = [1, 1, 2, 6, 7, 8, None]
    assert [x for x in ids(taken) if x in expected(*with_words)] == sorted(2 * [(v is None, v or 0) for v in with_words] + 1 * [(True, 0)] * (ids(taken).count((True, 0)) - 2))


def test_shards_hold_each_row_once(odd, tmp_path):
    written = sharding.write_shards(odd, str(tmp_path / "shards"), 3, bucket_bytes=1000)
    assert written.columns == [*odd.columns, "shard_", "slot_"]
    assert ids(written) == ids(odd)
    slots: dict[int, list[int]] = {}
    for r in written.collect():
        slots.setdefault(r.shard_, []).append(r.slot_)
    assert sorted(map(len, slots.values())) == [3, 4, 4]
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_secrets_passages_and_licences_give_a_row_for_each_row(odd):
    found = secrets.scan(odd)
    assert found.count() == 11 and found.where("size(secrets) > 0").count() == 0
    kept = {(r.row.doc_id, r.n_bytes): sum(s.end - s.start for s in r.spans) for r in repeated_passages.without_repeats(odd, ["doc_id"]).collect()}
    size = len(words(0, 40))
    assert (kept[1, size], kept[2, size], kept[3, 0], kept[4, 0]) == (0, size, 0, 0)
    assert licences.scan(odd.withColumnRenamed("lang", "path"), ["doc_id"]).where("licence IS NULL").count() == 11


def test_empty_tables_give_empty_results(spark, odd, tmp_path):
    none = odd.limit(0)
    benchmark = spark.createDataFrame([], "item_id long, text string")
    results = [
        repetition.without_repetitive(none),
        near_duplicates.without_duplicates(none),
        decontamination.without_leaks(none, benchmark),
        mixing.mixed(none, weights=(3, 1, 2), volume=1.5),
        sharding.shuffled(none, 4),
        secrets.scan(none),
        repeated_passages.without_repeats(none, ["doc_id"]),
        licences.scan(none.withColumnRenamed("lang", "path"), ["doc_id"]),
    ]
    assert [r.count() for r in results] == [0] * len(results)
    warc.write_archives(warc.resolved(warc.captures(spark.createDataFrame([], "page_id long, url string, html string"))), str(tmp_path / "w"))
    assert warc.read_archives(spark, str(tmp_path / "w")).count() == 0
