"""The place-name tagger: what it learns, and its accuracy on names it has not seen."""

from __future__ import annotations

from pyspark.sql import functions as F

from geosift.functions.text import normalize_unicode
from geosift.functions.vocab import load_vocab
from geosift.operators import place_names as N
from geosift.operators.places import extract_place_name, place_name_keywords

from conftest import data_dir

#: Made-up keys and addresses.
KEYS = ["Menara Ria Satu, Jalan 1", "Hotel Laut Biru, Lorong 2", "Plaza Timur Jaya", "KLINIK SINAR DUA Jalan 3", None, "", "Jalan 4"]


def test_names_and_street_words_come_from_the_keys(spark):
    keys = spark.createDataFrame([(k,) for k in KEYS], "key string")
    assert N.street_words(keys) == ["jalan", "lorong"]
    names = {r.name for r in N.known_names(keys, N.street_words(keys)).collect()}
    assert names == {"menara ria satu", "hotel laut biru", "plaza timur jaya", "klinik sinar dua"}


def test_labels_and_tags(spark):
    names = ["Ria Satu", "Laut Biru", "Timur Jaya", "Sinar Dua"]
    kinds = ["Menara", "Hotel", "Plaza", "Klinik"]
    keys = spark.createDataFrame([(f"{kind} {name}, Jalan {i}",) for i, name in enumerate(names) for kind in kinds], "key string")
    rows = [(f"No {i}, {kind} {name}, Jalan {i}, 43000 Kajang",) for i in range(9) for name in names for kind in kinds]
    rows += [(f"Lot {i} tepi sungai",) for i in range(20)] + [(None,), ("",)]
    history = spark.createDataFrame(rows, "address string")
    tagger = N.learn_names(history, keys)
    assert tagger.name("No 77, Hotel Bukit Hijau, Jalan 9, 43000 Kajang") == "Hotel Bukit Hijau"
    assert tagger.name("NO 5 HOTEL SINAR BIRU JALAN 5") == "HOTEL SINAR BIRU"
    assert (tagger.name("Lot 12 tepi sungai"), tagger.name(""), tagger.name(" , ")) == ("", "", "")
    found = spark.createDataFrame([("no 1, KLINIK ünal dua, jalan 2",), (None,)], "a string").select(N.tagged_name("a", tagger)).collect()
    assert [r[0] for r in found] == ["Klinik Ünal Dua", ""]


def test_held_out_names_are_found_more_often_than_by_keywords(spark):
    """A fifth of the known names is kept from training. The share of addresses with one of these
    whose name is found exactly is compared with that of the keyword rule."""
    d = data_dir("sf0.01")
    history = spark.read.parquet(f"{d}/geo_history.parquet")
    keys = spark.read.parquet(f"{d}/gazetteer.parquet").select("key").unionAll(spark.read.parquet(f"{d}/geo_nodes.parquet").select("key"))
    names = N.known_names(keys, N.street_words(keys))
    held = F.xxhash64("name") % 5 == 0
    tagger = N.train(N.labelled(history, names.where(~held)))
    tests = N.labelled(history, names.where(held)).where("n > 0")
    vocab = load_vocab(spark.read.parquet(f"{d}/match_vocab.parquet"))
    keywords = place_name_keywords(vocab.grouped("place_types"), vocab.terms("building_a"))
    true = F.array_join(F.slice(F.split(normalize_unicode("address"), " "), F.col("at") + 1, F.col("n")), " ")
    hits = [F.avg((normalize_unicode(c) == true).cast("int")) for c in (N.tagged_name("address", tagger), extract_place_name("address", keywords))]
    by_tagger, by_keywords = tests.select(*hits).first()
    assert by_tagger > 0.95 and by_tagger > by_keywords
