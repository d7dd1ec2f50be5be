"""Corpus operators against plain versions that compare everything with everything."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from geosift.llm import decontamination, licences, main_text, mixing, near_duplicates, repeated_passages, repetition, secrets, warc
from geosift.llm.html_blocks import blocks
from geosift.llm.minimum_cut import source_side

from conftest import data_dir

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def test_repetition_counts():
    rng = random.Random(1)
    texts = [" ".join(rng.choice(["a", "b", "é", "c|d", "\n", "x\ny"]) for _ in range(rng.randint(0, 80))) for _ in range(200)]
    for text, got in zip(texts, repetition.measure(pa.array(texts), repetition.Rules()).to_pylist()):
        found = WORD.findall(text)
        times = Counter(tuple(found[i : i + 5]) for i in range(len(found) - 4))
        repeated = {i + k for i in range(len(found) - 4) if times[tuple(found[i : i + 5])] > 1 for k in range(5)}
        lines = [line for line in text.split("\n") if WORD.search(line)]
        assert (got["n_words"], got["word_chars"], got["n_repeat_words"]) == (len(found), sum(map(len, found)), len(repeated))
        assert (got["n_dup_lines"], got["n_symbols"]) == (len(lines) - len(set(lines)), text.count("|"))


@pytest.mark.parametrize("most_runs", [20_000, 2])
def test_repeated_passages(spark, most_runs):
    rng = random.Random(2)
    shared = ["".join(rng.choice("ab é") for _ in range(rng.randint(90, 260))) for _ in range(4)]
    noise = lambda: "".join(rng.choice("xyz") for _ in range(rng.randint(0, 80)))
    rows = [(i, noise() + rng.choice(shared) + noise()) for i in range(80)] + [(90, "=" * 700), (91, "=" * 300)]
    rows += rows[:3]  # repeated as a whole
    rng.shuffle(rows)
    seen, want = set(), {}
    for number, text in sorted(set(rows)):
        data = text.encode()
        gone = np.zeros(len(data), bool)
        for at in range(len(data) - 99):
            gone[at : at + 100] |= data[at : at + 100] in seen
            seen.add(data[at : at + 100])
        want[number] = np.frombuffer(data, np.uint8)[~gone].tobytes()
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
    found = repeated_passages.without_repeats(docs, ["doc_id"], most_runs=most_runs).collect()
    assert {r.row.doc_id: bytes(r.kept) for r in found} == want


def test_near_duplicates(spark):
    rng = random.Random(3)
    base = [f"w{i}" for i in range(150)]
    texts = []
    for i in range(60):  # copies with a few changed words, and texts of their own
        copy = base.copy() if i % 3 else [f"t{i}-{k}" for k in range(50)]
        for _ in range(rng.randint(0, 4)):
            copy[rng.randrange(len(copy))] = "new"
        texts.append(copy)
    sets = [{tuple(t[k : k + 5]) for k in range(len(t) - 4)} for t in texts]
    label = list(range(len(texts)))
    for _ in texts:
        for a in range(len(texts)):
            for b in range(a):
                if len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b]):
                    label[a] = label[b] = min(label[a], label[b])
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    assert {r.id: r.class_id for r in near_duplicates.classes(docs).collect()} == dict(enumerate(label))


def test_near_duplicates_with_repeated_titles_of_their_own(spark):
    rows = []
    for i in range(60):  # pairs of similarity 0.83; all they do not share is repeated 20 times
        body = [f"b{i // 2}-{k}" for k in range(100)]
        rows.append((i, " ".join([f"t{i}-{k}" for k in range(6)] * 20 + body)))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert {r.id: r.class_id for r in near_duplicates.classes(docs).collect()} == {i: i // 2 * 2 for i in range(60)}


def test_no_link_inside_a_bucket_is_lost(spark):
    rng = np.random.default_rng(6)
    bases = [rng.integers(0, 1 << 31, 60) for _ in range(12)]
    bases += [np.append(b[:50], rng.integers(0, 1 << 31, 10)) for b in bases]  # close, but not similar
    sets = [np.unique(np.append(rng.permutation(b)[: rng.integers(50, 61)], rng.integers(0, 1 << 31, rng.integers(0, 6)))) for b in bases for _ in range(6)]
    label = list(range(len(sets)))
    for _ in sets:
        for a in range(len(sets)):
            for b in range(a):
                if len(np.intersect1d(sets[a], sets[b])) >= 0.8 * len(np.union1d(sets[a], sets[b])):
                    label[a] = label[b] = min(label[a], label[b])
    rows = []
    for i, found in enumerate(sets):  # all in one bucket
        parity = near_duplicates.parities(np.zeros(len(found), np.int64), found, 1)[0].view(np.int64)
        rows.append((i, len(found), [1], found.tolist(), parity.tolist()))
    texts = spark.createDataFrame(rows, "node long, n int, bands array<long>, shingles array<int>, parity array<long>")
    got = {r.node: r.label for r in near_duplicates.links(texts, 0.8).collect()}
    assert [got.get(i, i) for i in range(len(sets))] == label


def test_leaks_by_full_alignment():
    rng = random.Random(4)
    draw = lambda n: "".join(rng.choice("abcé d") for _ in range(n))
    item = "q" + draw(90) + "q"
    items = decontamination.Items([7], [item], 0.1)
    texts = []
    for _ in range(40):
        copy = list(item)
        for _ in range(rng.randint(0, 14)):
            copy[rng.randrange(len(copy))] = rng.choice(["", "x", "xy"])
        texts.append(draw(30) + "".join(copy) + draw(30))
    for text, got in zip(texts, decontamination.leaks(pa.array(texts), items)):
        data, row = text.encode(), [0] * (len(text.encode()) + 1)
        for i, c in enumerate(item.encode(), 1):
            new = [i]
            for j, d in enumerate(data, 1):
                new.append(min(row[j - 1] + (c != d), row[j] + 1, new[-1] + 1))
            row = new
        assert got == ([(7, min(row))] if min(row) <= items.edits[0] else [])


def test_minimum_cut():
    rng = random.Random(5)
    for _ in range(300):
        n = rng.randint(1, 6)
        leaning = [rng.randint(-6, 6) for _ in range(n)]
        edges = [(a, b, rng.randint(0, 5)) for a in range(n) for b in range(a) if rng.random() < 0.5]

        def cost(side):
            return sum(abs(x) for x, s in zip(leaning, side) if x and s != (x > 0)) + sum(c for a, b, c in edges if side[a] != side[b])

        assert cost(source_side(leaning, edges)) == min(cost([m >> i & 1 == 1 for i in range(n)]) for m in range(1 << n))


def test_page_without_what_surrounds_the_article():
    page = """<body><header><p>Site</p></header><div class="cookie-notice">We use cookies.</div><nav><ul><li><a href="/">Home</a></ul></nav>
    <main><h1>Tea &amp; time</h1><p>One  line<br>more<p>Two <b>bold</b>.<script>var a = "<p>x</p>";</script><form><p>Mail?</p></form>
    <section id="comments"><p>First!</p></section></main><aside>Other news.</aside><footer>&copy; us</footer></body>"""
    found = main_text.main_blocks(blocks(page), [0.0] * 7)
    assert [b.text for b in found] == ["Tea & time", "One line more", "Two bold."]


PROSE = [f"Paragraph {i} tells at some length how the old harbour was built, who paid for it, and why the town still argues about its walls." for i in range(4)]


@pytest.fixture(scope="module")
def fitted(spark):
    """Weights as a job gets them: fitted on stored pages that share one template."""
    return main_text.fit(spark.read.parquet(data_dir("sf0.01") + "/pages.parquet"))


@pytest.fixture(params=["usual", "fitted"])
def weights(request):
    return main_text.USUAL if request.param == "usual" else request.getfixturevalue("fitted")


@pytest.mark.parametrize("element", ["p", "div"])
@pytest.mark.parametrize("wrapper", ["story", "elementor-widget-container", "content with-sidebar"])
def test_article_in_a_wrapper_with_a_misleading_name(weights, wrapper, element):
    text = "".join(f"<{element}>{p}</{element}>" for p in PROSE)
    page = f"""<nav><a href="/">Home</a></nav><div class="{wrapper}"><h2>The harbour</h2>{text}</div><footer>Imprint</footer>"""
    found = main_text.main_blocks(blocks(page), weights)
    assert [b.text for b in found] == ["The harbour", *PROSE]


def test_links_without_a_telling_name_inside_the_article(weights):
    links = "".join(f'<li><a href="/{i}">Ten cheap offers {i}</a></li>' for i in range(4))
    page = f"<article><p>{PROSE[0]}</p><p>{PROSE[1]}</p><ul>{links}</ul><p>{PROSE[2]}</p></article>"
    found = main_text.main_blocks(blocks(page), weights)
    assert [b.text for b in found] == PROSE[:3]


def test_short_items_leak_only_as_whole_words(spark):
    benchmark = spark.createDataFrame([(1, "Who built it?"), (2, "art"), (3, " "), (4, None), (5, "ART")], "item_id long, text string")
    texts = ["So, who\tbuilt IT?", "who built its walls", "smart part", "an art.", "art", "éart", None, ""]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.row.doc_id: [leak.item_id for leak in r.leaks] for r in decontamination.searched(docs, benchmark).collect()}
    assert found == {0: [1], 1: [], 2: [], 3: [2, 5], 4: [2, 5], 5: [], 6: [], 7: []}


def test_archives_keep_each_large_payload_once(spark, tmp_path):
    long = "é\r\n\r\nWARC/1.1\r\n" * 200
    rows = [(1, "u 1", long), (2, "u2", long), (3, None, long), (4, "u4", "short"), (5, "u5", "short"), (6, "u6", None)]
    records = warc.resolved(warc.captures(spark.createDataFrame(rows, "page_id long, url string, html string")))
    warc.write_archives(records, str(tmp_path / "warc"))
    found = {int(r.id): (r.record_type, r.refers_to, bytes(r.payload).decode()) for r in warc.read_archives(spark, str(tmp_path / "warc")).collect()}
    assert found == {
        1: ("revisit", "3", ""), 2: ("revisit", "3", ""), 3: ("response", None, long),
        4: ("response", None, "short"), 5: ("response", None, "short"), 6: ("response", None, ""),
    }


def test_secret_places_and_owners(spark):
    # Made-up credentials.
    shared, own = "0123456789abcdef01234567", "AKIA" + "Q7" * 8
    rows = [(i, f'é token = "{shared}" x', f"owner{i}") for i in range(4)] + [(9, f"{own} password: abc, Secret=abcdef", "owner9")]
    found = {r.key: [(s.kind, s.start, s.end, s.live) for s in r.secrets] for r in secrets.scan(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()}
    assert found[0] == [("assign", 2, 35, False), ("hex", 11, 35, False)]
    assert found[9] == [("access", 0, 20, True), ("assign", 36, 49, True)]


def test_targets_share_the_volume_up_to_the_cap(spark):
    sizes = spark.createDataFrame([("a", 10), ("b", 100), ("c", 100), (None, 0)], "source string, source_size long")
    got = {r.source: r.target for r in mixing.source_targets(sizes, (3, 1, 2), 1.5, 2.0).collect()}
    assert got == pytest.approx({"a": 20.0, "b": 295 / 3, "c": 590 / 3, None: 0.0})


def test_licences_come_from_the_file_or_the_nearest_folder(spark):
    rows = [("LICENSE", "Released under the MIT License."), ("a/LICENSE.txt", "Licensed under the Apache License, Version 2.0."), ("a/b/c.py", "x = 1"), ("ab/c.py", ""), ("a/d.py", "# Released under the MIT License.")]
    found = licences.scan(spark.createDataFrame(rows, "path string, text string"), ["path"]).collect()
    assert {r.row.path: (r.licence, r.folder) for r in found} == {
        "LICENSE": ("MIT", None), "a/LICENSE.txt": ("Apache-2.0", None), "a/b/c.py": ("Apache-2.0", "a"), "ab/c.py": ("MIT", ""), "a/d.py": ("MIT", None),
    }


def test_wrapped_notices_and_whole_licence_files(spark):
    full = lambda name: max((t for n, t in licences.known_texts() if n == name), key=len)
    header = lambda start: next(t for _, t in licences.known_texts() if t.startswith(start))
    gnu = next(t for n, t in licences.known_texts() if n == "GPL-3.0" and t.startswith("This program is free"))
    hashed = lambda t: "".join(f"# {line}\n" for line in t.splitlines())
    rows = [
        ("a/LICENSE", "BSD 3-Clause License\n\n" + full("BSD-3-Clause")), ("a/x.py", "x = 1"),
        ("b/LICENSE", full("BSD-2-Clause")), ("b/x.c", "/*\n * Tea timer\n *\n" + gnu + "\n */\nint x;"),
        ("b/y.py", "#!/bin/python\n" + hashed(header("Licensed under the Apache License, Version 2.0 (the")) + "\nimport os"),
        ("b/z.py", hashed(full("BSD-3-Clause")) + "\n# Boils water.\nx = 1"), ("c/COPYING", full("GPL-3.0")), ("c/x.py", "# The kettle of the house and what it is for."),
    ]
    found = licences.scan(spark.createDataFrame(rows, "path string, text string"), ["path"]).collect()
    assert {r.row.path: r.licence for r in found} == {
        "a/LICENSE": "BSD-3-Clause", "a/x.py": "BSD-3-Clause", "b/LICENSE": "BSD-2-Clause", "b/x.c": "GPL-3.0",
        "b/y.py": "Apache-2.0", "b/z.py": "BSD-3-Clause", "c/COPYING": "GPL-3.0", "c/x.py": "GPL-3.0",
    }
