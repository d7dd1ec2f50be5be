"""Sources and sinks: round trips, hand-written pages and files, and brute-force parsing."""

from __future__ import annotations

import csv
import io
import os
import random
import tempfile

import pytest
from pyspark.sql import functions as F

import brute as B
from geosift.plans.common import publish_matches
from geosift.plans import files
from geosift.sources.csv import csv_parse_bodies, csv_scan
from geosift.sources.csv_ranges import csv_records, csv_table
from geosift.sources.html import html_postcode_directory, html_tables, parse_list_items, parse_tables
from geosift.sources.sinks import csv_sink, parquet_export, postcode_layout, postcode_rows, read_csv_text, read_export
from geosift.sources.versions import latest_version, new_version

# Page fragments below are made up for the tests.
PAGE = """<html><body>
<table><tr><th>Place</th><th colspan="2">Postcode &amp; LL</th></tr>
<tr><td rowspan="2"><b>Menara Ria</b></td><td>43000</td><td>3.1,101.2</td></tr>
<tr><td>43001</td><td>3.2,101.3</td></tr></table>
<p>between</p>
<table><tr><td>one</td><td> two </td>
<tr><td>three &lt;3&gt;</td></tr>
"""

DIRECTORY = """<ul class="nav"><li>Home, page</li></ul>
<ul class="list-unstyled big"><li>Bandar Baru, Bangi, 43650</li><li> No comma here </li>
<li><a href="#">Jalan 1, Kajang ,</a></li><li>Taman &amp; Desa, 58100</li></ul>"""


def test_tables_follow_spans_entities_and_unclosed_tables():
    tables = parse_tables(PAGE)
    assert tables[0] == [
        (True, ["Place", "Postcode & LL", "Postcode & LL"]),
        (False, ["Menara Ria", "43000", "3.1,101.2"]),
        (False, ["Menara Ria", "43001", "3.2,101.3"]),
    ]
    assert tables[1] == [(False, ["one", "two"]), (False, ["three <3>"])]
    assert parse_tables("<p>no tables</p>") == []


def test_directory_items_only_from_unstyled_lists():
    assert parse_list_items(DIRECTORY) == ["Bandar Baru, Bangi, 43650", "No comma here", "Jalan 1, Kajang ,", "Taman & Desa, 58100"]


def test_directory_split_at_last_comma(spark):
    pages = spark.createDataFrame([(7, DIRECTORY), (8, "<p>none</p>")], "page_id long, html string")
    rows = [tuple(r) for r in html_postcode_directory(pages).orderBy("item_no").collect()]
    assert rows == [(7, 1, "Bandar Baru, Bangi", "43650"), (7, 2, "Jalan 1, Kajang", ""), (7, 3, "Taman & Desa", "58100")]


def test_html_tables_numbering(spark):
    pages = spark.createDataFrame([(1, PAGE), (2, "<p>x</p>")], "page_id long, html string")
    rows = html_tables(pages).orderBy("page_id", "table_no", "row_no").collect()
    assert [(r.page_id, r.table_no, r.row_no, r.is_header) for r in rows] == [
        (1, 1, 1, True), (1, 1, 2, False), (1, 1, 3, False), (1, 2, 1, False), (1, 2, 2, False)
    ]


@pytest.mark.parametrize("folder", ["small", "odd"])
def test_html_table_extract_on_pages(spark, folder, request):
    d = request.getfixturevalue(folder)
    got = files.html_table_extract(spark, d).collect()
    want = []
    for p in B.load(d, "web_pages"):
        for t, rows in enumerate([t for t in parse_tables(p["html"]) if t], start=1):
            want += [(p["page_id"], t, i, h, c) for i, (h, c) in enumerate(rows, start=1)]
    assert sorted((r.page_id, r.table_no, r.row_no, r.is_header, list(r.cells)) for r in got) == sorted(want)


def _decode(body: bytes) -> str:
    try:
        return body.decode("utf-8")
    except UnicodeDecodeError:
        return bytes(body).decode("cp1252", errors="replace")


@pytest.mark.parametrize("folder", ["small", "odd"])
def test_csv_scan_fallback_matches_csv_module(spark, folder, request):
    d = request.getfixturevalue(folder)
    want = []
    for f in B.load(d, "csv_files"):
        text = _decode(f["body"])
        reader = csv.reader(io.StringIO(text, newline=""))
        header = [h.strip() for h in next(reader)]
        n = 0
        for rec in reader:
            if not rec:
                continue
            n += 1
            row = dict(zip(header, rec))
            want.append((f["file_id"], n, *(row.get(k, "").replace("\u00a0", " ") for k in ("Address", "Contact", "Notes"))))
    got = [tuple(r) for r in files.csv_scan_fallback(spark, d).collect()]
    assert sorted(got) == sorted(want)


def test_csv_bodies_decode_windows_1252(spark):
    # Made-up file bodies: one valid UTF-8, one windows-1252 with bytes outside ASCII.
    utf8 = 'Address,Contact,Notes\r\n"No 1, Café ‘A’",012,"say ""hi""\nthere"\r\n'.encode("utf-8")
    cp = 'Address ,Contact,Notes\r\n"No 2, Café ‘B’",013,\r\n\r\n'.encode("cp1252")
    df = spark.createDataFrame([(1, bytearray(utf8)), (2, bytearray(cp))], "file_id long, body binary")
    rows = [tuple(r) for r in csv_parse_bodies(df, {"Address": "address", "Contact": "contact", "Notes": "notes"}).orderBy("file_id").collect()]
    assert rows == [(1, 1, "No 1, Café ‘A’", "012", 'say "hi"\nthere'), (2, 1, "No 2, Café ‘B’", "013", "")]


def test_csv_sink_round_trip(spark):
    df = spark.createDataFrame(
        [("1", 'a "q", b\nline2', None, ""), ("2", "plain", "x", "y")], "row_id string, a string, b string, c string"
    )
    path = os.path.join(tempfile.mkdtemp(prefix="geosift-csv-"), "out")
    csv_sink(df, path)
    back = sorted(tuple(r) for r in read_csv_text(spark, path).collect())
    assert back == [("1", 'a "q", b\nline2', "", ""), ("2", "plain", "x", "y")]


def test_csv_sink_job_round_trip(spark, small):
    want = B.jaccard_history(small)
    inputs = {r["row_id"]: r for r in B.load(small, "geo_inputs")}
    got = files.csv_sink_round_trip(spark, small).collect()
    assert len(got) == len(inputs)
    for r in got:
        src, res = inputs[int(r["row_id"])], want[int(r["row_id"])]
        assert r["full_address"] == (src["full_address"] or "") and r["postcode"] == (src["postcode"] or "")
        assert (r["ll"], r["matched_key"], float(r["score"])) == res


def test_csv_scan_with_fixed_names(spark):
    folder = tempfile.mkdtemp(prefix="geosift-scan-")
    with open(os.path.join(folder, "a.csv"), "w", newline="") as fh:
        fh.write('x,y\r\n1,"p, q"\r\n,\r\n"multi\nline",z\r\n')
    rows = [tuple(r) for r in csv_scan(spark, folder, ["first", "second"]).orderBy("ord").collect()]
    assert rows == [(1, "1", "p, q"), (2, "", ""), (3, "multi\nline", "z")]
    with pytest.raises(ValueError):
        csv_scan(spark, folder, ["only"])


def test_history_year_export_replaces_earlier_runs(spark, small):
    def key(t):
        return tuple("" if v is None else str(v) for v in t)

    want = sorted(((r["postcode"], r["ll"], r["split"], r["data_date"]) for r in B.load(small, "geo_history") if 202501 <= r["data_date"] <= 202512), key=key)
    first = files.history_year_export(spark, small).collect()
    second = files.history_year_export(spark, small).collect()
    assert sorted((tuple(r) for r in first), key=key) == want
    assert sorted((tuple(r) for r in second), key=key) == want


def test_history_postcode_layout_is_bucketed_and_kept(spark, small):
    name = "history_layout_test"
    got = files.history_postcode_layout(spark, small, name)
    cols = ["ord", "address", "postcode", "ll", "data_date", "split"]
    want = sorted(tuple(r[c] for c in cols) for r in B.load(small, "geo_history"))
    assert sorted(tuple(r) for r in got.select(*cols).collect()) == want
    detail = " ".join(str(r) for r in spark.sql(f"DESCRIBE TABLE EXTENDED {name}").collect())
    assert "postcode" in detail and "Bucket" in detail
    again = files.history_postcode_layout(spark, small, name)
    assert again.count() == len(want)


def test_place_file_enrichment_columns(spark, small):
    rows = files.place_file_enrichment(spark, small).collect()
    assert rows and all(r.place_type for r in rows)
    assert all(len(r.postcode_extracted) in (0, 5) for r in rows)


def test_extract_place_name_title_cases_runs(spark):
    from geosift.operators.places import extract_place_name

    df = spark.createDataFrame([("no 1, 7-eleven kedai ali, kajang",), (None,), ("lot 5 tepi sungai",)], "a string")
    got = [r[0] for r in df.select(extract_place_name(F.col("a"), ["kedai"])).collect()]
    assert got == ["7-Eleven Kedai Ali", "", ""]


def test_the_building_is_the_name_and_not_the_street(spark):
    from geosift.operators.places import extract_place_name, place_name_keywords

    keywords = place_name_keywords([("Street", ["jalan", "lot"]), ("Tower", ["menara"])], ["plaza"])
    df = spark.createDataFrame([("No 5 Jalan Satu, Menara Ria",)], "a string")
    assert df.select(extract_place_name("a", keywords)).first()[0] == "Menara Ria"


def test_csv_fallback_reads_a_folder(spark):
    # Made-up landed files: one UTF-8, one windows-1252.
    folder = tempfile.mkdtemp(prefix="geosift-landed-")
    with open(os.path.join(folder, "a.csv"), "wb") as fh:
        fh.write('Address,Contact,Notes\r\n"Kedai ‘Ali’",1,\r\n'.encode("utf-8"))
    with open(os.path.join(folder, "b.csv"), "wb") as fh:
        fh.write('Address,Contact,Notes\r\n"Café Ria",2,x\r\n'.encode("cp1252"))
    rows = csv_table(spark, folder, {"Address": "address", "Contact": "contact", "Notes": "notes"}).collect()
    assert sorted((os.path.basename(r.file), *r[1:]) for r in rows) == [("a.csv", 1, "Kedai ‘Ali’", "1", ""), ("b.csv", 1, "Café Ria", "2", "x")]


def test_caller_model_runs_on_executors(spark):
    from geosift.operators.places import extract_place_name_with

    def _stub_model(text: str) -> str:
        """A stand-in for an entity model: the first capitalised word, or ""."""
        return next((w for w in text.split() if w[:1].isupper()), "")

    df = spark.createDataFrame([(1, "no 5 Menara Ria"), (2, None), (3, "lot 1 tepi")], "row_id long, a string")
    got = sorted(tuple(r) for r in extract_place_name_with(df, "a", _stub_model).collect())
    assert got == [(1, "no 5 Menara Ria", "Menara"), (2, None, ""), (3, "lot 1 tepi", "")]


def test_postcode_layout_reuses_a_stored_folder(spark, small):
    history = spark.read.parquet(f"{small}/geo_history.parquet").select("ord", "address", "postcode")
    path = os.path.join(tempfile.mkdtemp(prefix="geosift-layout-"), "store")
    assert postcode_layout(spark, history, "layout_first", path, buckets=4) is True
    spark.sql("DROP TABLE layout_first")
    assert postcode_layout(spark, history, "layout_again", path, buckets=4) is False
    assert spark.table("layout_again").count() == history.count()
    detail = " ".join(str(r) for r in spark.sql("DESCRIBE TABLE EXTENDED layout_again").collect())
    assert "Bucket" in detail


def test_a_postcode_lookup_reads_one_bucket(spark, capsys):
    rows = [(1, " 43000 "), (2, "43000"), (3, "50000"), (4, None)]
    path = os.path.join(tempfile.mkdtemp(prefix="geosift-lookup-"), "store")
    postcode_layout(spark, spark.createDataFrame(rows, "ord long, postcode string"), "layout_lookup", path, buckets=4)
    assert sorted(tuple(r) for r in postcode_rows(spark, "layout_lookup", "43000").collect()) == rows[:2]
    # Spark shows the buckets it selects only if it does not choose the kind of scan itself.
    choice = "spark.sql.sources.bucketing.autoBucketedScan.enabled"
    spark.conf.set(choice, "false")
    postcode_rows(spark, "layout_lookup", "43000").explain("formatted")
    spark.conf.unset(choice)
    assert "SelectedBucketsCount: 1 out of 4" in capsys.readouterr().out


def test_a_broken_write_is_never_read(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="geosift-versions-"), "export")
    rows = spark.createDataFrame([(1, 202501)], "ord long, data_date int")
    _, first = parquet_export(rows, path)
    rows.write.parquet(new_version(path))  # broke off before it was published
    assert latest_version(spark, path) == first
    n, second = parquet_export(rows.unionAll(rows), path)
    assert n == 2 and latest_version(spark, path) == second != first


def test_short_row_under_a_rowspan_wide_spans_and_table_numbers(spark):
    page = (
        "<table></table><table><tr><td>a</td><td>b</td><td rowspan=2>c</td></tr><tr><td>d</td></tr><tr><td>e</td></tr></table>"
        "<table><tr><td colspan=1500>w</td></tr></table>"
    )
    rows = html_tables(spark.createDataFrame([(1, page)], "page_id long, html string")).collect()
    assert [(r.table_no, r.row_no, r.cells) for r in rows[:3]] == [(2, 1, ["a", "b", "c"]), (2, 2, ["d", "", "c"]), (2, 3, ["e"])]
    assert (rows[3].table_no, len(rows[3].cells)) == (3, 1500)


def test_byte_order_mark_is_not_part_of_the_first_column(spark):
    files = spark.createDataFrame([(1, bytearray("﻿Address,Notes\r\nNo 5,x\r\n".encode()))], "file_id long, body binary")
    (row,) = csv_parse_bodies(files, {"Address": "address", "Notes": "notes"}).collect()
    assert (row.address, row.notes) == ("No 5", "x")


def test_published_matches_keep_padding_quotes_and_line_breaks(spark, tmp_path):
    # Made-up addresses with characters that CSV has to quote.
    texts = ["  padded  ", 'say "hi", twice', "two\nlines", "back\\slash"]
    inputs = spark.createDataFrame(list(enumerate(texts)), "row_id long, full_address string")
    winners = spark.createDataFrame([(0, "1,2", "k", 90.0)], "row_id long, ll string, matched_key string, score double")
    publish_matches(spark, inputs, winners, "t", out_dir=str(tmp_path / "out"))
    back = read_csv_text(spark, str(tmp_path / "out"))
    assert sorted(r.full_address for r in back.collect()) == sorted(texts)


@pytest.fixture(scope="module")
def made_up_csv():
    """Made-up records with every kind of separator inside quoted fields, and one very long field."""
    rng = random.Random(6)
    pieces = ["x", '"', "\n", "\r\n", ",", "é", " ", '""', "long text "]
    text = io.StringIO()
    writer = csv.writer(text, lineterminator="\r\n")
    writer.writerow(["a", " b ", "c"])
    for i in range(400):
        writer.writerow(["".join(rng.choice(pieces) for _ in range(rng.randint(0, 12))) if rng.random() < 0.7 else str(i) for _ in range(3)])
    writer.writerow(["", "\n" * 900 + '"' * 100_000, "last"])
    return text.getvalue()


@pytest.mark.parametrize("range_bytes", [4000, 1 << 27])
def test_one_file_is_read_by_many_tasks_as_by_the_csv_module(spark, made_up_csv, tmp_path, range_bytes):
    (tmp_path / "one.csv").write_bytes(made_up_csv.encode())
    want = [r for r in csv.reader(io.StringIO(made_up_csv, newline="")) if r]
    settings = {"spark.sql.files.maxPartitionBytes": range_bytes, "spark.sql.files.openCostInBytes": 0}
    before = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        lines = spark.read.text(str(tmp_path))
        assert lines.rdd.getNumPartitions() > 10 or range_bytes > 4000
        got = csv_records(spark, str(tmp_path)).orderBy("number").collect()
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    assert [(r.number, r.fields) for r in got] == list(enumerate(want))


def test_bodies_with_long_quoted_and_empty_first_fields(spark, made_up_csv):
    files_ = spark.createDataFrame([(1, bytearray(made_up_csv.encode()))], "file_id long, body binary")
    got = csv_parse_bodies(files_, {"a": "x", "b": "y", "c": "z"}).orderBy("row_no").collect()
    want = [r for r in csv.reader(io.StringIO(made_up_csv, newline="")) if r][1:]
    assert [[r.x, r.y, r.z] for r in got] == want


def test_the_newest_export_counts(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="geosift-export-"), "history")
    rows = spark.createDataFrame([(1, 202501), (2, 202502)], "ord long, data_date int")
    assert read_export(spark, path) is None
    parquet_export(rows, path)
    parquet_export(rows.where("ord = 2"), path)
    assert [tuple(r) for r in read_export(spark, path).select("ord", "data_date").collect()] == [(2, 202502)]
