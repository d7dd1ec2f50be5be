"""Removal of every passage that also occurs earlier in the corpus.

A byte goes if a string of `length` bytes around it also starts earlier: in a row with a smaller
id, or further up in the same text. Only the first copy stays.

A suffix array of the whole corpus would need every suffix in one order. Here each window of
`length` bytes gets a key, the smallest hash of the short strings in it, so equal windows have
equal keys, and neighbouring windows mostly share one. A run of windows with one key is a row of
32 bytes. Grouped by key, most runs have no partner, and most others are equal to an earlier run
as a whole. Only where runs of one key differ is their text compared, by suffix order and
longest previous factors within the key."""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from hashlib import blake2b

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from geosift.llm import tables
from geosift.llm.batches import eights, mixed, steps, utf8
from geosift.llm.suffixes import started_earlier

#: Bytes of the strings whose smallest hash is a window's key.
GRAM = 24
#: A run's place is its row's tag, the start in the text, and the number of windows less one.
TAG_SHIFT, START_SHIFT, MOST_WINDOWS = 39, 7, 128
#: Content hash of a run that is known to be covered before any shuffle.
COVERED = -1
#: Different runs of one key whose text is compared in one place. More are dealt out by window.
MOST_RUNS = 20_000
#: Text bytes whose windows are hashed at a time. A longer text is worked on alone.
HASHED_BYTES = 1 << 20
#: Bytes of run text that are put into suffix order at a time, when the keys are small.
COMPARED_BYTES = 1 << 20
SPANS = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))


@cache
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd number modulo 2**64 and of its inverse."""
    base = 0x2545F4914F6CDD1D
    return tuple(np.cumprod(np.append(np.uint64(1), np.full(n - 1, b, np.uint64))) for b in (base, pow(base, -1, 1 << 64)))


def window_runs(data: np.ndarray, starts: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Runs of windows with the same key: key, content hash, text, start in the data, windows.

    `starts` are the places where texts begin, and the end. Windows stay within their text."""
    n = len(data)
    if n < length:
        return tuple(np.zeros(0, t) for t in (np.uint64, np.uint64, np.int64, np.int64, np.int64))
    eight = mixed(eights(data))
    low = eight[: n - GRAM + 1] + (eight[8 : n - GRAM + 9] << np.uint64(1)) + (eight[16 : n - GRAM + 17] >> np.uint64(1))
    grams = low = mixed(low)
    width, done = length - GRAM + 1, 1
    while done < width:  # the smallest of `done` neighbours, then of up to twice as many
        step = min(done, width - done)
        low = np.minimum(low[:-step], low[step:])
        done += step
    room = np.repeat(starts[1:], np.diff(starts))[: len(low)] - np.arange(len(low))
    valid = room >= length
    new = valid.copy()
    new[1:] &= (low[1:] != low[:-1]) | ~valid[:-1]
    new[starts[:-1][starts[:-1] < len(low)]] = True
    new &= valid
    start = np.flatnonzero(new)
    closed = np.flatnonzero(np.append(valid[:-1] & ~valid[1:], valid[-1])) + 1
    end = np.minimum(np.append(start[1:], n), closed[np.searchsorted(closed, start, side="right")])
    # Where the key's string occurs more than once, as in a row of dashes, windows of one run can
    # be equal. They become runs of their own.
    around = np.lib.stride_tricks.sliding_window_view(grams, width)
    key = low[start][:, None]
    leftmost = start + np.argmax(around[start] == key, axis=1)
    rightmost = end + width - 2 - np.argmax((around[end - 1] == key)[:, ::-1], axis=1)
    size = np.where(leftmost == rightmost, MOST_WINDOWS, 1)
    pieces = -(-(end - start) // size)
    place = np.arange(pieces.sum()) - np.repeat(np.cumsum(pieces) - pieces, pieces)
    start, size = np.repeat(start, pieces) + np.repeat(size, pieces) * place, np.repeat(size, pieces)
    end = np.minimum(np.repeat(end, pieces), start + size)
    up, down = _powers(1 << max(n, HASHED_BYTES).bit_length())
    sums = np.append(np.uint64(0), np.cumsum(eight * up[:n]))
    content = mixed((sums[end + length - 8] - sums[start]) * down[start] + (end - start).astype(np.uint64))
    return low[start], content, np.searchsorted(starts, start, side="right") - 1, start, end - start


def _first_in_batch(*keys: np.ndarray) -> np.ndarray:
    """True for the first row, by the later keys, of each pair of the first two."""
    order = np.lexsort(keys[::-1])
    a, b = keys[0][order], keys[1][order]
    first = np.ones(len(order), bool)
    first[order[1:]] = (a[1:] != a[:-1]) | (b[1:] != b[:-1])
    return first


def _stretches(start: np.ndarray, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Adjoining runs joined, then cut into as few as their places can describe."""
    end = start + windows
    new = np.ones(len(start), bool)
    new[1:] = start[1:] != end[:-1]
    start, end = start[new], end[np.append(new[1:], True)[: len(new)]]
    pieces = -(-(end - start) // MOST_WINDOWS)
    place = np.arange(pieces.sum()) - np.repeat(np.cumsum(pieces) - pieces, pieces)
    start = np.repeat(start, pieces) + MOST_WINDOWS * place
    return start, np.minimum(np.repeat(end, pieces) - start, MOST_WINDOWS)


def runs(rows: DataFrame, length: int) -> DataFrame:
    """All runs of `rows` (id, tag, text): `key`, `content`, `id`, `place`.

    Of runs with equal content in one batch only the first is compared with other batches; the
    others are covered already. So a passage that is everywhere sends one row for each batch."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in steps(batch, most=HASHED_BYTES):
                # A row that repeats as a whole is not an earlier copy of itself.
                once = _first_in_batch(part.column("id").to_numpy(), part.column("tag").to_numpy())
                part = part.filter(pa.array(once))
                data, starts = utf8(part.column("text"))
                key, content, text, start, windows = window_runs(data, starts, length)
                ids, tags = (part.column(c).to_numpy().astype(np.int64) for c in ("id", "tag"))
                first = _first_in_batch(key, content, ids[text], (tags[text] << TAG_SHIFT) | start)
                again, many = _stretches(start[~first], windows[~first])
                text = np.append(text[first], np.searchsorted(starts, again, side="right") - 1)
                start, windows = np.append(start[first], again), np.append(windows[first], many)
                number = ids[text]
                place = (tags[text] << TAG_SHIFT) | ((start - starts[text]) << START_SHIFT) | (windows - 1)
                spread = mixed((number ^ place).view(np.uint64))[first.sum() :]
                columns = [np.append(key[first], spread).view(np.int64), np.append(content[first].view(np.int64), np.full(len(again), COVERED)), number, place]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["key", "content", "id", "place"])

    return rows.mapInArrow(run, "key long, content long, id long, place long")


def paired(found: DataFrame) -> DataFrame:
    """Runs that repeat or may repeat: `id`, `place`, `key`, `runs`.

    `runs` is 0 for a run that is covered as a whole. For others it is the number of different
    runs with the key, whose text has to be compared."""
    same = Window.partitionBy("key", "content").orderBy("id", "place")
    known = F.col("content") == COVERED
    numbered = found.repartition("key").withColumns({"nth": F.row_number().over(same), "covered": (F.rank().over(same) > 1) | known})
    numbered = numbered.where("covered OR nth = 1")  # else the same run again, of a repeated row
    counted = numbered.withColumn("runs", F.sum(F.when(F.col("covered"), 0).otherwise(1)).over(Window.partitionBy("key")))
    return counted.where("covered OR runs > 1").select("id", "place", "key", F.when(F.col("covered"), 0).otherwise(F.col("runs")).alias("runs"))


def compared(texts: DataFrame, unsure: DataFrame, length: int, most_runs: int) -> DataFrame:
    """Windows of the unsure runs that start earlier too: `id` and `place`.

    `texts` has id, tag and text. The text of each run goes to the task of its key. A key with
    more than `most_runs` runs would need too much memory: of its runs, each window goes alone,
    as a hash, to the task of that hash, where all but the first of equal ones are covered."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out: list[tuple[int, int, int, bytes | None]] = []
            for number, tag, text, wanted in zip(*(batch.column(c).to_pylist() for c in ("id", "tag", "text", "wanted"))):
                data = (text or "").encode()
                for run in wanted:
                    place = run["place"]
                    if place >> TAG_SHIFT != tag:
                        continue
                    start, windows = (place >> START_SHIFT) & 0xFFFFFFFF, place % MOST_WINDOWS + 1
                    if run["runs"] <= most_runs:
                        out.append((run["key"], number, place, data[start : start + windows + length - 1]))
                        continue
                    for at in range(start, start + windows):
                        digest = blake2b(data[at : at + length], digest_size=8).digest()
                        out.append((int.from_bytes(digest, "little", signed=True), number, (tag << TAG_SHIFT) | (at << START_SHIFT), None))
            if out:
                types = (pa.int64(), pa.int64(), pa.int64(), pa.binary())
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), types)], ["group", "id", "place", "bytes"])

    def places(table: pa.Table) -> pa.RecordBatch:
        group, number, place = (table.column(c).to_numpy() for c in ("group", "id", "place"))
        data, starts = utf8(table.column("bytes").combine_chunks())
        owner = np.repeat(np.arange(len(group)), np.diff(starts))
        groups = np.cumsum(np.append(False, group[1:] != group[:-1]))
        at = np.flatnonzero(started_earlier(data.astype(np.int64), owner, groups[owner], length))
        own = owner[at]
        found = (place[own] & -MOST_WINDOWS) + ((at - starts[own]) << START_SHIFT)
        return pa.RecordBatch.from_arrays([pa.array(number[own]), pa.array(found)], ["id", "place"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        last = before = None
        for batch in batches:
            if not batch.num_rows:
                continue
            row = np.stack([batch.column(c).to_numpy() for c in ("group", "id", "place")])
            again = np.append(before is not None and bool((row[:, 0] == before).all()), (row[:, 1:] == row[:, :-1]).all(axis=0))
            before = row[:, -1]
            batch = batch.filter(pa.array(~again))  # rows that repeat as a whole bring the same runs
            alone = pc.is_null(batch.column("bytes"))
            single = batch.filter(alone)
            if single.num_rows:
                group = single.column("group").to_numpy()
                again = np.append(group[0] == last, group[1:] == group[:-1])
                last = group[-1]
                yield single.select(["id", "place"]).filter(pa.array(again))
            held.append(batch.filter(pc.invert(alone)))
            if sum(b.column("bytes").nbytes for b in held) >= COMPARED_BYTES:
                table = pa.Table.from_batches(held)
                group = table.column("group").to_numpy()
                whole = int(np.searchsorted(group, group[-1]))  # the last key may go on
                if whole:
                    yield places(table.slice(0, whole))
                    held = table.slice(whole).combine_chunks().to_batches()
        if held:
            yield places(pa.Table.from_batches(held))

    wanted = unsure.groupBy("id").agg(F.collect_list(F.struct("place", "key", "runs")).alias("wanted"))
    pieces = texts.join(wanted, "id").mapInArrow(cut, "group long, id long, place long, bytes binary")
    return pieces.repartition("group").sortWithinPartitions("group", "id", "place").mapInArrow(compare, "id long, place long")


def without_repeats(
    docs: DataFrame, keep: list[str], key: str = "doc_id", text: str = "text", length: int = 100, most_runs: int = MOST_RUNS
) -> DataFrame:
    """`row` (the columns `keep`), `n_bytes`, `spans` (the removed parts: start, end) and `kept`.

    Places are bytes of the UTF-8 text, and `kept` is binary, as a cut can part a character. The
    key is a whole number; null comes first. Rows with equal keys are in order of a hash of their
    text; if the text is equal too, they count as one row and keep the same parts. Nulls and texts
    shorter than `length` stay as they are."""
    texts = docs.select(
        F.struct(*[F.col(f"`{c}`") for c in keep]).alias("row"),
        F.coalesce(F.col(key).cast("long"), F.lit(-(1 << 63))).alias("id"),
        F.pmod(F.xxhash64(text), F.lit(1 << (63 - TAG_SHIFT))).alias("tag"),
        F.col(text).alias("text"),
    )
    found = tables.stored(paired(runs(texts.select("id", "tag", "text"), length)), "repeats")
    places = found.where("runs = 0").select("id", "place").unionAll(compared(texts, found.where("runs > 0"), length, most_runs))
    by_id = places.groupBy("id").agg(F.collect_list("place").alias("places"))

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, starts = utf8(batch.column("text"))
            spans, kept = [], []
            for i, (tag, own) in enumerate(zip(batch.column("tag").to_pylist(), batch.column("places"))):
                text = data[starts[i] : starts[i + 1]]
                removed = _united(own.values.to_numpy(), tag, length) if own.is_valid else []
                spans.append([{"start": a, "end": b} for a, b in removed])
                if removed:
                    stay = np.ones(len(text), bool)
                    for a, b in removed:
                        stay[a:b] = False
                    text = text[stay]
                kept.append(text.tobytes())
            columns = [batch.column("row"), pa.array(np.diff(starts)), pa.array(spans, SPANS), pa.array(kept, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, ["row", "n_bytes", "spans", "kept"])

    schema = f"row {texts.schema['row'].dataType.simpleString()}, n_bytes long, spans array<struct<start:long,end:long>>, kept binary"
    return texts.join(by_id, "id", "left").mapInArrow(remove, schema)


def _united(places: np.ndarray, tag: int, length: int) -> list[tuple[int, int]]:
    """Bytes under the windows at `places` of the row with this tag, as separate spans."""
    own = np.sort(places[places >> TAG_SHIFT == tag])
    if not len(own):
        return []
    start = (own >> START_SHIFT) & 0xFFFFFFFF
    end = np.maximum.accumulate(start + own % MOST_WINDOWS + length)
    new = np.flatnonzero(np.append(True, start[1:] > end[:-1]))
    return list(zip(start[new].tolist(), end[np.append(new[1:], len(own)) - 1].tolist()))


def document_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document repeats earlier text, and a digest of what stays."""
    found = without_repeats(tables.read(spark, data_dir, "documents"), ["doc_id"])
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda total, s: total + s["end"] - s["start"])
    return found.select(
        "row.doc_id",
        "n_bytes",
        removed.alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )
