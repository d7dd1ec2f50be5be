"""Benchmark items that occur, whole and almost unchanged, inside documents.

By the q-gram lemma, a text with at most k edits to an item of n bytes still shares
n + 1 - q * (k + 1) of its q-grams, all of them on k + 1 neighbouring diagonals (place in the
text minus place in the item). Shared q-grams are counted in overlapping diagonal bands; bands
that reach this number are verified by an alignment restricted to the band.

An item too short for that must occur exactly, as whole words; one automaton finds all of these."""

from __future__ import annotations

from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geosift.llm import tables
from geosift.llm.batches import eights, steps, utf8

Q = 8
LEAKS = "array<struct<item_id:long,edits:long>>"

#: Case and kind of white space do not tell texts apart.
FOLDED = np.arange(256, dtype=np.uint8)
FOLDED[9:14] = 32
FOLDED[65:91] += 32


class Items:
    """A block of benchmark items with an index of their q-grams."""

    def __init__(self, ids: list[int], texts: list[str], edit_rate: float) -> None:
        data, self.starts = utf8(pa.array(texts, pa.string()))
        self.ids, self.bytes = np.array(ids, np.int64), FOLDED[data]
        self.lengths = np.diff(self.starts)
        # With more edits than this, the lemma would leave no q-gram to count.
        self.edits = np.minimum((edit_rate * self.lengths).astype(np.int64), (self.lengths - Q) // Q)
        self.needed = self.lengths + 1 - Q * (self.edits + 1)
        owner = np.repeat(np.arange(len(ids)), self.lengths)
        place = np.arange(len(data)) - self.starts[owner]
        whole = place <= self.lengths[owner] - Q
        grams = eights(self.bytes)[whole]
        order = np.argsort(grams, kind="stable")
        self.grams, self.first, self.times = np.unique(grams[order], return_index=True, return_counts=True)
        self.owner, self.place = owner[whole][order], place[whole][order]
        self.seen = np.zeros(1 << 22, bool)
        self.seen[self.slot(self.grams)] = True

    @staticmethod
    def slot(grams: np.ndarray) -> np.ndarray:
        return (grams * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(42)

    def shared(self, data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """All (place in the data, item, place in the item) with the same q-gram."""
        grams = eights(data)
        at = np.flatnonzero(self.seen[self.slot(grams)])
        found = np.minimum(np.searchsorted(self.grams, grams[at]), len(self.grams) - 1)
        same = self.grams[found] == grams[at]
        at, found = at[same], found[same]
        times = self.times[found]
        entry = np.repeat(self.first[found] - np.cumsum(times) + times, times) + np.arange(times.sum())
        return np.repeat(at, times), self.owner[entry], self.place[entry]

    def leaks(self, texts: pa.Array) -> list[list[tuple[int, int]]]:
        return leaks(texts, self)


class ShortItems:
    """A block of short benchmark items in an automaton that finds all of them in one pass."""

    def __init__(self, ids: list[int], texts: list[str]) -> None:
        self.automaton = ahocorasick.Automaton()
        for number, text in zip(ids, texts):
            folded = FOLDED[utf8(pa.array([text], pa.string()))[0]].tobytes().decode("latin-1")
            self.automaton.add_word(folded, (len(folded), [*self.automaton.get(folded, (0, []))[1], number]))
        self.automaton.make_automaton()

    def leaks(self, texts: pa.Array) -> list[list[tuple[int, int]]]:
        """For each text, the short items that occur in it as whole words, without edits.

        Letters, digits and all characters outside ASCII make up words."""
        raw, starts = utf8(texts)
        folded = FOLDED[raw].tobytes().decode("latin-1")  # one character for each byte
        out = []
        for start, end in zip(starts[:-1].tolist(), starts[1:].tolist()):
            found = set()
            for last, (length, numbers) in self.automaton.iter(folded, start, end):
                sides = (last - length, last - length + 1), (last + 1, last)
                if all(not (start <= outer < end and _in_word(folded[outer]) and _in_word(folded[inner])) for outer, inner in sides):
                    found.update(numbers)
            out.append([(number, 0) for number in sorted(found)])
        return out


def _in_word(letter: str) -> bool:
    return letter > "\x7f" or letter.isalnum()


def band_edits(items: Items, data: np.ndarray, starts: np.ndarray, text: np.ndarray, item: np.ndarray, low: np.ndarray, width: int) -> np.ndarray:
    """Least edits between each item and a part of its text, over alignments on the diagonals
    low to low + width. All candidates are worked on side by side."""
    columns = np.arange(width + 1)
    cost = np.zeros((len(item), width + 1), np.int32)
    for i in range(int(items.lengths[item].max())):
        live = i < items.lengths[item]
        at = low[:, None] + i + columns
        inside = (at >= starts[text][:, None]) & (at < starts[text + 1][:, None])
        letters = np.where(inside, data[np.clip(at, 0, len(data) - 1)], 0)
        letter = items.bytes[np.minimum(items.starts[item] + i, len(items.bytes) - 1)][:, None]
        step = cost + (~inside | (letters != letter))
        step[:, :-1] = np.minimum(step[:, :-1], cost[:, 1:] + 1)
        step = np.minimum.accumulate(step - columns, axis=1) + columns
        cost = np.where(live[:, None], step, cost)
    return cost.min(axis=1)


def leaks(texts: pa.Array, items: Items) -> list[list[tuple[int, int]]]:
    """For each text, the items in it with the edits they differ by, in order of the items."""
    out: list[list[tuple[int, int]]] = [[] for _ in range(len(texts))]
    raw, starts = utf8(texts)
    if not len(raw) or not len(items.grams):
        return out
    data = FOLDED[raw]
    at, item, place = items.shared(data)
    text = np.searchsorted(starts, at, side="right") - 1
    diagonal = at - place + int(items.lengths.max())  # never negative
    half, needed = items.edits[item] + 1, items.needed[item]
    bands = (len(data) + 2 * int(items.lengths.max())) + 2
    candidates = []
    for shift in (0, 1):  # bands of two halves each, overlapping by one
        key = (text * len(items.ids) + item) * bands + (diagonal // half + shift) // 2
        # A count of hashed keys is never too low, and leaves few keys to sort.
        slot = ((key.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(44)).view(np.int64)
        often = np.bincount(slot)[slot] >= needed
        key, gram = key[often], place[often]
        order = np.lexsort((gram, key))
        key, gram = key[order], gram[order]
        new = np.ones(len(key), bool)  # each q-gram of the item counts once
        new[1:] = (key[1:] != key[:-1]) | (gram[1:] != gram[:-1])
        band, count = np.unique(key[new], return_counts=True)
        owner, number = np.divmod(band, bands)
        full = count >= items.needed[owner % len(items.ids)]
        owner, number = owner[full], number[full]
        low = (2 * number - shift) * (items.edits[owner % len(items.ids)] + 1) - int(items.lengths.max())
        candidates.append((owner // len(items.ids), owner % len(items.ids), low))
    text, item, low = map(np.concatenate, zip(*candidates))
    found: dict[tuple[int, int], int] = {}
    allowed = items.edits[item]
    group = np.frexp(allowed)[1]  # candidates with bands of about one width together
    for own in (np.flatnonzero(group == g) for g in np.unique(group)):
        # An alignment can leave the diagonals of its q-grams by as many edits as it has.
        width = 4 * int(allowed[own].max()) + 2
        for part in np.array_split(own, len(own) * width // 1_000_000 + 1):
            best = band_edits(items, data, starts, text[part], item[part], low[part] - allowed[part], width)
            for t, i, b, edits in zip(*(x.tolist() for x in (text[part], item[part], best, allowed[part]))):
                if b <= edits:
                    found[t, i] = min(b, found.get((t, i), b))
    for (t, i), b in sorted(found.items()):
        out[t].append((int(items.ids[i]), b))
    return out


def item_blocks(benchmark: DataFrame, key: str, text: str, least_bytes: int, edit_rate: float, block_bytes: int) -> Iterator[Items | ShortItems]:
    """The benchmark in blocks of bounded size, which are small enough to send to each executor."""
    trimmed = F.trim(F.col(text))
    short = F.octet_length(trimmed) < least_bytes
    for kind, make in ((~short, lambda *block: Items(*block, edit_rate)), (short, ShortItems)):
        ids, texts, size = [], [], 0
        for number, item in benchmark.select(F.col(key).cast("long"), trimmed).where(kind & (trimmed != "")).toLocalIterator():
            ids.append(number)
            texts.append(item)
            size += len(item)
            if size >= block_bytes:
                yield make(ids, texts)
                ids, texts, size = [], [], 0
        if ids:
            yield make(ids, texts)


def searched(
    docs: DataFrame,
    benchmark: DataFrame,
    text: str = "text",
    item_key: str = "item_id",
    item_text: str = "text",
    edit_rate: float = 0.1,
    least_bytes: int = 40,
    block_bytes: int = 4 << 20,
) -> DataFrame:
    """Rows of `row` (all columns), `text` and `leaks` (item and edits) for all rows of `docs`.

    An item counts if it occurs whole with edits of at most `edit_rate` of its bytes. Items of
    fewer than `least_bytes` bytes must occur without edits, as whole words. Empty ones count never.
    Null and empty texts have no leaks; repeated rows each have theirs. The documents are read
    once, in place, and are searched for one block of the benchmark after another."""
    rows = docs.select(F.struct("*").alias("row"), F.col(text).alias("text"), F.array().cast(LEAKS).alias("leaks"))
    for block in item_blocks(benchmark, item_key, item_text, least_bytes, edit_rate, block_bytes):
        rows = _search(rows, docs.sparkSession.sparkContext.broadcast(block))
    return rows


def _search(rows: DataFrame, block) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in steps(batch):
                found = block.value.leaks(part.column("text"))
                before = part.column("leaks").to_pylist()
                every = [a + [{"item_id": i, "edits": b} for i, b in f] for a, f in zip(before, found)]
                yield pa.RecordBatch.from_arrays([*part.columns[:2], pa.array(every, part.schema.field("leaks").type)], ["row", "text", "leaks"])

    return rows.mapInArrow(run, rows.schema)


def without_leaks(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """The rows that hold no benchmark item, with all their columns."""
    return searched(docs, benchmark, **options).where(F.size("leaks") == 0).select("row.*")


def leaky_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold benchmark items, with the items and the edits they differ by."""
    docs = tables.read(spark, data_dir, "documents").select("doc_id", "text")
    found = searched(docs, tables.read(spark, data_dir, "benchmark"))
    return found.where(F.size("leaks") > 0).select("row.doc_id", "leaks")
