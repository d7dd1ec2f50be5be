"""Which tokens of two tokenizers stand for the same text, in each text and over a corpus.

Two encodings of a text are cut where a token ends in both. The pieces between two cuts are groups
of tokens that correspond. Cuts are found by divide and conquer: from the middle of an interval the
nearest common end is searched by bisection, and both halves are treated in the same way. An interval
without a common end inside is a group. All intervals of a batch take each step together.

Tokens that overlap are linked. How often two tokens are linked in the whole corpus is counted in two
parts: the most frequent pairs, a table of bounded size, go to every task; links of all other pairs are
joined with their counts."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geosift.llm import tables
from geosift.llm.batches import per_text, steps, utf8
from geosift.llm.tokenizer_files import TokenizerFile, byte_tokens, tokenizer_file

#: Pairs of tokens that every task gets with their counts: at most this many, of 24 bytes each.
FREQUENT = 1 << 19

ALIGNED = "row long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, pairs array<long>, times array<int>"


def _next_common(a: np.ndarray, b: np.ndarray, at: np.ndarray, step: int) -> np.ndarray:
    """The nearest value of both sorted arrays at or after each `at` (before it, if `step` is -1).

    One array's next value is searched in the other in turn, until they agree. Both arrays begin
    and end with a common value, so there is one."""
    found = at.copy()
    open_ = np.arange(len(at))
    side, back = ("left", 0) if step > 0 else ("right", 1)
    while len(open_):
        in_a = a[np.searchsorted(a, found[open_], side) - back]
        in_b = b[np.searchsorted(b, in_a, side) - back]
        found[open_] = in_b
        open_ = open_[in_a != in_b]
    return found


def common_ends(a: np.ndarray, b: np.ndarray, texts: np.ndarray) -> np.ndarray:
    """All common values of `a` and `b`, sorted; `texts` are those known from the start, with 0."""
    cuts = [texts[1:]]
    low, high = texts[:-1], texts[1:]
    while len(low):
        middle = (low + high) // 2
        cut = _next_common(a, b, middle, 1)
        none = cut >= high
        cut[none] = _next_common(a, b, middle[none], -1)
        inside = (cut > low) & (cut < high)
        low, high, cut = low[inside], high[inside], cut[inside]
        cuts.append(cut)
        # Both halves in the order of the text, as bisection is much faster for ascending values.
        low, high = np.stack((low, cut), 1).ravel(), np.stack((cut, high), 1).ravel()
    return np.sort(np.concatenate(cuts))


@lru_cache(maxsize=4)
def _names(n_a: int, n_b: int) -> pa.Array:
    """The texts of all token numbers with what can follow: for the first tokenizer a comma or a
    bar, for the second a comma, a semicolon or nothing."""
    first = [b"%d%s" % (i, end) for i in range(n_a) for end in (b",", b"|")]
    second = [b"%d%s" % (i, end) for i in range(n_b) for end in (b",", b";", b"")]
    return pa.array(first + second, pa.binary())


@lru_cache(maxsize=4)
def _token_bytes(file: TokenizerFile) -> pa.Array:
    return pa.array(byte_tokens(file)[1], pa.binary())


class _Encoded:
    """Token numbers of some texts one after another, with their bytes and their text."""

    def __init__(self, file: TokenizerFile, texts: list[str], spaced: bool):
        encode = byte_tokens(file)[0]
        found = [encode(" " + text if spaced else text) if text else [] for text in texts]
        self.sizes = np.fromiter(map(len, found), np.int64, len(found))
        self.ids = np.fromiter(chain.from_iterable(found), np.int64, self.sizes.sum())
        self.owner = np.repeat(np.arange(len(found)), self.sizes)
        self.data, starts = utf8(_token_bytes(file).take(pa.array(self.ids)))
        self.lengths = np.diff(starts)

    def keep(self, texts: np.ndarray) -> None:
        """Leave only the tokens of the marked texts, whose bytes are needed no more."""
        kept = texts[self.owner]
        self.ids, self.owner, self.lengths = self.ids[kept], self.owner[kept], self.lengths[kept]
        self.ends = np.cumsum(self.lengths)


def _same_bytes(texts: pa.Array, encoded: _Encoded) -> np.ndarray:
    """Whether the tokens of each text spell it, with a space before it."""
    data, starts = utf8(texts)
    n = len(texts)
    size = per_text(encoded.owner, n, encoded.lengths)
    same = (size == np.diff(starts)) & (encoded.sizes > 0)
    ends = np.cumsum(size)
    good = np.repeat(same, size)
    wanted = data[np.repeat(same, np.diff(starts))]
    wrong = np.zeros(len(encoded.data) + 1, np.int64)
    wrong[1:][good] = encoded.data[good] != wanted
    wrong = np.cumsum(wrong)
    return same & (wrong[ends] == wrong[ends - size])


def align(texts: pa.Array, first: TokenizerFile, second: TokenizerFile) -> dict[str, pa.Array]:
    """The columns of `ALIGNED` but `row`, for each text."""
    filled = pc.fill_null(texts, "")
    plain = filled.to_pylist()
    n = len(plain)
    a, b = _Encoded(first, plain, spaced=not first.sentencepiece), _Encoded(second, plain, spaced=not second.sentencepiece)
    spaced = pc.binary_join_element_wise(pa.scalar(""), filled, " ")
    valid = _same_bytes(spaced, a) & _same_bytes(spaced, b) & (np.diff(utf8(filled)[1]) > 0)
    a.keep(valid)
    b.keep(valid)
    n_a, n_b = np.bincount(a.owner, minlength=n), np.bincount(b.owner, minlength=n)
    starts = np.append(0, np.cumsum(per_text(a.owner, n, a.lengths)[valid]))
    cuts = common_ends(np.append(0, a.ends), np.append(0, b.ends), starts) if valid.any() else np.zeros(0, np.int64)
    text_of = np.flatnonzero(valid)[np.searchsorted(starts[1:], cuts, "left")] if len(cuts) else cuts
    n_groups = np.bincount(text_of, minlength=n)

    # Groups as text: in each group the tokens of the first tokenizer come before those of the second.
    group_a, group_b = np.searchsorted(cuts, a.ends, "left"), np.searchsorted(cuts, b.ends, "left")
    last_a, last_b = np.append(group_a[1:] != group_a[:-1], True)[: len(group_a)], np.append(group_b[1:] != group_b[:-1], True)[: len(group_b)]
    final = np.append(b.owner[1:] != b.owner[:-1], True)[: len(b.owner)]
    size_a, size_b = len(_token_bytes(first)), len(_token_bytes(second))
    named = np.empty(len(a.ids) + len(b.ids), np.int64)
    named[np.arange(len(a.ids)) + np.searchsorted(group_b, group_a, "left")] = 2 * a.ids + last_a
    named[np.arange(len(b.ids)) + np.searchsorted(group_a, group_b, "right")] = 2 * size_a + 3 * b.ids + last_b + final
    written, at = utf8(_names(size_a, size_b).take(pa.array(named)))
    at = at[np.append(0, np.cumsum(n_a + n_b))]
    digests = [hashlib.sha256(written[at[i] : at[i + 1]]).hexdigest() if valid[i] else "" for i in range(n)]

    # Links: a token of the first tokenizer overlaps a run of tokens of the second.
    low = np.searchsorted(b.ends, a.ends - a.lengths, "right")
    runs = np.searchsorted(b.ends, a.ends, "left") - low + 1
    before = np.cumsum(runs) - runs
    linked = np.arange(runs.sum()) - np.repeat(before - low, runs)
    pair = np.repeat(a.ids, runs) * size_b + b.ids[linked]
    keyed = np.sort(np.repeat(a.owner, runs) * (size_a * size_b) + pair)
    new = np.flatnonzero(np.append(True, keyed[1:] != keyed[:-1])[: len(keyed)])
    times = np.diff(np.append(new, len(keyed)))
    owner, pair = np.divmod(keyed[new], size_a * size_b)
    offsets = pa.array(np.append(0, np.cumsum(np.bincount(owner, minlength=n))).astype(np.int32))
    return {
        "n_a": pa.array(n_a),
        "n_b": pa.array(n_b),
        "n_groups": pa.array(n_groups),
        "n_links": pa.array(per_text(owner, n, times)),
        "groups_sha256": pa.array(digests, pa.string()),
        "pairs": pa.ListArray.from_arrays(offsets, pa.array(pair)),
        "times": pa.ListArray.from_arrays(offsets, pa.array(times.astype(np.int32))),
    }


def pair_counts(texts: DataFrame, second_size: int) -> DataFrame:
    """`pair`, `n` (its links in the corpus) and `best`: no pair with the same second token has more."""

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pair, place = np.unique(batch.column("pairs").flatten().to_numpy(), return_inverse=True)
            times = batch.column("times").flatten().to_numpy()
            yield pa.RecordBatch.from_arrays([pa.array(pair), pa.array(np.bincount(place, times, len(pair)).astype(np.int64))], ["pair", "n"])

    counts = tables.stored(texts.select("pairs", "times").mapInArrow(summed, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n")), "pair-counts")
    second = F.col("pair") % second_size
    most = counts.groupBy(second.alias("second")).agg(F.max("n").alias("most"))
    return tables.stored(counts.withColumn("second", second).join(most, "second").select("pair", "n", (F.col("n") == F.col("most")).alias("best")), "pair-counts")


def frequent_from(counts: DataFrame, most: int) -> int:
    """The smallest power of two that at most `most` pairs reach."""
    level = F.length(F.bin("n"))  # pairs with 2^(level - 1) links or more
    levels = {r["level"]: r["count"] for r in counts.groupBy(level.alias("level")).count().collect()}
    reached = 0
    for level in range(64, 0, -1):
        reached += levels.get(level, 0)
        if reached > most:
            return 1 << level
    return 1


def scored(texts: DataFrame, counts: DataFrame, most: int = FREQUENT) -> DataFrame:
    """`row`, `n_best` and `count_sum`: a text's links whose pair is `best`, and the sum of the counts
    of all its links."""
    spark = texts.sparkSession
    threshold = frequent_from(counts, most)
    top = counts.where(F.col("n") >= threshold).toArrow().sort_by("pair")
    known = spark.sparkContext.broadcast(tuple(top.column(c).to_numpy() for c in ("pair", "n", "best")))

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs, n, best = known.value
        for batch in batches:
            rows = batch.num_rows
            pair, times = (batch.column(c).flatten().to_numpy() for c in ("pairs", "times"))
            owner = pc.list_parent_indices(batch.column("pairs")).to_numpy()
            at = np.searchsorted(pairs, pair)
            found = np.append(pairs, -1)[at] == pair
            links, at = times[found].astype(np.int64), at[found]
            sums = [per_text(owner[found], rows, links * best[at]), per_text(owner[found], rows, links * n[at])]
            rest = pa.array(np.append(0, np.cumsum(np.bincount(owner[~found], minlength=rows))).astype(np.int32))
            left = [pa.ListArray.from_arrays(rest, pa.array(v[~found])) for v in (pair, times)]
            yield pa.RecordBatch.from_arrays([batch.column("row"), *map(pa.array, sums), *left], ["row", "n_best", "count_sum", "pairs", "times"])

    schema = "row long, n_best long, count_sum long, pairs array<long>, times array<int>"
    partly = tables.stored(texts.select("row", "pairs", "times").mapInArrow(look_up, schema), "alignment-scores")
    rare = partly.select("row", F.explode(F.arrays_zip("pairs", "times")).alias("link")).select("row", F.col("link.pairs").alias("pair"), F.col("link.times").alias("times"))
    rare = rare.join(counts.where(F.col("n") < threshold), "pair")
    more = rare.groupBy("row").agg(F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("more_best"), F.sum(F.col("times") * F.col("n")).alias("more_sum"))
    joined = partly.join(more, "row", "left").na.fill(0, ["more_best", "more_sum"])
    return joined.select("row", (F.col("n_best") + F.col("more_best")).alias("n_best"), (F.col("count_sum") + F.col("more_sum")).alias("count_sum"))


def alignment(docs: DataFrame, first: TokenizerFile, second: TokenizerFile, keep: list[str], text: str = "text", most: int = FREQUENT) -> DataFrame:
    """`row` (the columns `keep`) and how the tokens of two tokenizers correspond in its text.

    `n_a` and `n_b` tokens form `n_groups` groups and have `n_links` links. `n_best` of these belong
    to a pair that no other token of the first tokenizer beats for the same second token; `count_sum`
    adds up the corpus counts of all links. `groups_sha256` is the hash of the groups written as
    `a1,a2|b1;a3|b2`.

    Both tokenizers encode the text with a space before it. A null or empty text, and one that a
    tokenizer does not give back byte by byte, has zeros and an empty hash. Repeated rows each count
    as a text of their own."""
    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.struct(*[F.col(f"`{c}`") for c in keep]).alias("keep"), F.col(f"`{text}`").cast("string").alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in steps(batch):
                yield pa.RecordBatch.from_pydict({"keep": part.column("keep"), "row": part.column("row"), **align(part.column("text"), first, second)})

    texts = tables.stored(rows.mapInArrow(run, f"keep {rows.schema['keep'].dataType.simpleString()}, {ALIGNED}"), "alignments")
    scores = scored(texts, pair_counts(texts, len(byte_tokens(second)[1])), most)
    joined = texts.drop("pairs", "times").join(scores, "row")
    return joined.select(F.col("keep").alias("row"), "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")


def document_alignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the tokens of a byte-level and a sentencepiece vocabulary correspond in each document."""
    docs = tables.read(spark, data_dir, "documents").select("doc_id", "text")
    found = alignment(docs, tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model"), ["doc_id"])
    return found.select("row.doc_id", *found.columns[1:])
