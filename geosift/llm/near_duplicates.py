"""Near-duplicate documents by ProbMinHash signatures, banding and exact verification.

Each word shingle of a text is a Poisson process. Its arrivals fall on random registers, and a
register keeps the shingle that arrives first (Ertl, 2020). Two texts agree in a register with a
chance equal to their probability Jaccard similarity. All shingles have the same rate, however
often a text repeats them, so this is the similarity of the shingle sets that is verified later. A
text is done when no arrival can come first any more, so long texts need little more than one
arrival for each shingle.

Texts that agree in all registers of a band share a bucket. All members of a bucket are first
compared with three centres, which connects the copies of one text. Where unconnected texts remain,
an exact filter on their rare shingles finds all pairs that can still be similar. No link inside a
bucket is lost."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from geosift.llm import tables
from geosift.llm.batches import hashes, mixed, steps, words
from geosift.llm.components import components

#: Bands and registers in each. Texts of similarity 0.8 share a band with a chance of 99.98 %.
BANDS, ROWS = 36, 7
#: Arrivals that are drawn at a time.
DRAWN = 1 << 18
#: 64-bit numbers in a parity map.
PARITY_WORDS = 8
#: What a comparison needs to know of a text.
TEXT = ("node", "n", "label", "parity")


def shingles(texts: pa.Array, n_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Text and hash of each text's different shingles, in this order.

    A text with fewer than `n_words` words has one shingle, of all its words."""
    found, owner = words(texts)
    if not len(found):
        return (np.zeros(0, np.int64),) * 2
    encoded = found.dictionary_encode()
    word = hashes(encoded.dictionary)[encoded.indices.to_numpy()]
    total = word
    for k in range(1, n_words):
        same = owner[k:] == owner[:-k]
        total = total.copy()
        total[: len(same)] = np.where(same, mixed(total[: len(same)] ^ (word[k:] >> np.uint64(k))), total[: len(same)])
    whole = np.append(True, owner[1:] != owner[:-1])
    starts = max(0, len(owner) - n_words + 1)
    whole[:starts] |= owner[n_words - 1 :] == owner[:starts]
    key = (owner[whole] << 32) | (total[whole] >> np.uint64(32)).astype(np.int64)
    key.sort()
    key = key[np.append(True, key[1:] != key[:-1])]
    return key >> 32, key & 0xFFFFFFFF


def signatures(text: np.ndarray, shingle: np.ndarray, n: int, registers: int) -> np.ndarray:
    """The first shingle to arrive in each register, for each of `n` texts."""
    first = np.full(n * registers, np.iinfo(np.uint64).max, np.uint64)  # time above, shingle below
    time, drawn = np.zeros(len(text)), 0
    text, shingle = text.copy(), shingle.astype(np.uint64)
    while len(text):
        times = max(1, DRAWN // len(text))
        ticket = mixed((shingle[:, None] << np.uint64(24)) + np.arange(drawn, drawn + times).astype(np.uint64))
        ticket ^= ticket >> np.uint64(31)
        wait = -np.log(((ticket >> np.uint64(24)) + np.uint64(1)) * 2.0**-40)
        arrival = time[:, None] + np.cumsum(wait, axis=1)
        register = text[:, None] * registers + ((ticket & np.uint64(0xFFFFFF)) % np.uint64(registers)).astype(np.int64)
        packed = (arrival.astype(np.float32).view(np.uint32).astype(np.uint64) << np.uint64(32)) | shingle[:, None]
        np.minimum.at(first, register.ravel(), packed.ravel())
        last = (first.reshape(n, registers).max(axis=1) >> np.uint64(32)).astype(np.uint32).view(np.float32)
        time, drawn = arrival[:, -1], drawn + times
        open_ = ~(time > last[text])  # an empty register reads as not a number
        text, shingle, time = text[open_], shingle[open_], time[open_]
    return (first & np.uint64(0xFFFFFFFF)).reshape(n, registers)


def parities(text: np.ndarray, shingle: np.ndarray, n: int) -> np.ndarray:
    """For each of `n` texts a map of bits, each flipped by every shingle that falls on it.

    What two texts share cancels out, so their maps differ in at most as many bits as they have
    shingles that the other lacks (a bitmap filter for set similarity joins)."""
    bits = np.zeros(n * PARITY_WORDS, np.uint64)
    place = shingle.astype(np.uint64)
    number = (place >> np.uint64(6)) % np.uint64(PARITY_WORDS)
    np.bitwise_xor.at(bits, text * PARITY_WORDS + number.astype(np.int64), np.uint64(1) << (place & np.uint64(63)))
    return bits.reshape(n, PARITY_WORDS)


def number_lists(values: np.ndarray, sizes: np.ndarray) -> pa.ListArray:
    """Arrow lists of the given sizes from the values one after another."""
    return pa.ListArray.from_arrays(np.append(0, np.cumsum(sizes)).astype(np.int32), values)


def sketches(docs: DataFrame, key: str, text: str, n_words: int) -> DataFrame:
    """`row` (a number of its own for each row), `id`, `digest`, `bands`, `shingles` and `parity`.

    Texts without words have no bands. Map-only, and stored, as several steps read it."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in steps(batch):
                n = part.num_rows
                owner, shingle = shingles(part.column("text"), n_words)
                first = signatures(owner, shingle, n, BANDS * ROWS).reshape(n, BANDS, ROWS)
                band = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), (n, BANDS))
                for k in range(ROWS):
                    band = mixed(band ^ (first[:, :, k] << np.uint64(8))) ^ (band >> np.uint64(33))
                sizes = np.bincount(owner, minlength=n)
                bands = number_lists(band[sizes > 0].ravel().view(np.int64), np.where(sizes > 0, BANDS, 0))
                sets = number_lists(shingle.astype(np.uint32).view(np.int32), sizes)
                parity = number_lists(parities(owner, shingle, n).ravel().view(np.int64), np.full(n, PARITY_WORDS))
                yield pa.RecordBatch.from_arrays([*part.select(["row", "id", "digest"]).columns, bands, sets, parity], ["row", "id", "digest", "bands", "shingles", "parity"])

    row = F.monotonically_increasing_id()
    digest = F.coalesce(F.md5(F.col(text).cast("binary")), F.concat(F.lit("row "), row))  # a null equals no other text
    rows = docs.select(row.alias("row"), F.col(key).cast("long").alias("id"), digest.alias("digest"), F.col(text).alias("text"))
    schema = "row long, id long, digest string, bands array<long>, shingles array<int>, parity array<long>"
    return tables.stored(rows.mapInArrow(sketch, schema), "sketches")


def buckets(texts: DataFrame) -> DataFrame:
    """Members of all buckets with more than one: `band`, `size` (of the bucket), `node`, `n`
    (shingles), `parity` and `company`, the members of all the node's buckets together."""
    members = texts.select(F.explode("bands").alias("band"), "node", "n")
    shared = members.groupBy("band").agg(F.count(F.lit(1)).alias("size")).where("size > 1")
    found = tables.stored(members.join(shared, "band"), "buckets")
    company = found.groupBy("node").agg(F.sum("size").alias("company"))
    return tables.stored(found.join(company.join(texts.select("node", "parity"), "node"), "node"), "buckets")


def possible(similarity: float) -> Column:
    """Whether two texts of different components can have the similarity, by their sizes and parity maps.

    The columns of the second text are named `other_...`. Similar sets of a and b elements differ in
    at most (a + b) (1 - s) / (1 + s) of them; the 0.001 is for rounding."""
    apart = sum(F.bit_count(F.col("parity")[k].bitwiseXOR(F.col("other_parity")[k])) for k in range(PARITY_WORDS))
    near = F.least("n", "other_n") >= similarity * F.greatest("n", "other_n")
    return (F.col("label") != F.col("other_label")) & near & (apart <= (F.col("n") + F.col("other_n")) * (1 - similarity) / (1 + similarity) + 0.001)


def others(texts: DataFrame, *keys: str) -> DataFrame:
    """`texts` as the second side of a comparison."""
    return texts.select(*keys, *[F.col(c).alias(f"other_{c}") for c in TEXT])


def pairs_with_centres(members: DataFrame, similarity: float) -> DataFrame:
    """Pairs of a bucket's members with its centres that can be similar.

    Centres are the member with the most company, which is the most typical text, and the two at the
    ends of a random order. The order is the same in all buckets, so that pairs repeat between them."""
    turn = F.xxhash64("node")
    chosen = [F.max_by(F.struct(*TEXT), F.struct("company", "node")), F.max_by(F.struct(*TEXT), turn), F.min_by(F.struct(*TEXT), turn)]
    centres = members.groupBy("band").agg(F.array_distinct(F.array(*chosen)).alias("centres"))
    centres = centres.select("band", F.explode("centres").alias("c")).select("band", "c.*")
    pairs = members.join(others(centres, "band"), "band").where(possible(similarity))
    return pairs.select(F.least("node", "other_node").alias("node"), F.greatest("node", "other_node").alias("other_node"))


def pairs_by_rare_shingles(texts: DataFrame, sets: DataFrame, similarity: float) -> DataFrame:
    """All pairs of different components that can be similar, by a prefix filter.

    A similar text shares at least `similarity` of a text's shingles. So if the shingles of both
    are put in one order, the first that they share is among the first `1 - similarity` of each. In the
    order from rare to frequent, texts made from one template meet only if their own parts are
    that small. Where many of one component hold a shingle, only the others look for partners."""
    held = texts.select("node").join(sets, "node").select("node", F.explode("shingles").alias("shingle"))
    known = held.groupBy("shingle").agg(F.count(F.lit(1)).alias("texts")).where("texts > 1")
    common = held.join(known, "shingle").groupBy("node").agg(F.sort_array(F.collect_list(F.struct("texts", "shingle"))).alias("common"))
    # Shingles that no other text has come first in the order, and lead to no partner.
    first = F.size("common") - F.ceil(F.col("n") * similarity - 1e-6).cast("int") + 1
    reach = texts.join(common, "node").where(first > 0)
    keys = reach.select("node", "label", F.explode(F.slice("common", 1, first)).alias("key")).select("node", "label", "key.shingle")
    keys = tables.stored(keys, "rare-shingles")
    counts = keys.groupBy("shingle", "label").agg(F.count(F.lit(1)).alias("texts"))
    mixed_keys = counts.groupBy("shingle").agg(F.max(F.struct("texts", "label"))["label"].alias("main"), F.count(F.lit(1)).alias("labels")).where("labels > 1")
    entries = keys.drop("label").join(mixed_keys.drop("labels"), "shingle").join(texts, "node")
    once = (F.col("other_label") == F.col("main")) | (F.col("node") < F.col("other_node"))
    seeking = entries.where("label <> main")
    return seeking.join(others(entries, "shingle"), "shingle").where(possible(similarity) & once).select("node", "other_node")


def similar(pairs: DataFrame, sets: DataFrame, similarity: float) -> DataFrame:
    """Those of `pairs` whose shingles have the Jaccard similarity, as `a` and `b`."""
    both = pairs.distinct().join(sets, "node").join(sets.toDF("other_node", "others"), "other_node")
    shared = F.size(F.array_intersect("shingles", "others"))
    found = both.where(shared >= similarity * (F.size("shingles") + F.size("others") - shared))
    return found.select(F.col("node").alias("a"), F.col("other_node").alias("b"))


def links(texts: DataFrame, similarity: float) -> DataFrame:
    """Component labels (`node`, `label`) of the texts that have links.

    All members of a bucket are compared with a few centres. What is still unconnected after that is
    compared in full by its rare shingles."""
    members = buckets(texts)
    # Few texts share a bucket. Only their shingles take part in the comparisons.
    sets = tables.stored(texts.select("node", "shingles").join(members.select("node").distinct(), "node", "left_semi"), "shingles")
    near = tables.stored(similar(pairs_with_centres(members.withColumn("label", F.col("node")), similarity), sets, similarity), "links")
    labels = components(near)
    labelled = members.join(labels, "node", "left").withColumn("label", F.coalesce("label", "node"))
    unconnected = labelled.groupBy("band").agg(F.min("label").alias("low"), F.max("label").alias("high")).where("low < high")
    rest = tables.stored(labelled.join(unconnected, "band", "left_semi").select(*TEXT).dropDuplicates(["node"]), "unconnected")
    more = tables.stored(similar(pairs_by_rare_shingles(rest, sets, similarity), sets, similarity), "links")
    return labels if more.isEmpty() else components(more.unionAll(labels))


def classes(docs: DataFrame, key: str = "doc_id", text: str = "text", n_words: int = 5, similarity: float = 0.8) -> DataFrame:
    """`id`, `digest` (of the text), `class_id` and `first` for each row of `docs`.

    Rows are in one class if their texts are equal or connected by pairs whose word shingles have
    a Jaccard similarity of at least `similarity`. The class has its smallest id as name; `first` is
    true for one row of the class, with that id. Null texts are alone; a class without ids has the
    name null."""
    rows = sketches(docs, key, text, n_words).withColumn("n", F.size("shingles"))
    equal = rows.groupBy("digest").agg(F.min("row").alias("node"))
    texts = rows.join(equal.select(F.col("node").alias("row")), "row", "left_semi").withColumnRenamed("row", "node")
    equal = equal.join(links(texts, similarity), "node", "left").select("digest", F.coalesce("label", "node").alias("node"))
    members = rows.select("row", "id", "digest").join(equal, "digest")
    # Nulls come last, so a class is named after a row that has an id.
    least = F.min(F.struct(F.col("id").isNull().alias("unknown"), "id", "row")).alias("least")
    named = members.join(members.groupBy("node").agg(least), "node")
    return named.select("id", "digest", F.col("least.id").alias("class_id"), (F.col("row") == F.col("least.row")).alias("first"))


def without_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", **options) -> DataFrame:
    """One row of each class, with all its columns. All rows with a null text stay."""
    kept = classes(docs, key, text, **options).where("first")
    known = docs.where(F.col(text).isNotNull())
    rows = known.select(F.struct("*").alias("row"), F.col(key).cast("long").alias("id"), F.md5(F.col(text).cast("binary")).alias("digest"))
    chosen = kept.select(F.col("id").alias("kept_id"), F.col("digest").alias("kept_digest"))
    same = F.col("id").eqNullSafe(F.col("kept_id")) & (F.col("digest") == F.col("kept_digest"))
    one = rows.join(chosen, same, "left_semi").dropDuplicates(["id", "digest"])  # rows can repeat as a whole
    return one.select("row.*").unionByName(docs.where(F.col(text).isNull()))


def document_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The class of near duplicates of each document, named after its smallest doc_id."""
    found = classes(tables.read(spark, data_dir, "documents").select("doc_id", "text"))
    return found.select(F.col("id").alias("doc_id"), "class_id")
