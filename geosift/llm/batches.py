"""Arrow batches of texts: cutting them to a bounded size, words, and per-text sums."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

#: Text bytes that one step of a task works on at a time. One longer text is worked on alone.
STEP_BYTES = 4 << 20


def steps(batch: pa.RecordBatch, column: str = "text", most: int = STEP_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows whose `column` holds about `most` bytes."""
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    ends = np.cumsum(sizes, dtype=np.int64)
    start = 0
    while start < batch.num_rows:
        done = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, done + most, side="right")))
        yield batch.slice(start, stop - start)
        start = stop


def measured(
    docs: DataFrame, keep: list[str], text: str, measure: Callable[[pa.Array], pa.Array], result: StructType
) -> DataFrame:
    """Rows of `row` (the columns `keep`) and `measured` (what `measure` finds in the text).

    `measure` takes an Arrow array of texts and returns one struct for each. Both results
    are structs, so no column of the input can clash with a measured one."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in steps(batch):
                yield pa.RecordBatch.from_arrays([part.column("row"), measure(part.column("text"))], ["row", "measured"])

    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in keep]).alias("row"), F.col(f"`{text}`").cast("string").alias("text"))
    schema = StructType().add("row", rows.schema["row"].dataType).add("measured", result)
    return rows.mapInArrow(run, schema)


def words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """All words of the texts, and for each word the index of its text.

    A word is a longest run of characters other than space and U+0009 to U+000D. A null
    text has none."""
    split = pc.ascii_split_whitespace(texts)
    owner = pc.list_parent_indices(split)
    found = split.flatten()
    full = pc.greater(pc.binary_length(found), 0)
    return found.filter(full), owner.filter(full).to_numpy().astype(np.int64)


def codes(values: pa.Array) -> np.ndarray:
    """Equal values as equal small integers."""
    return values.dictionary_encode().indices.to_numpy().astype(np.int64)


def per_text(owner: np.ndarray, n: int, weights: np.ndarray | None = None) -> np.ndarray:
    """Count, or sum of `weights`, for each of `n` texts."""
    if weights is None:
        return np.bincount(owner, minlength=n)
    ends = np.concatenate(([0], np.cumsum(weights, dtype=np.int64)))
    at = np.searchsorted(owner, np.arange(n + 1))
    return ends[at[1:]] - ends[at[:-1]]


def utf8(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts (or binary values) one after another, and where each begins, with
    the end as last entry. A null has none."""
    texts = pc.fill_null(texts, b"" if pa.types.is_binary(texts.type) else "")
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, np.int32)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    if data is None or at[0] == at[-1]:
        return np.zeros(0, np.uint8), at - at[0]
    return np.frombuffer(data, np.uint8)[at[0] : at[-1]], at - at[0]


def eights(data: np.ndarray) -> np.ndarray:
    """For each position, the eight bytes from there as one number (zeros behind the end)."""
    padded = np.concatenate((data, np.zeros(16, np.uint8)))
    out = np.empty((len(data) + 7) // 8 * 8, np.uint64)
    for shift in range(8):
        out[shift::8] = padded[shift : shift + len(out)].view(np.uint64) if shift + len(out) <= len(padded) else 0
    return out[: len(data)]


def mixed(x: np.ndarray) -> np.ndarray:
    """A hash of unsigned 64-bit numbers."""
    x = x * np.uint64(0x9E3779B97F4A7C15)
    return (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)


def hashes(values: pa.Array) -> np.ndarray:
    """A 64-bit hash of each text that depends on its bytes alone, so it is the same everywhere."""
    data, starts = utf8(values)
    place = np.arange(len(data)) - np.repeat(starts[:-1], np.diff(starts))
    sums = np.append(np.uint64(0), np.cumsum(mixed((place * 256 + data + 1).astype(np.uint64))))
    total = mixed(sums[starts[1:]] - sums[starts[:-1]])
    return total ^ (total >> np.uint64(29))
