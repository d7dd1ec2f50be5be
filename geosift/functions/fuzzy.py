"""Fuzzy string ratios on the indel distance.

    ratio(a, b) = 100 - 100 * (len(a) + len(b) - 2 * LCS(a, b)) / (len(a) + len(b))

where LCS is the longest common subsequence (100 when both are empty). The only part
that cannot be written as a native Spark expression is the LCS length itself; it runs in
Arrow-batched pandas UDFs using the bit-parallel algorithm (Allison-Dix, Hyyrö), which
takes one pass over one string with machine-word operations per character.

Token-set and partial ratios are composed around that core:

* token-set ratio: the set differences, sorting and joining are native (see
  `operators.similarity.token_set_ratio`); only LCS of the two sorted remainders needs
  Python, because the shared prefix of both strings contributes its full length.
* partial ratio: the best ratio of the shorter string against every same-length window
  of the longer one and against its shorter prefixes and suffixes. A column of pairs is worked
  out as arrays, and one pass over a pair gives the LCS of all its windows.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def lcs_length(a: str, b: str) -> int:
    """Length of the longest common subsequence (bit-parallel).

    The bit masks are built over the longer string and the loop runs over the shorter
    one: Python integers of any width cost about the same per operation, so the work is
    proportional to the shorter length."""
    if len(a) > len(b):
        a, b = b, a
    m = len(b)
    if not a or m == 0:
        return 0
    masks: dict[str, int] = {}
    for i, ch in enumerate(b):
        masks[ch] = masks.get(ch, 0) | (1 << i)
    full = (1 << m) - 1
    v = full
    for ch in a:
        u = v & masks.get(ch, 0)
        v = ((v + u) | (v - u)) & full
    return m - v.bit_count()


def indel_ratio(a: str, b: str) -> float:
    total = len(a) + len(b)
    if total == 0:
        return 100.0
    return 100.0 - 100.0 * (total - 2 * lcs_length(a, b)) / total


def _windows_best(short: str, long: str, cutoff: float) -> float:
    """Best ratio of `short` against windows, prefixes and suffixes of `long` (len(short) <= len(long)).

    A window whose last character does not occur in `short` scores no better than the
    window one step to the left (or the prefix one shorter), so it is skipped; the same
    holds for prefixes ending, and suffixes starting, with such a character.
    """
    m, n = len(short), len(long)
    chars = set(short)
    masks: dict[str, int] = {}
    for i, ch in enumerate(short):
        masks[ch] = masks.get(ch, 0) | (1 << i)
    full = (1 << m) - 1

    def lcs_with(seg: str) -> int:
        v = full
        for ch in seg:
            u = v & masks.get(ch, 0)
            v = ((v + u) | (v - u)) & full
        return m - v.bit_count()

    # Necessary condition: a window, prefix or suffix scoring `cutoff` needs an LCS of at
    # least cutoff * m / (2 - cutoff) with the whole of `long`.
    if cutoff > 0:
        frac = cutoff / 100.0
        if lcs_with(long) < frac * m / (2.0 - frac) - 1e-9:
            return 0.0
    best = 0.0
    for i in range(1, m):
        if long[i - 1] in chars:
            total = m + i
            best = max(best, 100.0 - 100.0 * (total - 2 * lcs_with(long[:i])) / total)
    for i in range(0, n - m + 1):
        if long[i + m - 1] in chars:
            total = 2 * m
            best = max(best, 100.0 - 100.0 * (total - 2 * lcs_with(long[i : i + m])) / total)
            if best >= 100.0:
                return 100.0
    for i in range(1, m):
        if long[n - i] in chars:
            total = m + i
            best = max(best, 100.0 - 100.0 * (total - 2 * lcs_with(long[n - i :])) / total)
    return best


def partial_ratio(a: str, b: str, cutoff: float = 0.0) -> float:
    """Best-window ratio, 0 to 100. With `cutoff`, results below it may be reported as 0."""
    if not a and not b:
        return 100.0
    if not a or not b:
        return 0.0
    if len(a) > len(b):
        a, b = b, a
    if a in b:
        return 100.0
    best = _windows_best(a, b, cutoff)
    if len(a) == len(b):
        best = max(best, _windows_best(b, a, cutoff))
    return best


# Characters of long texts that `_best_windows` takes at once, few enough for a processor's cache.
CHARACTERS = 1 << 17


def _code_points(texts: list[str], width: int, right: bool) -> np.ndarray:
    """Texts as columns of code points + 2, filled up with 0 or 1, which match nothing."""
    if right:
        texts = [t[::-1] for t in texts]
    flat = np.frombuffer("".join(texts).encode("utf-32-le", "surrogatepass"), dtype="<i4")
    sizes = np.array([len(t) for t in texts])
    at = np.arange(len(flat)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    out = np.full((width, len(texts)), int(right), dtype=np.min_scalar_type(int(flat.max()) + 2))
    out[width - 1 - at if right else at, np.repeat(np.arange(len(texts)), sizes)] = flat + 2
    return out


def _best_windows(short: list[str], long: list[str]) -> np.ndarray:
    """Best ratio of each non-empty `short` against the windows, prefixes and suffixes of its `long`.

    All-substrings LCS (Alves, Caceres and Song, 2008): each place j of the long text ends with a number h(j),
    and the LCS with its places l to r is the count of j among them with h(j) < l. Cells of one diagonal do not
    depend on each other, so each step takes a diagonal of all pairs. Short texts are filled up in front and
    long ones behind, where characters that match nothing change no number that counts."""
    m, n = np.array([len(t) for t in short]), np.array([len(t) for t in long])
    rows, cols, pairs = int(m.max()), int(n.max()), len(short)
    number = np.min_scalar_type(cols)
    a, b = _code_points(short, rows, True), _code_points(long, cols, False)[::-1]
    # Places run backwards in b and h, so a diagonal is one slice of each.
    h = np.repeat(np.arange(cols, 0, -1, dtype=number)[:, None], pairs, axis=1)
    v = np.zeros((rows, pairs), dtype=number)
    for d in range(rows + cols - 1):
        first, end = max(0, d - cols + 1), min(rows, d + 1)
        down, across = slice(first, end), slice(cols - 1 - d + first, cols - 1 - d + end)
        swap = (a[down] == b[across]) | (v[down] > h[across])
        change = (v[down] ^ h[across]) * swap
        v[down] ^= change
        h[across] ^= change
    h = h[::-1].astype(np.int64)

    place = np.arange(1, cols + 1)[:, None]
    # Place j counts in the windows that start after h(j), at j at the latest, and reach j.
    start = np.maximum(h + 1, place - m + 1)
    started = np.bincount((start * pairs + np.arange(pairs)).ravel(), minlength=(cols + 2) * pairs).reshape(cols + 2, pairs)
    windows = np.cumsum(started, axis=0)[1:-1] - (place - 1)
    prefixes = np.cumsum(h == 0, axis=0)

    def best(lcs: np.ndarray, size: np.ndarray, valid: np.ndarray) -> np.ndarray:
        total = m + np.maximum(size, 1)
        return np.where(valid, 100.0 - 100.0 * (total - 2 * lcs) / total, 0.0).max(axis=0)

    return np.maximum(best(windows, np.minimum(m, n - place + 1), place <= n), best(prefixes, place, place < m))


def partial_ratios(a: list[str], b: list[str]) -> np.ndarray:
    """`partial_ratio` of each two texts."""
    out = np.array([100.0 if not x and not y else 0.0 for x, y in zip(a, b)])
    todo = [(len(x), len(y), i, x, y) for i, (x, y) in enumerate((x, y) if len(x) <= len(y) else (y, x) for x, y in zip(a, b)) if x]
    todo += [(m, n, i, y, x) for m, n, i, x, y in todo if m == n]
    todo.sort(key=lambda t: (t[1], t[0]))
    while todo:
        # The longest pairs that are left, so many that they fit. They are alike in size.
        some = todo[-max(1, CHARACTERS // todo[-1][1]) :]
        del todo[-len(some) :]
        _, _, at, short, long = zip(*some)
        np.maximum.at(out, list(at), _best_windows(list(short), list(long)))
    return out


# The UDFs are marked non-deterministic only so that the optimizer never copies a call
# into a pushed-down filter and evaluates it twice; their results are deterministic.


def _lcs_length_batch(a: pd.Series, b: pd.Series) -> pd.Series:
    """LCS length per row; null when either side is null (shortcut rows pass nulls)."""
    out = [None if (x is None or y is None) else lcs_length(x, y) for x, y in zip(a, b)]
    return pd.Series(out, dtype="Int32")


lcs_length_udf = F.pandas_udf(_lcs_length_batch, T.IntegerType()).asNondeterministic()


def possible_mentions(text: Column, targets: list[str], threshold: float) -> Column:
    """Positions (from 0) of the targets whose partial ratio against the text can reach `threshold`.

    A target of m characters and a window of the text, no longer than it, may differ in
    2m (1 - threshold / 100) edits. Each edit breaks one piece of the target at most, so if it is cut
    into one piece more, some piece occurs in the text unchanged. In texts that are not longer than
    the target the windows are cut from the target, so these all pass."""

    def near(target: str) -> Column:
        m = len(target)
        n = int(2 * m * (1 - threshold / 100) + 1e-9) + 1
        pieces = {target[m * k // n : m * (k + 1) // n] for k in range(n)}
        return reduce(Column.__or__, [F.contains(text, F.lit(p)) for p in sorted(pieces)], F.length(text) <= m)

    return F.array_compact(F.array(*[F.when(near(t), F.lit(i)) for i, t in enumerate(targets)]).cast("array<int>"))


def partial_hits_udf(targets: list[str], threshold: float):
    """A UDF giving, per text and positions of targets, those positions whose target has a partial
    ratio of at least `threshold` against the text. The target list is a small, fixed vocabulary."""
    targets = list(targets)

    @F.pandas_udf(T.ArrayType(T.IntegerType()))
    def hits(texts: pd.Series, positions: pd.Series) -> pd.Series:
        return pd.Series([[i for i in near if partial_ratio(targets[i], t or "", threshold) >= threshold] for t, near in zip(texts, positions)])

    return hits.asNondeterministic()
