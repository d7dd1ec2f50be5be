"""Suffix order of many short sequences at once, by prefix doubling on whole arrays.

All sequences of a batch lie in one array. Suffixes are ordered by sequence first, then by
their symbols, so suffixes of different sequences never meet. Each doubling step sorts only
the suffixes that are not yet told apart."""

from __future__ import annotations

import numpy as np


def sorted_triples(first: np.ndarray, second: np.ndarray, index: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The triples sorted by first, second, index (all not negative; `index` ascending).

    Values that fit into one 64-bit number together are sorted as such numbers, which is
    several times faster than sorting positions."""
    bits = [int(x.max()).bit_length() if len(x) else 0 for x in (first, second, index)]
    if sum(bits) <= 63:
        packed = (first << (bits[1] + bits[2])) | (second << bits[2]) | index
        packed.sort()
        return packed >> (bits[1] + bits[2]), (packed >> bits[2]) & ((1 << bits[1]) - 1), packed & ((1 << bits[2]) - 1)
    order = np.lexsort((second, first))
    return first[order], second[order], index[order]


def _starts(*keys: np.ndarray) -> np.ndarray:
    """True where a run of equal keys begins."""
    new = np.ones(len(keys[0]), bool)
    if len(new):
        new[1:] = np.logical_or.reduce([k[1:] != k[:-1] for k in keys])
    return new


class SuffixOrder:
    """Ranks of all suffixes of a batch of sequences.

    `symbols` holds the sequences one after another, `owner` the (ascending) sequence index
    of each symbol. `levels[k]` ranks the suffixes by their first 2**k symbols: equal ranks
    mean that those symbols are equal. With `depth`, suffixes are told apart only up to the
    last power of two within it, and only that level is kept; without, `levels[-1]` is the full
    suffix order. `width` is the number of symbols of the last level. With `group`
    (ascending too, the same within a sequence), sequences of one group are compared with each
    other; this needs a `depth`, as equal ends of two sequences stay equal."""

    def __init__(self, symbols: np.ndarray, owner: np.ndarray, depth: int | None = None, group: np.ndarray | None = None) -> None:
        n = len(symbols)
        self.owner = owner
        a, b, i = sorted_triples(owner if group is None else group, symbols, np.arange(n))
        rank = np.zeros(n + 1, np.int64)  # the last entry stands for "behind the end"
        new = _starts(a, b)
        rank[i] = np.flatnonzero(new)[np.cumsum(new) - 1] + 1
        self.levels, self.width = [rank], 1
        active = np.sort(i[~(new & np.append(new[1:], True))]) if n else i
        while len(active) and (depth is None or 2 * self.width <= depth):
            after = np.minimum(active + self.width, n)
            inside = (after < n) & (owner[np.minimum(after, n - 1)] == owner[active])
            old, _, i = triples = sorted_triples(rank[active], np.where(inside, rank[after], 0), active)
            group, new = _starts(old), _starts(*triples[:2])
            place = np.arange(len(i))
            rank = rank.copy()
            rank[i] = old + place[new][np.cumsum(new) - 1] - place[group][np.cumsum(group) - 1]
            self.levels = [*self.levels, rank] if depth is None else [rank]
            active = np.sort(i[~(new & np.append(new[1:], True))])
            self.width *= 2

    def order(self) -> np.ndarray:
        """Positions in suffix order (the suffix array)."""
        out = np.empty(len(self.owner), np.int64)
        out[self.levels[-1][:-1] - 1] = np.arange(len(out))
        return out

    def common_prefix(self, x: np.ndarray, y: np.ndarray) -> np.ndarray:
        """Length of the longest common prefix of each pair of different suffixes."""
        n, length = len(self.owner), np.zeros(len(x), np.int64)
        for k in range(len(self.levels) - 1, -1, -1):
            at, to = np.minimum(x + length, n), np.minimum(y + length, n)
            same = (self.levels[k][at] == self.levels[k][to]) & (at < n) & (to < n)
            length += same.astype(np.int64) << k
        return length


def longest_repeats(symbols: np.ndarray, owner: np.ndarray, least: int) -> np.ndarray:
    """For each position, the longest string starting there that also starts elsewhere in its
    sequence (0 if shorter than `least`).

    These are the neighbouring values of the longest-common-prefix array, so the strings are
    the maximal repeats of the LCP intervals at or above `least`."""
    out = np.zeros(len(symbols), np.int64)
    if len(symbols) < 2:
        return out
    suffixes = SuffixOrder(symbols, owner)
    order = suffixes.order()
    head = suffixes.levels[min(max(least, 1).bit_length() - 1, len(suffixes.levels) - 1)]
    close = np.flatnonzero(head[order[1:]] == head[order[:-1]])
    common = suffixes.common_prefix(order[close], order[close + 1])
    common[common < least] = 0
    np.maximum.at(out, order[close], common)
    np.maximum.at(out, order[close + 1], common)
    return out


def smaller_before(values: np.ndarray) -> np.ndarray:
    """For each entry, the place of the nearest smaller value before it (-1: none).

    All entries jump at once: a place that is not smaller is replaced by its own answer so far,
    which skips only values that are not smaller either."""
    padded = np.append(values, np.iinfo(values.dtype).min)  # what place -1 reads
    nearest = np.arange(-1, len(values) - 1)
    todo = np.flatnonzero(padded[nearest] >= values)
    while len(todo):
        nearest[todo] = nearest[nearest[todo]]
        todo = todo[padded[nearest[todo]] >= values[todo]]
    return nearest


def started_earlier(symbols: np.ndarray, owner: np.ndarray, group: np.ndarray, length: int) -> np.ndarray:
    """True where the string of `length` symbols also starts at an earlier place of the group.

    The longest earlier match of a suffix is with the nearest suffix, before or after it in
    suffix order, that starts earlier. This is the longest-previous-factor array, asked only
    whether it reaches `length`; two ranks of overlapping halves tell that."""
    n = len(symbols)
    out = np.zeros(n, bool)
    suffixes = SuffixOrder(symbols, owner, length, group)
    if n < length or 2 * suffixes.width <= length:  # else all suffixes differ before `length`
        return out
    rank, rest = suffixes.levels[-1], length - suffixes.width
    whole = np.flatnonzero(owner[: n - length + 1] == owner[length - 1 :])
    _, second, start = sorted_triples(rank[whole], rank[whole + rest], whole)
    first = rank[start]
    before, after = smaller_before(start), len(start) - 1 - smaller_before(start[::-1].copy())[::-1]
    after[after == len(start)] = -1
    for other in (before, after):
        out[start] |= (other >= 0) & (first[other] == first) & (second[other] == second)
    return out


def covered(lengths: np.ndarray) -> np.ndarray:
    """True at positions inside one of the spans [p, p + lengths[p])."""
    place = np.arange(len(lengths))
    return np.maximum.accumulate(place + lengths) > place if len(lengths) else np.zeros(0, bool)
