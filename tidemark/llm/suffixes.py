"""Suffix arrays by induced sorting, and permuted common prefixes, on whole NumPy arrays."""

from __future__ import annotations

import numpy as np

from tidemark.llm.words import mixed

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)


def _powers(base: int, count: int) -> np.ndarray:
    """1, base, base^2, ... modulo 2^64, by doubling."""
    out = np.ones(1, dtype=np.uint64)
    while len(out) < count:
        out = np.concatenate([out, out * np.uint64(pow(base, len(out), 1 << 64))])
    return out[:count]


class RangeHashes:
    """64-bit hashes of any byte range of a text in constant time."""

    up = _powers(_BASE, 1)
    down = _powers(_INVERSE, 1)

    def __init__(self, data: np.ndarray):
        if len(self.up) <= len(data):
            size = 1 << (len(data) + 1).bit_length()
            RangeHashes.up, RangeHashes.down = _powers(_BASE, size), _powers(_INVERSE, size)
        self.sums = np.zeros(len(data) + 1, dtype=np.uint64)
        np.cumsum((data.astype(np.uint64) + np.uint64(1)) * self.up[:len(data)], out=self.sums[1:])

    def of(self, start, end) -> np.ndarray:
        return mixed((self.sums[end] - self.sums[start]) * self.down[start])


def _induce(text: np.ndarray, small: np.ndarray, seeds: np.ndarray) -> np.ndarray:
    """The order of all suffixes of symbols under 65,536 that follows from the order ``seeds`` of the leftmost-smaller ones.

    Larger-type suffixes are induced in ascending, smaller-type ones in
    descending buckets of the first symbol. The suffixes of a bucket that are
    known together are handled together; a run of one symbol takes a step for
    each of its places.
    """
    symbols = np.flatnonzero(np.bincount(text))
    text = text.astype(np.uint16)  # short integers sort in linear time

    def by_symbol(rows: np.ndarray) -> list[tuple[int, np.ndarray]]:
        rows = rows[np.argsort(text[rows], kind="stable")]
        return [(int(text[part[0]]), part) for part in np.split(rows, np.flatnonzero(np.diff(text[rows])) + 1)
                if len(part)]

    seeded = dict(by_symbol(seeds))
    larger: dict[int, list] = {int(c): [] for c in symbols}
    smaller: dict[int, list] = {int(c): [] for c in symbols}

    def spread(rows: np.ndarray, wanted: bool, into: dict[int, list]) -> None:
        before = rows[rows > 0] - 1
        for c, part in by_symbol(before[small[before] == wanted]):
            into[c].append(part)

    for c in map(int, symbols):
        larger[c] = [np.concatenate(larger[c])] if larger[c] else []
        at = 0
        while at < len(larger[c]):  # grows while a run of the symbol goes on
            spread(larger[c][at], False, larger)
            at += 1
        if c in seeded:
            spread(seeded[c], False, larger)
    for c in map(int, symbols[::-1]):
        smaller[c] = [np.concatenate(smaller[c])] if smaller[c] else []
        at = 0
        while at < len(smaller[c]):
            spread(smaller[c][at], True, smaller)
            at += 1
        if larger[c]:
            spread(np.concatenate(larger[c])[::-1], True, smaller)
    out = [np.array([len(text) - 1])]  # the end mark is smaller than all
    for c in map(int, symbols[1:]):
        out += larger[c] + [part[::-1] for part in smaller[c][::-1]]
    return np.concatenate(out)


def suffix_array(text: np.ndarray, hashes: RangeHashes, depth: int) -> np.ndarray:
    """Order of the suffixes of ``text`` by their first ``depth`` symbols at least.

    ``text`` ends with a 0 that stands nowhere else. Leftmost-smaller
    substrings are sorted by one induction and named; the names are then
    ranked by doubling, which whole-array sorting does faster than another
    level of induction over a large alphabet; a second induction gives the rest.
    """
    step = np.sign(np.diff(text.astype(np.int64)))
    ahead = np.minimum.accumulate(np.where(step != 0, np.arange(len(step)), len(step))[::-1])[::-1]
    small = np.append(np.append(step, -1)[ahead] > 0, True)
    leftmost = np.flatnonzero(small[1:] & ~small[:-1]) + 1
    if len(leftmost) < 2:
        return _induce(text, small, leftmost)
    first = _induce(text, small, leftmost)
    is_leftmost = np.zeros(len(text), dtype=bool)
    is_leftmost[leftmost] = True
    first = first[is_leftmost[first]]
    number = np.zeros(len(text), dtype=np.int64)
    number[leftmost] = np.arange(len(leftmost))
    ends = np.append(leftmost[1:] + 1, len(text))[number[first]]
    same = (np.diff(ends - first) == 0) & (hashes.of(first[1:], ends[1:]) == hashes.of(first[:-1], ends[:-1]))
    rank = np.zeros(len(leftmost), dtype=np.int64)
    rank[number[first]] = np.concatenate([[0], np.cumsum(~same)])
    width = 1
    while rank.max() + 1 < len(rank) and width < depth:
        later = np.append(rank[width:] + 1, np.zeros(min(width, len(rank)), dtype=np.int64))
        pair = rank * (len(rank) + 1) + later
        rank = np.unique(pair, return_inverse=True)[1].ravel()
        width *= 2
    return _induce(text, small, leftmost[np.argsort(rank, kind="stable")])


def prefix_repeats(order: np.ndarray, hashes: RangeHashes, length: int) -> np.ndarray:
    """For each place, whether its common prefix with a neighbour in order reaches ``length``.

    These are the permuted common prefixes (those of the suffix array, put
    back into the order of the text), compared at the one length that counts.
    """
    a, b = order[:-1], order[1:]
    fits = np.flatnonzero(np.maximum(a, b) + length <= len(order))
    a, b = a[fits], b[fits]
    same = hashes.of(a, a + length) == hashes.of(b, b + length)
    repeats = np.zeros(len(order), dtype=bool)
    repeats[a[same]] = True
    repeats[b[same]] = True
    return repeats
