"""A run-length index of repetitive strings, and the longest matches it gives for every position.

The suffixes of all strings of a group are sorted.  The characters before them form the
Burrows-Wheeler transform, which falls into few runs if the strings repeat each other.  Only where
two runs meet is the match between neighbouring suffixes measured; these samples suffice, because
inside a run the match of a position is that of the position before it, less one.
"""

from __future__ import annotations

import numpy as np

from etalens.llm.words import SpanHasher

_PACKED = 7


def suffix_ranks(data: np.ndarray, ends: np.ndarray, group: np.ndarray) -> np.ndarray:
    """Rank of the suffix at every position, within its string's end; groups come one after another.

    Suffixes are told apart by ever longer prefixes: the rank of the first half and of what follows.
    """
    n = len(data)
    at = np.arange(n)
    padded = np.concatenate([data.astype(np.uint64) + np.uint64(1), np.zeros(_PACKED, np.uint64)])
    key = np.zeros(n, np.uint64)
    for k in range(_PACKED):
        key = (key << np.uint64(9)) | np.where(at + k < ends, padded[k : k + n], np.uint64(0))
    _, key = np.unique(key, return_inverse=True)
    key = (group.astype(np.int64) << 32) | key
    rank, left, length, more = np.zeros(n, np.int64), at, _PACKED, np.ones(n, bool)
    while len(left):
        order = np.argsort(key)
        sorted_, left, more = key[order], left[order], more[order]
        old = rank[left]
        place = np.arange(len(left))
        new = np.concatenate([[True], sorted_[1:] != sorted_[:-1]])
        was = np.concatenate([[True], old[1:] != old[:-1]])
        rank[left] = old + np.maximum.accumulate(np.where(new, place, 0)) - np.maximum.accumulate(np.where(was, place, 0))
        # suffixes that have ended and still tie are equal
        left = left[~(new & np.append(new[1:], True)) & more]
        more = left + length < ends[left]
        key = (rank[left] << 32) | np.where(more, rank[np.minimum(left + length, n - 1)] + 1, 0)
        length *= 2
    return rank


def longest_matches(data: np.ndarray, sizes: np.ndarray, group: np.ndarray, least: int) -> np.ndarray:
    """For every position, the longest match that starts there and also elsewhere in its group.

    ``data`` holds strings of the given sizes, sorted by group.  Matches under ``least`` count as 0.
    """
    n = len(data)
    ends = np.repeat(np.cumsum(sizes), sizes)
    owner = np.repeat(group, sizes)
    at = np.arange(n)
    order = np.argsort((suffix_ranks(data, ends, owner) << 32) | at) if n else at
    first = np.zeros(n, bool)
    first[(np.cumsum(sizes) - sizes)[sizes > 0]] = True
    before = np.where(first, 256, data[at - 1].astype(np.int64))[order]

    apart = (before[1:] != before[:-1]) | (before[1:] == 256) | (np.diff(owner[order]) != 0)
    meet = np.flatnonzero(apart) + 1
    low, high = order[meet - 1], order[meet]
    room = np.minimum(ends[low] - low, ends[high] - high)
    able = np.flatnonzero((room >= least) & (owner[low] == owner[high]))
    spans = SpanHasher(data)
    a, b = low[able], high[able]
    same = spans(a, a + least) == spans(b, b + least)
    able, a, b = able[same], a[same], b[same]
    known, most = np.full(len(able), least), room[able]
    while (open_ := known < most).any():
        middle = (known + most + 1) // 2
        same = spans(a, a + middle) == spans(b, b + middle)
        known, most = np.where(open_ & same, middle, known), np.where(open_ & ~same, middle - 1, most)
    match = np.zeros(len(meet), np.int64)
    match[able] = known

    best = np.zeros(n, np.int64)
    edge = order[[0, -1]] if n else order
    for position, outer in ((high, edge[:1]), (low, edge[1:])):
        sampled, value = first.copy(), np.zeros(n, np.int64)
        sampled[position] = sampled[outer] = True
        value[position] = match
        last = np.maximum.accumulate(np.where(sampled, at, 0))
        best = np.maximum(best, value[last] - (at - last))
    return np.where(best >= least, best, 0)
