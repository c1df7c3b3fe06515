"""Hashes of the words and word runs of whole text columns, computed a block of bytes at a time.

A word is a run of bytes other than ASCII white space, with A-Z lower-cased. Its hash is 64
bits wide, so within one document two different words or runs practically never share one.
Everything here works on Arrow columns inside a task; memory is a few times the block size,
or the longest single text if that is larger.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Bytes of text hashed at once.
BLOCK_BYTES = 1 << 19

SPACES = b"\x20\x09\x0a\x0b\x0c\x0d"

_BASE = 0x9E3779B97F4A7C15 | 1
_WORD_STEPS = np.array(
    [0xD6E8FEB86659FD93, 0xA0761D6478BD642F, 0xE7037ED1A0B428DB, 0x8EBC6AF09C88C6E3, 0x589965CC75374CC3],
    dtype=np.uint64,
)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values so that any range of bits can serve as a bucket."""
    x = values ^ (values >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


#: A value for each byte; in the second table it is the same for A-Z as for a-z.
_EXACT = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))
_FOLDED = _EXACT.copy()
_FOLDED[65:91] = _FOLDED[97:123]
_IS_SPACE = np.zeros(256, dtype=bool)
_IS_SPACE[list(SPACES)] = True


class _Powers:
    """Powers of the hash base and of its inverse, as far as they were needed so far."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(1, dtype=np.uint64)

    def upto(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) <= n:
            size = max(n + 1, BLOCK_BYTES + 1)
            steps = np.full(size, _BASE, dtype=np.uint64)
            back = np.full(size, pow(_BASE, -1, 1 << 64), dtype=np.uint64)
            steps[0] = back[0] = 1
            self.up, self.down = np.multiply.accumulate(steps), np.multiply.accumulate(back)
        return self.up, self.down


_POWERS = _Powers()


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a text column and the offsets of its rows; a null is an empty text."""
    column = column.cast(pa.large_binary()).fill_null(b"")
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    if len(offsets) == 0 or column.buffers()[2] is None:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    data = np.frombuffer(column.buffers()[2], dtype=np.uint8)[offsets[0] : offsets[-1]]
    return data, offsets - offsets[0]


def row_blocks(offsets: np.ndarray, size: int = BLOCK_BYTES) -> Iterator[tuple[int, int]]:
    """Split rows into runs of about ``size`` bytes; a longer row stands alone."""
    first, n = 0, len(offsets) - 1
    while first < n:
        last = int(np.searchsorted(offsets, offsets[first] + size, side="right")) - 1
        last = min(max(last, first + 1), n)
        yield first, last
        first = last


def word_spans(
    data: np.ndarray, offsets: np.ndarray, cuts: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """First byte and end of every word; a word never crosses rows, nor a byte marked in ``cuts``."""
    solid = ~_IS_SPACE[data]
    before = np.empty_like(solid)
    before[:1], before[1:] = False, solid[:-1]
    after = np.empty_like(solid)
    after[-1:], after[:-1] = False, solid[1:]
    inner = offsets[1:-1]
    before[inner[inner < len(data)]] = False
    after[inner[inner > 0] - 1] = False
    if cuts is not None:
        before &= ~cuts
        after[:-1] &= ~cuts[1:]
    return np.flatnonzero(solid & ~before), np.flatnonzero(solid & ~after) + 1


class SpanHasher:
    """Hashes of any spans of a block, the same wherever their bytes stand."""

    def __init__(self, block: np.ndarray, fold_case: bool = False) -> None:
        up, self.down = _POWERS.upto(len(block))
        self.sums = np.zeros(len(block) + 1, np.uint64)
        np.cumsum((_FOLDED if fold_case else _EXACT)[block] * up[: len(block)], out=self.sums[1:])

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self.sums[ends] - self.sums[starts]) * self.down[starts])


def hash_spans(block: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash of each span of a block, with A-Z taken as a-z."""
    return SpanHasher(block, fold_case=True)(starts, ends)


def hash_words(column: pa.Array, ending: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes of all rows in order, and the offset of each row's first word.

    With ``ending``, a second row of hashes covers only that many last bytes of each word.
    """
    data, offsets = text_bytes(column)
    hashes, counts = [np.zeros((2, 0) if ending else 0, np.uint64)], np.zeros(len(column) + 1, np.int64)
    for first, last in row_blocks(offsets):
        block, rows = data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first]
        starts, ends = word_spans(block, rows)
        froms = np.stack([starts, np.maximum(ends - ending, starts)]) if ending else starts
        hashes.append(hash_spans(block, froms, ends))
        counts[first + 1 : last + 1] = np.diff(np.searchsorted(starts, rows))
    return np.concatenate(hashes, axis=-1), np.cumsum(counts)


def hash_runs(words: np.ndarray, n: int) -> np.ndarray:
    """Hash of the run of ``n`` words that begins at each word; the last n-1 words begin none."""
    size = max(0, len(words) - n + 1)
    out = np.zeros(size, np.uint64)
    for k in range(n):
        out += mix(words[k : k + size] * _WORD_STEPS[k % len(_WORD_STEPS)] + np.uint64(k))
    return mix(out)
