"""Words of whole text columns, hashed in bulk on their UTF-8 bytes.

A word is a run of characters other than space, tab, line feed, vertical tab,
form feed and carriage return.  These are all single bytes in UTF-8, so words
can be cut and hashed on the bytes of a whole Arrow column at once.  Hashes are
64 bits wide and depend on nothing but the word, so they agree between tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SPACE = np.zeros(256, bool)
SPACE[[32, 9, 10, 11, 12, 13]] = True

# A fixed random number for each byte; white space weighs nothing in a word.
_WEIGHT = np.random.default_rng(20_24).integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)
_WORD_WEIGHT = np.where(SPACE, np.uint64(0), _WEIGHT)
_LOWER = np.arange(256)
_LOWER[65:91] += 32
_LOWER_WEIGHT = _WORD_WEIGHT[_LOWER]

_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(int(_BASE), -1, 2**64))
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]

# Texts are taken together up to this many bytes; a longer text is taken alone.
SLICE_BYTES = 1 << 20


def _position_weights(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse for ``n`` positions."""
    if len(_powers[0]) < n:
        for i, base in enumerate((_BASE, _BASE_INVERSE)):
            steps = np.full(max(n, SLICE_BYTES), base, np.uint64)
            steps[0] = 1
            _powers[i] = np.cumprod(steps)
    return _powers[0][:n], _powers[1][:n]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    h = h ^ (h >> np.uint64(31))
    h = h * np.uint64(0xBF58476D1CE4E5B9)
    h = h ^ (h >> np.uint64(29))
    h = h * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(32))


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts end to end, and where each begins (one more entry than texts); null reads as empty."""
    column = column.cast(pa.large_binary()).fill_null(b"")
    _, ends, data = column.buffers()
    offsets = np.frombuffer(ends, np.int64)[column.offset:column.offset + len(column) + 1]
    if data is None or len(offsets) == 0:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[offsets[0]:offsets[-1]], offsets - offsets[0]


def slices(column: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Consecutive runs of texts of at most ``SLICE_BYTES`` (or one longer text): first, end, bytes, offsets."""
    data, offsets = text_bytes(column)
    first, n = 0, len(column)
    while first < n:
        end = max(first + 1, int(np.searchsorted(offsets, offsets[first] + SLICE_BYTES, "right")) - 1)
        yield first, end, data[offsets[first]:offsets[end]], offsets[first:end + 1] - offsets[first]
        first = end


def _segment_hashes(data: np.ndarray, starts: np.ndarray, weight: np.ndarray) -> np.ndarray:
    up, down = _position_weights(len(data))
    return mix(np.add.reduceat(weight[data] * up, starts) * down[starts]) if len(starts) else np.zeros(0, np.uint64)


def word_hashes(data: np.ndarray, offsets: np.ndarray, lower: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """A hash for each word in order, and where each text's words begin; ``lower`` reads A-Z as a-z."""
    space = SPACE[data]
    begins = ~space
    begins[1:] &= space[:-1]
    heads = offsets[:-1][offsets[:-1] < offsets[1:]]
    begins[heads] = ~space[heads]
    starts = np.flatnonzero(begins)
    return _segment_hashes(data, starts, _LOWER_WEIGHT if lower else _WORD_WEIGHT), np.searchsorted(starts, offsets)


def line_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A hash for each line that has a word, where each text's such lines begin, and each line's start."""
    begins = np.zeros(len(data), bool)
    begins[1:] = data[:-1] == 10
    begins[offsets[:-1][offsets[:-1] < offsets[1:]]] = True
    starts = np.flatnonzero(begins)
    if not len(starts):
        return np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64), starts
    weight = _WEIGHT.copy()
    weight[10] = 0
    filled = np.logical_or.reduceat(~SPACE[data], starts)
    hashes = _segment_hashes(data, starts, weight)[filled]
    starts = starts[filled]
    return hashes, np.searchsorted(starts, offsets), starts


def windows(hashes: np.ndarray, size: int) -> np.ndarray:
    """A hash for each run of ``size`` consecutive words of the whole sequence."""
    n = len(hashes) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    total = hashes[:n].copy()
    for k in range(1, size):
        total = total * _BASE + hashes[k:k + n]
    return mix(total)


def shingle_sets(column: pa.Array, size: int) -> Iterator[np.ndarray]:
    """For each text, the sorted distinct hashes of its runs of ``size`` lower-cased words.

    A text with fewer words gives its whole sequence as one run; without words, nothing.
    """
    for _, _, data, offsets in slices(column):
        hashes, at = word_hashes(data, offsets, lower=True)
        runs = windows(hashes, size)
        for a, b in zip(at[:-1].tolist(), at[1:].tolist()):
            if b - a >= size:
                yield np.unique(runs[a:b - size + 1])
            else:
                yield windows(hashes[a:b], b - a) + np.uint64(b - a) if b > a else np.zeros(0, np.uint64)


def per_text(marks: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum of ``marks`` (one per byte or word) within each text."""
    total = np.concatenate(([0], np.cumsum(marks, dtype=np.float64 if marks.dtype.kind == "f" else np.int64)))
    return total[offsets[1:]] - total[offsets[:-1]]
