"""Vectorised words and word shingles of whole text columns.

A word is a run of characters other than ASCII white space, with A-Z
lower-cased. Each word becomes a 64-bit hash that is the same on every
machine, so hashes can be compared across tasks. The hash of a word is the
difference of two prefix sums over its bytes, which NumPy computes for a whole
Arrow batch at once; bytes are taken in slices, so a long text needs little
memory beside itself. Such sums can be made to collide by very long words of
two letters, so words over 64 bytes are hashed one by one with BLAKE2.
"""

from __future__ import annotations

from functools import cache
from hashlib import blake2b

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BASE = 0x9E3779B97F4A7C15 | 1
MIX_A = np.uint64(0xBF58476D1CE4E5B9)
MIX_B = np.uint64(0x94D049BB133111EB)
SLICE = 1 << 20
LONG_WORD = 64

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[32, 9, 10, 11, 12, 13]] = True
_NOT_WORD = np.ones(256, dtype=bool)
_NOT_WORD[48:58] = _NOT_WORD[97:123] = _NOT_WORD[128:] = False


def mix(h: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every output bit depends on every input bit."""
    h = (h ^ (h >> np.uint64(30))) * MIX_A
    h = (h ^ (h >> np.uint64(27))) * MIX_B
    return h ^ (h >> np.uint64(31))


def raw_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of a text column end to end, and each row's offsets; null is empty."""
    column = pc.fill_null(column, "").cast(pa.large_string())
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


@cache
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse, modulo 2^64."""
    def run(x: int) -> np.ndarray:
        out = np.full(size, x, np.uint64)
        out[0] = 1
        return np.cumprod(out, dtype=np.uint64)

    return run(BASE), run(pow(BASE, -1, 1 << 64))


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, prefixes: tuple[int, ...] = ()) -> np.ndarray:
    """A 64-bit hash of each byte span; spans are in order and do not overlap.

    With ``prefixes``, further rows hold the hashes of each span's first so many bytes.
    """
    out = np.empty((1 + len(prefixes), len(starts)), np.uint64)
    at = 0
    while at < len(starts):
        low = int(starts[at])
        to = max(at + 1, int(np.searchsorted(ends, low + SLICE, "right")))
        high = int(ends[to - 1])
        size = 1 << max(20, (high - low + 1).bit_length())
        power, inverse = _powers(size)
        sums = np.zeros(high - low + 1, np.uint64)
        np.cumsum((data[low:high].astype(np.uint64) + np.uint64(1)) * power[:high - low], out=sums[1:])
        a, b = starts[at:to] - low, ends[at:to] - low
        back = inverse[a]
        out[0, at:to] = (sums[b] - sums[a]) * back
        for k, size in enumerate(prefixes, 1):
            out[k, at:to] = (sums[np.minimum(a + size, b)] - sums[a]) * back
        at = to
    for i in np.flatnonzero(ends - starts > LONG_WORD):
        out[0, i] = int.from_bytes(blake2b(data[starts[i]:ends[i]].tobytes(), digest_size=8).digest(), "little")
    return mix(out) if prefixes else mix(out[0])


def word_hashes(column: pa.Array, plain: bool = False, prefixes: tuple[int, ...] = ()) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of a text column, and each row's offsets into them.

    With ``plain``, ASCII punctuation separates words as white space does.
    ``prefixes`` asks for further rows, as in ``span_hashes``.
    """
    data, offsets = raw_bytes(column)
    if not len(data):
        return np.zeros((1 + len(prefixes), 0) if prefixes else 0, np.uint64), np.zeros(len(offsets), np.int64)
    data = _LOWER[data]
    word = ~(_NOT_WORD if plain else _SPACE)[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    first, last = word.copy(), word.copy()
    first[1:] &= ~word[:-1] | edge[1:-1]
    last[:-1] &= ~word[1:] | edge[1:-1]
    starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
    return span_hashes(data, starts, ends, prefixes), np.searchsorted(starts, offsets)


def shingle_hashes(words: np.ndarray, offsets: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words inside each row, and each row's offsets.

    A row with fewer words, but at least one, gives its whole sequence as one run.
    """
    counts = np.diff(offsets)
    runs = np.where(counts >= size, counts - size + 1, (counts > 0).astype(np.int64))
    starts = np.concatenate([[0], np.cumsum(runs)])
    begin = np.repeat(offsets[:-1] - starts[:-1], runs) + np.arange(starts[-1])
    length = np.repeat(np.minimum(counts, size), runs)
    out = length.astype(np.uint64)
    for k in range(size):
        here = words[np.minimum(begin + k, max(0, len(words) - 1))] if len(words) else out
        out = np.where(k < length, mix(out * np.uint64(BASE) + here), out)
    return out, starts


def distinct_per_row(values: np.ndarray, offsets: np.ndarray) -> list[np.ndarray]:
    """Sorted distinct values of each row."""
    return [np.unique(values[a:b]) for a, b in zip(offsets[:-1], offsets[1:], strict=True)]
