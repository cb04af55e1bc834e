"""Texts of an Arrow column as flat NumPy arrays, and hashes of their words.

Python code that touches every word one at a time is the slow part of most
text jobs. These helpers work on the UTF-8 bytes of many texts at once, as
they lie in the Arrow column: a word's hash comes from prefix sums over the
bytes, so its cost does not depend on Python objects. Slices of bounded size
keep memory small however long a batch or a single text is.

A null text counts as an empty one throughout.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 19

_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 1 << 64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the finaliser of splitmix64)."""
    x = x.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


_BYTE_CODES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
#: Bytes of words: all but ASCII white space, or only ASCII letters and digits and whatever is not ASCII.
NOT_SPACE = np.ones(256, dtype=bool)
NOT_SPACE[[9, 10, 11, 12, 13, 32]] = False
ALPHANUMERIC = np.arange(256) > 127
ALPHANUMERIC[[*range(48, 58), *range(65, 91), *range(97, 123)]] = True


@lru_cache(maxsize=2)
def _powers(bits: int) -> tuple[np.ndarray, np.ndarray]:
    n = 1 << bits
    up, down = np.full(n, _BASE, np.uint64), np.full(n, _INVERSE, np.uint64)
    up[0] = down[0] = 1
    return np.cumprod(up), np.cumprod(down)


class SpanHasher:
    """Hashes spans ``codes[start:end]`` of a symbol array; equal spans hash equally.

    ``codes`` holds one 64-bit code per symbol.
    """

    def __init__(self, codes: np.ndarray):
        up, self.down = _powers(max(22, int(len(codes)).bit_length()))
        self.sums = np.zeros(len(codes) + 1, np.uint64)
        np.cumsum(codes * up[:len(codes)], out=self.sums[1:])

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        lengths = (ends - starts).astype(np.uint64)
        return mix((self.sums[ends] - self.sums[starts]) * self.down[starts] + lengths)


def code_points(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The code points of a slice's bytes, and the rows' offsets in them."""
    points = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), np.uint32)
    if len(points) == len(data):
        return points, offsets
    before = np.zeros(len(data) + 1, np.int64)
    np.cumsum((data & 0xC0) != 0x80, out=before[1:])
    return points, before[offsets]


def point_codes(points: np.ndarray) -> np.ndarray:
    """64-bit codes of code points for ``SpanHasher``."""
    return _BYTE_CODES[points & 255] + (points >> 8).astype(np.uint64) * np.uint64(_INVERSE)


def slices(column: pa.Array, most: int = SLICE_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Cut a string column into runs of rows of about ``most`` bytes of text.

    Yields the first row, the rows' bytes, and the n + 1 offsets of the n rows
    in them. A text longer than ``most`` forms a slice of its own.
    """
    column = column.fill_null("").cast(pa.large_string())
    if not len(column):
        return
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(column) + 1, column.offset * 8)
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        last = int(np.searchsorted(offsets, offsets[first] + most, "right")) - 1
        last = min(max(last, first + 1), len(column))
        yield first, data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first]
        first = last


def words(data: np.ndarray, offsets: np.ndarray, table: np.ndarray = NOT_SPACE) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in a slice, and the n + 1 offsets of the rows' words.

    Words are runs of the bytes that ``table`` marks; A-Z count as a-z.
    """
    solid = table[data]
    begins, stops = solid.copy(), solid.copy()
    begins[1:] &= ~solid[:-1]
    stops[:-1] &= ~solid[1:]
    edges = offsets[1:-1]
    edges = edges[(edges > 0) & (edges < len(data))]
    begins[edges] = solid[edges]
    stops[edges - 1] = solid[edges - 1]
    starts, ends = np.flatnonzero(begins), np.flatnonzero(stops) + 1
    return SpanHasher(_BYTE_CODES[_LOWER[data]])(starts, ends), np.searchsorted(starts, offsets)


def shingles(hashes: np.ndarray, offsets: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct ``size``-word shingles of each row, sorted by hash.

    A row with fewer words has its whole sequence as its one shingle, a row
    without words has none. Returns the hashes and the n + 1 offsets.
    """
    counts = np.diff(offsets)
    row = np.repeat(np.arange(len(counts)), counts)
    left = offsets[1:][row] - np.arange(len(row))  # words from here to the row's end
    value = np.zeros(len(hashes), np.uint64)
    for k in range(size):
        there = left > k
        value[there] = value[there] * np.uint64(_BASE) + hashes[np.flatnonzero(there) + k]
    whole = (counts[row] < size) & (left == counts[row])
    value[whole] += counts[row][whole].astype(np.uint64)
    use = (left >= size) | whole
    value, sizes = mix(value[use]), np.add.reduceat(np.append(use, False), offsets[:-1]) * (counts > 0)
    ends = np.cumsum(sizes)
    new = np.ones(len(value), bool)
    for start, end in zip(ends - sizes, ends):
        value[start:end].sort()
        new[start + 1:end] = value[start + 1:end] != value[start:end - 1]
    return value[new], np.concatenate(([0], np.cumsum(new)))[np.concatenate(([0], ends))]
