"""Vectorised helpers that tasks share: texts as byte arrays, range hashes, word and shingle hashes."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 20
_BASE = 0x9E3779B97F4A7C15 | 1
_BYTE_VALUES = np.random.default_rng(20240229).integers(1, 1 << 63, 256, dtype=np.uint64) | np.uint64(1)
WHITE = np.zeros(256, bool)
WHITE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
_powers = (np.ones(1, np.uint64), np.ones(1, np.uint64))


def text_blocks(column: pa.Array, block_bytes: int = BLOCK_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Cut a string column into runs of whole texts of about ``block_bytes``.

    Yields (first row, UTF-8 bytes, text offsets into them). A null counts as
    an empty text; a text longer than a block forms a block of its own.
    """
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string())
    if column.null_count:
        column = column.fill_null("")
    n = len(column)
    if not n:
        return
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + n + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    first = 0
    while first < n:
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + block_bytes, "right")) - 1)
        last = min(last, n)
        yield first, data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first]
        first = last


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that all bits depend on all bits."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    global _powers
    if len(_powers[0]) < n:
        size = max(n, BLOCK_BYTES + 1)
        inverse = pow(_BASE, -1, 1 << 64)
        tables = []
        for base in (_BASE, inverse):
            t = np.full(size, base, np.uint64)
            t[0] = 1
            tables.append(np.multiply.accumulate(t))
        _powers = (tables[0], tables[1])
    return _powers


class RangeHashes:
    """Hashes of any byte range of an array, each from two table entries."""

    def __init__(self, data: np.ndarray):
        power, self._inverse = _power_tables(len(data) + 1)
        self._sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_BYTE_VALUES[data] * power[: len(data)], out=self._sums[1:])

    def of(self, start, stop) -> np.ndarray:
        """Unmixed hashes of ``[start, stop)``: equal for equal bytes."""
        return (self._sums[stop] - self._sums[start]) * self._inverse[start]

    def windows(self, width: int) -> np.ndarray:
        """The unmixed hash of every range of ``width`` bytes."""
        n = len(self._sums) - width
        if n <= 0:
            return np.zeros(0, np.uint64)
        return (self._sums[width:] - self._sums[:n]) * self._inverse[:n]


def words(data: np.ndarray, offsets: np.ndarray, separator: np.ndarray = WHITE):
    """Starts and ends of the words of every text, and each text's first word.

    Words are runs of bytes that ``separator`` does not mark; they never cross
    texts. Returns (starts, ends, bounds) with text i's words in
    ``bounds[i]:bounds[i + 1]``.
    """
    inside = ~separator[data]
    before = np.empty(len(data) + 1, bool)
    before[0] = False
    before[1:] = inside
    cut = offsets[:-1][offsets[:-1] < len(data)]
    opens = inside.copy()
    opens &= ~before[:-1]
    opens[cut] = inside[cut]
    starts = np.flatnonzero(opens)
    closes = inside.copy()
    closes[:-1] &= ~inside[1:] | opens[1:]
    ends = np.flatnonzero(closes) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    return mix(RangeHashes(data).of(starts, ends) + (ends - starts).astype(np.uint64))


def shingle_sets(data: np.ndarray, offsets: np.ndarray, width: int) -> list[np.ndarray]:
    """Each text's distinct shingles of ``width`` lower-cased words, as sorted hashes.

    A text of fewer words has its whole word sequence as one shingle; one
    without words has none.
    """
    data = LOWER[data]
    starts, ends, bounds = words(data, offsets)
    hashed = word_hashes(data, starts, ends)
    n = len(hashed) - width + 1
    rolled = np.zeros(max(n, 0), np.uint64)
    for k in range(width if n > 0 else 0):
        rolled = rolled * np.uint64(_BASE) + hashed[k : k + n]
    rolled = mix(rolled)
    out = []
    for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
        if b - a >= width:
            s = np.sort(rolled[a : b - width + 1])
            out.append(s[np.concatenate(([True], s[1:] != s[:-1]))])
        elif b > a:
            total = np.uint64(b - a)
            for h in hashed[a:b]:
                total = mix(np.array([total], np.uint64) * np.uint64(_BASE) + h)[0]
            out.append(np.array([total], np.uint64))
        else:
            out.append(np.zeros(0, np.uint64))
    return out
