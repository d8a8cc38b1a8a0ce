"""Words, their hashes and n-gram hashes of whole Arrow text columns.

A word is a run of characters other than space, tab, line feed, vertical tab,
form feed and carriage return. Everything works on the column's UTF-8 buffer
at once, so no Python code runs per word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SPACE = np.zeros(256, bool)
SPACE[[32, 9, 10, 11, 12, 13]] = True
SPACE_BYTES = b" \t\n\x0b\x0c\r"

_BASE = 0x9E3779B97F4A7C17
_INVERSE = pow(_BASE, -1, 1 << 64)
_MIX = np.uint64(0xD6E8FEB86659FD93)
_CODES = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64)
_LOWER_CODES = _CODES.copy()
_LOWER_CODES[65:91] = _CODES[97:123]
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes."""
    h = (h ^ (h >> np.uint64(32))) * _MIX
    return h ^ (h >> np.uint64(29))


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    if len(_powers[0]) < n:
        size = n + n // 8
        for k, base in enumerate((_BASE, _INVERSE)):
            table = np.full(size, base, np.uint64)
            table[0] = 1
            _powers[k] = np.cumprod(table, dtype=np.uint64)
    return _powers[0], _powers[1]


def text_slices(texts: pa.Array, max_bytes: int = 2 << 20) -> Iterator[tuple[int, pa.Array]]:
    """Cut a text column into (first row, rows) of about ``max_bytes``, nulls as empty text.

    A text longer than that makes a slice of its own; no text is cut.
    """
    texts = texts.cast(pa.large_string()).fill_null("")
    if not len(texts):
        return
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    start = 0
    while start < len(texts):
        end = max(start + 1, int(np.searchsorted(offsets, offsets[start] + max_bytes, "right")) - 1)
        yield start, texts.slice(start, end - start)
        start = end


class Words:
    """Words of a large_string column without nulls.

    ``data``: its bytes; ``rows``: byte offset of each row; ``starts`` and
    ``ends``: byte positions of each word; ``first``: the index of each row's
    first word, with the number of words at the end. ``gaps``: which bytes
    separate words.
    """

    def __init__(self, texts: pa.Array, gaps: np.ndarray = SPACE):
        n = len(texts)
        rows = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + n + 1]
        size = int(rows[-1] - rows[0])
        self.data = np.frombuffer(texts.buffers()[2], np.uint8)[rows[0] : rows[-1]] if size else np.zeros(0, np.uint8)
        self.rows = rows - rows[0]
        space = gaps[self.data]
        edge = np.ones(size + 1, bool)
        edge[1:-1] = space[1:] != space[:-1]
        edge[self.rows] = True
        cuts = np.flatnonzero(edge)
        runs = ~space[cuts[:-1]] if size else np.zeros(0, bool)
        self.starts, self.ends = cuts[:-1][runs], cuts[1:][runs]
        self.first = np.searchsorted(self.starts, self.rows)
        self._sums: dict[bool, np.ndarray] = {}

    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def hash_spans(self, starts: np.ndarray, ends: np.ndarray, lower: bool = False) -> np.ndarray:
        """A 64-bit hash of the bytes in each span; ``lower`` reads A-Z as a-z."""
        power, inverse = _power_tables(len(self.data) + 1)
        if lower not in self._sums:
            sums = np.zeros(len(self.data) + 1, np.uint64)
            np.take(_LOWER_CODES if lower else _CODES, self.data, out=sums[1:], mode="clip")
            sums[1:] *= power[: len(self.data)]
            np.cumsum(sums, out=sums)
            self._sums[lower] = sums
        sums = self._sums[lower]
        return mix((sums[ends] - sums[starts]) * inverse[starts])

    def hashes(self, lower: bool = False) -> np.ndarray:
        return self.hash_spans(self.starts, self.ends, lower)

    def row_of_words(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.rows) - 1), self.counts())


def ngrams(hashes: np.ndarray, row: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """(hash, index of the first word) of every run of ``n`` words inside one row."""
    m = len(hashes) - n + 1
    if m <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    total = hashes[:m].copy()
    for k in range(1, n):
        total *= np.uint64(_BASE)
        total += hashes[k : m + k]
    at = np.flatnonzero(row[:m] == row[n - 1 :])
    return mix(total[at]), at


def row_sums(values: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Sum of ``values`` between consecutive offsets ``rows``."""
    sums = np.zeros(len(values) + 1, np.int64 if values.dtype.kind in "bui" else np.float64)
    np.cumsum(values, out=sums[1:])
    return np.diff(sums[rows])
