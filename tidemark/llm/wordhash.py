"""64-bit hashes of words and of word windows, for whole Arrow batches at once.

Words are runs of characters other than space, tab, newline, vertical tab, form feed and
carriage return.  Those are single bytes in UTF-8, so words are found and hashed on the batch's
byte buffer with numpy, without a Python string for each word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 1 << 20
_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 1 << 64)
_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_powers: dict[int, np.ndarray] = {}


def _power_table(base: int, n: int) -> np.ndarray:
    """The first ``n`` powers of ``base`` modulo 2**64."""
    table = _powers.get(base)
    if table is None or len(table) < n:
        table = np.full(max(n, CHUNK_BYTES + 1), base, np.uint64)
        table[0] = 1
        _powers[base] = table = np.cumprod(table, dtype=np.uint64)
    return table[:n]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def _ranges(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Position-independent polynomial hash of ``values[start:end]`` for each range."""
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * _power_table(_BASE, len(values)), out=sums[1:])
    return mix((sums[ends] - sums[starts]) * _power_table(_INVERSE, len(values) + 1)[starts])


def text_words(column: pa.Array, lower: bool = False) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield ``(first row, word hashes, word offsets per row)`` for pieces of a text column.

    Row ``first + i`` owns the hashes ``offsets[i]:offsets[i + 1]``; a null text has none.
    ``lower`` folds A-Z to a-z first.  A piece holds about a megabyte of text, or one longer row.
    """
    column = column.cast(pa.large_string()).fill_null("")
    n = len(column)
    if not n:
        return
    bounds = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + n + 1]
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)
    row = 0
    while row < n:
        last = max(row + 1, int(np.searchsorted(bounds, bounds[row] + CHUNK_BYTES, "right")) - 1)
        last = min(last, n)
        text = data[bounds[row]:bounds[last]]
        edges = bounds[row:last + 1] - bounds[row]
        gap = np.ones(len(text) + 1, bool)
        gap[:-1] = _SPACE[text]
        begins = ~gap[:-1]
        begins[1:] &= gap[:-2] if len(text) else gap[:0]
        inner = edges[(edges > 0) & (edges < len(text))]
        begins[inner] |= ~gap[inner]
        starts = np.flatnonzero(begins)
        stops = ~gap[:-1] & gap[1:]
        stops[inner - 1] |= ~gap[inner - 1]
        ends = np.flatnonzero(stops) + 1
        codes = (_LOWER[text] if lower else text).astype(np.uint64) + np.uint64(1)
        yield row, _ranges(codes, starts, ends), np.searchsorted(starts, edges)
        row = last


def windows(words: np.ndarray, size: int) -> np.ndarray:
    """Hashes of every ``size`` consecutive words; item i covers words i to i + size - 1."""
    starts = np.arange(max(0, len(words) - size + 1))
    return _ranges(words, starts, starts + size)
