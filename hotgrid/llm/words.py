"""Words and rolling word hashes of whole Arrow batches, computed with numpy.

Texts of a batch lie one after another in one UTF-8 buffer, so words are found
and hashed for all of them at once. Hashes are 64-bit: equal word sequences
always hash alike, different ones collide with a chance of about 2**-64.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 18
ROWS_AT_ONCE = 2048
_WORD_BASE = 0x9E3779B97F4A7C15
_GRAM_BASE = 0xD6E8FEB86659FD93

# Bytes that make up words: all but ASCII white space; or digits, letters and every non-ASCII byte.
SPACED = np.array([not (b == 32 or 9 <= b <= 13) for b in range(256)])
ALPHANUMERIC = np.array([48 <= b <= 57 or 65 <= b <= 90 or 97 <= b <= 122 or b >= 128 for b in range(256)])

_EXACT = np.random.default_rng(20240229).integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)
_FOLDED = _EXACT.copy()
_FOLDED[65:91] = _EXACT[97:123]


def mix(x: np.ndarray) -> np.ndarray:
    """Bijective scrambling of 64-bit values."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(32))


_POWERS: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def _powers(base: int, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers 0..n-1 of an odd base and of its inverse, modulo 2**64."""
    up, down = _POWERS.get(base, (np.ones(1, np.uint64),) * 2)
    if len(up) < n:
        n = max(n, SLICE_BYTES + 1)
        up, down = np.full(n, base, np.uint64), np.full(n, pow(base, -1, 2**64), np.uint64)
        up[0] = down[0] = 1
        np.multiply.accumulate(up, out=up)
        np.multiply.accumulate(down, out=down)
        if n <= 8 * SLICE_BYTES:
            _POWERS[base] = (up, down)
    return up, down


def _spans_hash(values: np.ndarray, starts: np.ndarray, ends: np.ndarray, base: int) -> np.ndarray:
    """Hash of ``values[start:end]`` for each span, from one running sum."""
    up, down = _powers(base, len(values) + 1)
    total = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * up[: len(values)], out=total[1:])
    return mix((total[ends] - total[starts]) * down[starts] + (ends - starts).astype(np.uint64))


@dataclass
class Words:
    """Words of several texts: byte spans in ``data``, hashes, and each text's range of words."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    first: np.ndarray
    last: np.ndarray

    def grams(self, k: int) -> np.ndarray:
        """Hash of words ``i .. i+k-1`` at each ``i``; callers keep to windows inside one text."""
        n = len(self.hashes) - k + 1
        if n <= 0:
            return np.zeros(0, np.uint64)
        at = np.arange(n)
        return _spans_hash(self.hashes, at, at + k, _GRAM_BASE)


def find_words(data: np.ndarray, offsets: np.ndarray, kind: np.ndarray = SPACED, fold: bool = False) -> Words:
    """Words of the texts ``data[offsets[i]:offsets[i+1]]``; ``fold`` hashes A-Z as a-z."""
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = kind[data]
    opens, closes = inside[1:-1] & ~inside[:-2], inside[1:-1] & ~inside[2:]
    edges = offsets[(offsets > 0) & (offsets < len(data))]  # words end where their text ends
    opens[edges] = inside[edges + 1]
    closes[edges - 1] = inside[edges]
    starts, ends = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    at = np.searchsorted(starts, offsets)
    hashes = _spans_hash((_FOLDED if fold else _EXACT)[data], starts, ends, _WORD_BASE)
    return Words(data, starts, ends, hashes, at[:-1], at[1:])


def text_buffer(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes and offsets of a string column; null counts as empty."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    column = column.fill_null("").cast(pa.large_binary())
    _, offsets, data = column.buffers()
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]] if data else np.zeros(0, np.uint8)
    return data, offsets - offsets[0]


def slices(batches: Iterator[pa.RecordBatch], limit: int = SLICE_BYTES) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Cuts batches between rows so that each part holds ``limit`` bytes of text at most, or a single longer one.

    Also yields the bytes and offsets of the part's ``text`` column.
    """
    for whole in batches:
        for at in range(0, whole.num_rows, ROWS_AT_ONCE):
            batch, row = whole.slice(at, ROWS_AT_ONCE), 0
            data, offsets = text_buffer(batch.column("text"))
            while row < batch.num_rows:
                end = int(max(row + 1, np.searchsorted(offsets, offsets[row] + limit, "right") - 1))
                yield batch.slice(row, end - row), data[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row]
                row = end
