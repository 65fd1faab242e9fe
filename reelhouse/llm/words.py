"""Vectorised word tables over Arrow string columns.

The operators that need every word of every text read a column's UTF-8 bytes
as one array and find, hash and count words with whole-array arithmetic, so
no Python runs per word. A word is a run of bytes other than space and the
control characters 9 to 13. Null texts count as empty.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

#: Bytes of text handled at once; a longer text makes a slice of its own.
SLICE_BYTES = 1 << 20

_BASE = np.uint64(0x9E3779B97F4A7C15 | 5)
_STEP = np.uint64(0xD6E8FEB86659FD93)


def mix(x: np.ndarray) -> np.ndarray:
    """Scatter 64-bit values evenly (a bijection, so nothing collides)."""
    x = x.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


_BYTE_CODES = mix(np.arange(1, 257, dtype=np.uint64) * _STEP)


_POWERS: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def _powers(n: int, base: np.uint64) -> tuple[np.ndarray, np.ndarray]:
    """base**i and its inverse modulo 2**64, for i below n at least."""
    base, log2 = int(base), max(16, int(n).bit_length())
    if base in _POWERS and len(_POWERS[base][0]) >= n:
        return _POWERS[base]
    out = []
    for b in (base, pow(base, -1, 1 << 64)):
        p = np.empty(1 << log2, np.uint64)
        p[0] = 1
        for k in range(log2):
            p[1 << k : 2 << k] = p[: 1 << k] * np.uint64(pow(b, 1 << k, 1 << 64))
        out.append(p)
    _POWERS[base] = (out[0], out[1])
    return _POWERS[base]


def range_hashes(codes: np.ndarray, starts: np.ndarray, ends: np.ndarray, base: np.uint64 = _BASE) -> np.ndarray:
    """A 64-bit hash of each codes[start:end]; equal sequences hash equally."""
    power, inverse = _powers(len(codes) + 1, base)
    sums = np.zeros(len(codes) + 1, np.uint64)
    np.cumsum(codes * power[: len(codes)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * inverse[starts] + (ends - starts).astype(np.uint64))


def run_hashes(codes: np.ndarray, length: int) -> np.ndarray:
    """Hash of every run of `length` consecutive codes, by its start."""
    if len(codes) < length:
        return np.empty(0, np.uint64)
    at = np.arange(len(codes) - length + 1)
    return range_hashes(codes, at, at + length, _STEP)


_BYTES = np.arange(256)
_UPPER = (_BYTES >= 65) & (_BYTES <= 90)
_LOWER = ((_BYTES >= 97) & (_BYTES <= 122)) | (_BYTES >= 128)
_DIGIT = (_BYTES >= 48) & (_BYTES <= 57)
#: Kinds of bytes: capitals, other letters (with all beyond ASCII), digits, symbols.
KINDS = (_UPPER, _LOWER, _DIGIT, ~(_UPPER | _LOWER | _DIGIT))


@dataclass
class WordTable:
    """The words of some consecutive rows, in order.

    `first` has one more entry than there are rows: the words of row i are
    first[i] to first[i + 1]. Starts and ends are byte positions in `data`,
    where row i's text lies from offsets[i] to offsets[i + 1].
    """

    data: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray

    def hashes(self, lower: bool = False) -> np.ndarray:
        data = self.data
        if lower:
            data = data + ((data >= 65) & (data <= 90)).astype(np.uint8) * np.uint8(32)
        return range_hashes(_BYTE_CODES[data], self.starts, self.ends)

    def kinds(self) -> list[np.ndarray]:
        """How many bytes of each of KINDS the words have."""
        counts, total = [], np.zeros(len(self.data) + 1, np.int32)
        for kind in KINDS:
            np.cumsum(kind[self.data], out=total[1:])
            counts.append(total[self.ends] - total[self.starts])
        return counts

    def rows(self) -> np.ndarray:
        """The row that each word belongs to."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The column's UTF-8 bytes and the offsets of its rows in them."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string()).fill_null("")
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    if not len(column) or data is None:
        return np.empty(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[at[0] : at[-1]], at - at[0]


def word_table(data: np.ndarray, offsets: np.ndarray) -> WordTable:
    inside = ~((data == 32) | ((data >= 9) & (data <= 13)))
    before = np.zeros(len(data) + 1, bool)
    before[1:] = inside
    before[offsets] = False  # a word never runs on into the next row
    starts = np.flatnonzero(inside & ~before[:-1])
    after = np.zeros(len(data) + 1, bool)
    after[:-1] = inside
    after[offsets] = False
    ends = np.flatnonzero(inside & ~after[1:]) + 1
    return WordTable(data, offsets, starts, ends, np.searchsorted(starts, offsets))


def slices(column: pa.Array, most: int = SLICE_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Cut a column into runs of rows of about `most` bytes: (from, to, bytes, offsets)."""
    data, offsets = text_bytes(column)
    at, rows = 0, len(offsets) - 1
    while at < rows:
        to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + most, "right")) - 1)
        to = min(to, rows)
        yield at, to, data[offsets[at] : offsets[to]], offsets[at : to + 1] - offsets[at]
        at = to


def word_tables(column: pa.Array, most: int = SLICE_BYTES) -> Iterator[tuple[int, int, WordTable]]:
    """The word table of each slice of a column, with the rows it covers."""
    for at, to, data, offsets in slices(column, most):
        yield at, to, word_table(data, offsets)
