"""Words and hashes of many texts at once, as arrays.

Texts are taken as UTF-8 bytes, a few megabytes at a time and always whole, so that memory is
bounded by the slice size or the longest text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SLICE_BYTES = 2 << 20
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)

BLANKS = np.array([b == 0x20 or 0x09 <= b <= 0x0D for b in range(256)])
#: Bytes of words made of ASCII letters, digits and anything beyond ASCII.
ALPHANUMERIC = np.array([0x30 <= b <= 0x39 or 0x41 <= b <= 0x5A or 0x61 <= b <= 0x7A or b >= 0x80 for b in range(256)])


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (the finaliser of splitmix64)."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


#: A random value for each byte; FOLDED gives A-Z the values of a-z.
BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))
FOLDED = BYTE_VALUES[[b + 32 if 0x41 <= b <= 0x5A else b for b in range(256)]]

_powers: list[np.ndarray] = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of the hash base and of its inverse, modulo 2**64."""
    if len(_powers[0]) < n:
        for k, base in enumerate((_BASE, _INVERSE)):
            steps = np.full(max(n, SLICE_BYTES + 1), base, np.uint64)
            steps[0] = 1
            _powers[k] = np.multiply.accumulate(steps)
    return _powers[0][:n], _powers[1][:n]


class SpanHashes:
    """Hashes of any spans of a sequence of 64-bit values, from prefix sums of a polynomial."""

    def __init__(self, values: np.ndarray):
        up, self._down = powers(len(values) + 1)
        self._sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(values * up[:-1], out=self._sums[1:])

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self._sums[ends] - self._sums[starts]) * self._down[starts])

    def rolling(self, width: int) -> np.ndarray:
        """Hashes of all spans of ``width`` values."""
        return mix((self._sums[width:] - self._sums[:-width]) * self._down[: len(self._sums) - width])


@dataclass
class Texts:
    """Some rows' texts: ``data[bounds[i]:bounds[i + 1]]`` are the bytes of row ``first + i``."""

    first: int
    data: np.ndarray
    bounds: np.ndarray

    def __len__(self) -> int:
        return len(self.bounds) - 1


@dataclass
class Words:
    """Words in text order: byte spans, hashes, and ``bounds[i]:bounds[i + 1]`` for text i."""

    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    bounds: np.ndarray


def slices(column: pa.Array, limit: int = SLICE_BYTES) -> Iterator[Texts]:
    """The rows of a string or binary column in slices of at most ``limit`` bytes or one row.
    A null counts as an empty text."""
    if column.null_count:
        column = column.fill_null("" if pa.types.is_string(column.type) or pa.types.is_large_string(column.type) else b"")
    wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64 if wide else np.int32)[column.offset : column.offset + len(column) + 1].astype(np.int64) if len(column) else np.zeros(1, np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    at = 0
    while at < len(column):
        end = max(at + 1, int(np.searchsorted(bounds, bounds[at] + limit, "right")) - 1)
        yield Texts(at, data[bounds[at] : bounds[end]], bounds[at : end + 1] - bounds[at])
        at = end


def words(texts: Texts, inside: np.ndarray, fold: bool = True) -> Words:
    """The runs of bytes for which ``inside`` is true; none crosses from text to text."""
    bounds, is_word = texts.bounds, inside[texts.data]
    full = bounds[1:] > bounds[:-1]
    opens, closes = is_word.copy(), is_word.copy()
    opens[1:] &= ~is_word[:-1]
    closes[:-1] &= ~is_word[1:]
    heads, tails = bounds[:-1][full], bounds[1:][full] - 1
    opens[heads], closes[tails] = is_word[heads], is_word[tails]
    starts, ends = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    hashes = SpanHashes((FOLDED if fold else BYTE_VALUES)[texts.data]).of(starts, ends)
    return Words(starts, ends, hashes, np.searchsorted(starts, bounds))


def list_array(values: pa.Array | np.ndarray, bounds: np.ndarray, kind: pa.DataType) -> pa.Array:
    """An Arrow list column of ``values[bounds[i]:bounds[i + 1]]``."""
    values = values if isinstance(values, pa.Array) else pa.array(values, kind)
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), values)
