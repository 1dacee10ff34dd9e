"""Words of many texts at once, as 64-bit hashes in numpy arrays.

Texts arrive as Arrow columns.  Their UTF-8 bytes lie in one buffer, so word
bounds and hashes come from whole-array steps instead of a loop over words.
A word's hash is a polynomial in its bytes, read off a running sum.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 1 << 20

#: Each byte with A-Z in lower case.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

#: Bytes of words between white space: all but space and 0x09 to 0x0D.
NON_SPACE = np.ones(256, dtype=bool)
NON_SPACE[[0x20, *range(0x09, 0x0E)]] = False
#: Bytes of words made of digits, letters and everything beyond ASCII.
ALPHANUMERIC = np.zeros(256, dtype=bool)
for _low, _high in ((0x30, 0x3A), (0x41, 0x5B), (0x61, 0x7B), (0x80, 0x100)):
    ALPHANUMERIC[_low:_high] = True

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_BYTE_VALUE = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64)
_STEP = np.random.default_rng(11).integers(1, 1 << 63, 64, dtype=np.uint64) | np.uint64(1)


class _Powers:
    """Powers of a number modulo 2**64, extended as longer texts need them."""

    def __init__(self, base: int) -> None:
        self.base, self.values = np.uint64(base), np.ones(1, dtype=np.uint64)

    def upto(self, n: int) -> np.ndarray:
        if len(self.values) < n:
            steps = np.full(max(n, CHUNK_BYTES) + 1, self.base, dtype=np.uint64)
            steps[0] = 1
            self.values = np.cumprod(steps, dtype=np.uint64)
        return self.values[:n]


_POWERS, _INVERSE_POWERS = _Powers(_BASE), _Powers(_INVERSE)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread each bit of a hash over all 64."""
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return h ^ (h >> np.uint64(33))


def text_chunks(column: pa.Array, limit: int = CHUNK_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Split a text column into runs of rows of about ``limit`` bytes.

    A column of large binary values without nulls is taken as it is.  Yields first row, end row, the bytes, and the byte offsets of the rows in
    them (one more than there are rows).  A null text counts as empty.  A text
    longer than the limit forms a run of its own and is never cut.
    """
    if not pa.types.is_large_binary(column.type):
        column = pc.fill_null(column, "").cast(pa.large_string())
    _, offsets, data = column.buffers()
    n = len(column)
    if not n:
        return
    ends = np.frombuffer(offsets, dtype=np.int64)[column.offset:column.offset + n + 1]
    data = np.frombuffer(data, dtype=np.uint8) if data else np.zeros(0, dtype=np.uint8)
    row = 0
    while row < n:
        end = max(row + 1, int(np.searchsorted(ends, ends[row] + limit, side="right")) - 1)
        yield row, end, data[ends[row]:ends[end]], ends[row:end + 1] - ends[row]
        row = end


class SliceHashes:
    """Hash any slice of a byte array in constant time."""

    def __init__(self, data: np.ndarray) -> None:
        self.total = np.zeros(len(data) + 1, dtype=np.uint64)
        np.cumsum(_BYTE_VALUE[data] * _POWERS.upto(len(data)), out=self.total[1:])
        self.shift = _INVERSE_POWERS.upto(len(data) + 1)

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self.total[ends] - self.total[starts]) * self.shift[starts])


@dataclass
class Words:
    """Words of a run of texts: byte spans, hashes, and each text's first word."""

    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray
    hashes: np.ndarray


def words(data: np.ndarray, offsets: np.ndarray, alphabet: np.ndarray, fold: bool = True) -> Words:
    """Find and hash the words of texts, with A-Z lower-cased if ``fold``.

    A word is a maximal run of bytes of ``alphabet`` in one text.
    """
    inside = alphabet[data]
    begins, stops = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    stops[:-1] &= ~inside[1:]
    edges = offsets[(offsets > 0) & (offsets < len(data))]
    begins[edges] = inside[edges]
    stops[edges - 1] = inside[edges - 1]
    starts, ends = np.flatnonzero(begins), np.flatnonzero(stops) + 1
    return Words(starts, ends, np.searchsorted(starts, offsets), SliceHashes(LOWER[data] if fold else data).of(starts, ends))


def grams(hashes: np.ndarray, n: int) -> np.ndarray:
    """Hash of each run of ``n`` consecutive words, by its first word."""
    if len(hashes) < n:
        return np.zeros(0, dtype=np.uint64)
    size = len(hashes) - n + 1
    total = np.full(size, n, dtype=np.uint64)
    for k in range(n):
        total += hashes[k:k + size] * _STEP[k]
    return mix(total)


def shingle_sets(data: np.ndarray, offsets: np.ndarray, n: int) -> list[np.ndarray]:
    """Each text's distinct ``n``-word shingles, sorted by hash.

    A text of fewer words, but not none, has its whole word sequence as its
    only shingle; a text without words has none.
    """
    found = words(data, offsets, NON_SPACE)
    all_grams = grams(found.hashes, n)
    sets = []
    for a, b in zip(found.first[:-1], found.first[1:], strict=True):
        if b - a >= n:
            sets.append(np.unique(all_grams[a:b - n + 1]))
        else:
            sets.append(grams(found.hashes[a:b], b - a) if b > a else np.zeros(0, dtype=np.uint64))
    return sets
