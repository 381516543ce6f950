"""Words and word shingles of whole Arrow text columns, as 64-bit hashes.

A word is a longest run of bytes other than space, tab, line feed, vertical
tab, form feed and carriage return; A-Z count as a-z unless case matters. Everything works on the
column's bytes at once, so cost and memory follow the text's length. Texts are
handled in slices of bounded size (a single longer text is a slice of its own).
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1_000_000
SHINGLE_WORDS = 5

_BLANK = np.zeros(256, bool)
_BLANK[[0x20, *range(0x09, 0x0E)]] = True
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 bits (a bijection)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def _byte_codes(fold_case: bool) -> np.ndarray:
    codes = np.arange(256, dtype=np.uint64)
    if fold_case:
        codes[65:91] += np.uint64(32)
    return mix((codes + np.uint64(1)) * _MULTIPLIER)


_CODES = {fold_case: _byte_codes(fold_case) for fold_case in (True, False)}
_SHINGLE_FACTORS = mix(np.arange(1, 65, dtype=np.uint64) * _MULTIPLIER) | np.uint64(1)
_tables = np.ones((2, 1), np.uint64)


def _power_tables(length: int) -> np.ndarray:
    """Powers of the multiplier and of its inverse modulo 2**64."""
    global _tables
    if _tables.shape[1] < length:
        steps = np.empty((2, length), np.uint64)
        steps[0], steps[1] = _MULTIPLIER, np.uint64(pow(int(_MULTIPLIER), -1, 2**64))
        steps[:, 0] = 1
        _tables = np.cumprod(steps, axis=1, dtype=np.uint64)
    return _tables


class Words(NamedTuple):
    """Words of a slice of texts: text k has words ``first[k]:first[k + 1]``.

    ``start`` and ``end`` are byte positions inside the word's own text.
    """

    row: int
    first: np.ndarray
    hash: np.ndarray
    start: np.ndarray
    end: np.ndarray

    def texts(self) -> Iterator[tuple[int, int, int]]:
        """(row number in the column, first word, end word) of every text."""
        for k in range(len(self.first) - 1):
            yield self.row + k, int(self.first[k]), int(self.first[k + 1])


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The column's UTF-8 bytes and each text's offsets; null counts as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column.cast(pa.large_string()), "")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1] if offsets else np.zeros(1, np.int64)
    return np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8), offsets


def slices(offsets: np.ndarray, limit: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Row ranges of at most ``limit`` bytes, or of one row."""
    at, rows = 0, len(offsets) - 1
    while at < rows:
        to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + limit, "right")) - 1)
        yield at, min(to, rows)
        at = min(to, rows)


def words(column: pa.Array, fold_case: bool = True) -> Iterator[Words]:
    data, offsets = text_bytes(column)
    codes = _CODES[fold_case]
    for at, to in slices(offsets):
        own = offsets[at : to + 1] - offsets[at]
        part = data[offsets[at] : offsets[to]]
        size = len(part)
        solid = np.zeros(size + 2, bool)
        solid[1:-1] = ~_BLANK[part]
        starts, ends = solid[1:] & ~solid[:-1], solid[:-1] & ~solid[1:]
        inner = own[(own > 0) & (own < size)]
        starts[inner] |= solid[inner + 1]  # words don't continue from one text into the next
        ends[inner] |= solid[inner]
        start, end = np.flatnonzero(starts), np.flatnonzero(ends)
        power, inverse = _power_tables(max(size + 1, SLICE_BYTES + 1))
        total = np.zeros(size + 1, np.uint64)
        np.cumsum(codes[part] * power[:size], out=total[1:])
        hashed = mix((total[end] - total[start]) * inverse[start] + (end - start).astype(np.uint64))
        base = own[np.searchsorted(own, start, "right") - 1] if len(start) else start
        yield Words(at, np.searchsorted(start, own), hashed, start - base, end - base)


def shingle_hashes(word: np.ndarray, size: int = SHINGLE_WORDS) -> np.ndarray:
    """A hash for every run of ``size`` words; for fewer words, one for all of them."""
    if not len(word):
        return word
    size = min(size, len(word))
    count = len(word) - size + 1
    total = np.full(count, np.uint64(size), np.uint64)
    for k in range(size):
        total += word[k : k + count] * _SHINGLE_FACTORS[k]
    return mix(total)


def run_hashes(hashes: np.ndarray, first: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A hash for each run ``first:end`` of the given hashes, whatever its length."""
    power, inverse = _power_tables(len(hashes) + 1)
    total = np.zeros(len(hashes) + 1, np.uint64)
    np.cumsum(mix(hashes) * power[: len(hashes)], out=total[1:])
    return mix((total[end] - total[first]) * inverse[first] + (end - first).astype(np.uint64))


def shingle_sets(column: pa.Array, size: int = SHINGLE_WORDS) -> Iterator[np.ndarray]:
    """The distinct shingle hashes of each text, ascending."""
    for part in words(column):
        for _, a, b in part.texts():
            yield np.unique(shingle_hashes(part.hash[a:b], size))
