"""Find stretches of text that repeat themselves over and over, and keep them once.

A run is a stretch of consecutive words in which words ``period`` apart are
equal, for the smallest such period, at least three periods long, and that no
neighbouring word extends. Runs are found at dyadic scales: the text is cut
into blocks of 8, 16, 32 ... words, and a run whose period is between a block's
length and twice that holds a whole block and its copy one period further on.
The sum of squared differences between a block and each place of the window
behind it, as an exact convolution by number-theoretic transforms, is zero at
such copies. Their distances are then extended to both sides.

Words are compared exactly, upper and lower case apart. Texts are never cut;
null and empty texts have no words and no runs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from roomrank.llm.batches import bound_batches
from roomrank.llm.words import mix, text_bytes, words

#: Words that a run has at least, and periods that fit into it.
LEAST_WORDS, LEAST_PERIODS = 24, 3
#: Blocks of the first scale; it covers all periods below twice that.
FIRST_BLOCK = 8
#: Numbers that one batch of transforms holds.
TRANSFORM_NUMBERS = 2**20

_PRIME = 15 * 2**27 + 1  # has roots of unity for every power of two up to 2**27
_P = np.uint64(_PRIME)
_ROOT = 31
_roots: dict[tuple[int, bool], np.ndarray] = {}


def _powers(base: int, count: int) -> np.ndarray:
    out = np.ones(1, np.uint64)
    while len(out) < count:
        out = np.concatenate([out, out * np.uint64(pow(base, len(out), _PRIME)) % _P])
    return out[:count]


def _turns(size: int, back: bool) -> np.ndarray:
    if (size, back) not in _roots:
        root = pow(_ROOT, (_PRIME - 1) // size, _PRIME)
        _roots[size, back] = _powers(pow(root, -1, _PRIME) if back else root, size // 2)
    return _roots[size, back]


def transform(rows: np.ndarray) -> np.ndarray:
    """Number-theoretic transform of each row; the results stand in bit-reversed order."""
    size = rows.shape[1]
    half = size // 2
    while half:
        pairs = rows.reshape(len(rows), -1, 2, half)
        a, b = pairs[:, :, 0], pairs[:, :, 1]
        rows = np.stack([(a + b) % _P, (a + _P - b) * _turns(2 * half, False) % _P], axis=2)
        half //= 2
    return rows.reshape(-1, size)


def transform_back(rows: np.ndarray) -> np.ndarray:
    """The inverse of ``transform``, times the rows' length."""
    size = rows.shape[1]
    half = 1
    while half < size:
        pairs = rows.reshape(len(rows), -1, 2, half)
        a, b = pairs[:, :, 0], pairs[:, :, 1] * _turns(2 * half, True) % _P
        rows = np.stack([(a + b) % _P, (a + _P - b) % _P], axis=2)
        half *= 2
    return rows.reshape(-1, size)


def squared_differences(blocks: np.ndarray, windows: np.ndarray) -> np.ndarray:
    """Sum of squared differences, modulo the prime, between each block and every place of its window."""
    length, width = blocks.shape[1], windows.shape[1]
    size = 1 << (width - 1).bit_length()
    both = np.zeros((2, len(blocks), size), np.uint64)
    both[0, :, :length] = blocks[:, ::-1]
    both[1, :, :width] = windows
    block, window = transform(both.reshape(-1, size)).reshape(both.shape)
    # Sums that wrap around the transform's end only reach places before the first whole one.
    product = transform_back(block * window % _P)[:, length - 1 : width] * np.uint64(pow(size, -1, _PRIME)) % _P
    squares = np.zeros((len(windows), width + 1), np.uint64)
    np.cumsum(windows * windows % _P, axis=1, out=squares[:, 1:])
    own = (blocks * blocks % _P).sum(axis=1)[:, None]
    return (own + squares[:, length:] - squares[:, :-length] + np.uint64(2) * (_P - product)) % _P


class _Stretches:
    """How far two places of a sequence stay equal, by hashes of whole stretches."""

    def __init__(self, codes: np.ndarray):
        self.codes, self.size = codes, len(codes)
        self.power = np.full(self.size + 1, 0x9E3779B97F4A7C15, np.uint64)
        self.power[0] = 1
        np.cumprod(self.power, out=self.power)
        self.total = np.zeros(self.size + 1, np.uint64)
        np.cumsum(mix(codes) * self.power[:-1], out=self.total[1:])

    def _equal(self, a: np.ndarray, b: np.ndarray, length: np.ndarray) -> np.ndarray:
        left = (self.total[a + length] - self.total[a]) * self.power[b - a]
        return left == self.total[b + length] - self.total[b]

    def extend(self, at: np.ndarray, far: np.ndarray, back: bool) -> np.ndarray:
        """Words that stay equal from ``at`` and ``at + far`` on, or before them."""
        room = at if back else self.size - (at + far)
        low, step = np.zeros_like(at), 1 << int(room.max(initial=0)).bit_length()
        while step:
            more = low + step
            fits = more <= room
            start = np.where(fits, at - more if back else at, 0)
            fits &= self._equal(start, start + np.where(fits, far, 0), np.where(fits, more, 0))
            low = np.where(fits, more, low)
            step //= 2
        return low


def _pieces(codes: np.ndarray, start: int, end: int, period: int) -> Iterator[tuple[int, int]]:
    """Parts of a stretch that keep the period, compared word by word; one part unless its hashes lied."""
    same = np.zeros(end - period - start + 2, bool)
    same[1:-1] = codes[start : end - period] == codes[start + period : end]
    changes = np.flatnonzero(same[1:] != same[:-1])
    for first, last in changes.reshape(-1, 2).tolist():
        yield start + first, start + last + period


def _spanned(starts: np.ndarray, ends: np.ndarray, at: np.ndarray) -> np.ndarray:
    """The furthest end of the stretches that begin at or before each place."""
    if not len(starts):
        return np.full(len(at), -1)
    order = np.argsort(starts, kind="stable")
    furthest = np.maximum.accumulate(ends[order])
    place = np.searchsorted(starts[order], at, "right") - 1
    return np.where(place >= 0, furthest[np.maximum(place, 0)], -1)


def find_runs(codes: np.ndarray, longest: int | None = None) -> np.ndarray:
    """(start, length, period) of every run in a sequence of 64-bit codes, by start, then period.

    ``longest`` bounds the length of a run, if it is known.
    """
    size = len(codes)
    longest = min(size, longest or size)
    if longest < LEAST_WORDS:
        return np.zeros((0, 3), np.int64)
    _, number = np.unique(codes, return_inverse=True)
    order = np.argsort(number, kind="stable")
    again = np.full(size, size)  # distance to the same word's next place
    same = number[order[1:]] == number[order[:-1]]
    again[order[:-1][same]] = (order[1:] - order[:-1])[same]
    residues = mix(number.astype(np.uint64) + np.uint64(1)) % _P
    stretches = None
    found: dict[tuple[int, int], int] = {}
    block, widest = FIRST_BLOCK, again[: size // FIRST_BLOCK * FIRST_BLOCK].reshape(-1, FIRST_BLOCK).max(axis=1)
    while LEAST_PERIODS * max(block, FIRST_BLOCK) <= longest:
        first = 1 if block == FIRST_BLOCK else block
        known = np.array([(s, e) for s, e in found], np.int64).reshape(-1, 2)
        # All words of a copied block come again within the copy's distance.
        at = np.flatnonzero(widest < 2 * block) * block
        at = at[at + 2 * block <= size]
        spanned = _spanned(known[:, 0], known[:, 1], at)
        # Where a run with a shorter period holds a block and its copy, that period explains the copy.
        open_ = spanned < at + 3 * block - 1
        at, spanned = at[open_], spanned[open_]
        width = 3 * block - 1 - first
        rows = max(1, TRANSFORM_NUMBERS // (4 * block))
        for part in range(0, len(at), rows):
            begin, end = at[part : part + rows], spanned[part : part + rows]
            places = begin[:, None] + first + np.arange(width)
            inside = places < size
            windows = np.where(inside, residues[np.minimum(places, size - 1)], 0)
            zero = squared_differences(residues[begin[:, None] + np.arange(block)], windows) == 0
            row, far = np.nonzero(zero)
            start, far = begin[row], far + first
            fits = (start + far + block <= size) & (start + far + block > end[row])
            start, far = start[fits], far[fits]
            if not len(start):
                continue
            stretches = stretches or _Stretches(codes)
            left = start - stretches.extend(start, far, back=True)
            right = start + stretches.extend(start, far, back=False) + far
            enough = right - left >= np.maximum(LEAST_WORDS, LEAST_PERIODS * far)
            for s, e, p in sorted(set(zip(left[enough].tolist(), right[enough].tolist(), far[enough].tolist()))):
                for piece in _pieces(codes, s, e, p):
                    if piece[1] - piece[0] >= max(LEAST_WORDS, LEAST_PERIODS * p):
                        found[piece] = min(p, found.get(piece, p))
        widest = widest[: len(widest) // 2 * 2].reshape(-1, 2).max(axis=1)
        block *= 2
    rows = sorted((s, p, e - s) for (s, e), p in found.items())
    return np.array(rows, np.int64).reshape(-1, 3)[:, [0, 2, 1]]


RUNS = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))


def _collapse(column: pa.Array) -> Iterator[tuple[pa.Array, pa.Array]]:
    """The runs of each text and the text without repetitions, slice by slice."""
    data, offsets = text_bytes(column)
    for part in words(column, fold_case=False):
        texts = len(part.first) - 1
        own = offsets[part.row : part.row + texts + 1] - offsets[part.row]
        text_of = np.repeat(np.arange(texts), np.diff(part.first))
        # A code of its own behind each text keeps runs from going on into the next one.
        first = part.first + np.arange(texts + 1)
        codes = np.empty(len(part.hash) + texts, np.uint64)
        codes[np.arange(len(part.hash)) + text_of] = part.hash
        codes[first[1:] - 1] = mix(np.arange(texts, dtype=np.uint64) + np.uint64(2**63))
        runs = find_runs(codes, int(np.diff(part.first).max(initial=0)))
        in_text = np.searchsorted(first, runs[:, 0], "right") - 1
        change = np.zeros(len(codes) + 1, np.int64)
        np.add.at(change, runs[:, 0] + runs[:, 2], 1)
        np.add.at(change, runs[:, 0] + runs[:, 1], -1)
        kept = (np.cumsum(change)[:-1] == 0)[np.arange(len(part.hash)) + text_of]
        spots = np.searchsorted(in_text, np.arange(texts + 1))
        fields = [pa.array(values) for values in (runs[:, 0] - first[in_text], runs[:, 1], runs[:, 2])]
        yield (
            pa.ListArray.from_arrays(pa.array(spots, pa.int32()), pa.StructArray.from_arrays(fields, fields=list(RUNS.value_type))),
            _joined(data[offsets[part.row] : offsets[part.row + texts]], own, part.start + own[text_of], part.end + own[text_of], text_of, kept),
        )


def _joined(data: np.ndarray, own: np.ndarray, start: np.ndarray, end: np.ndarray, text_of: np.ndarray, kept: np.ndarray) -> pa.Array:
    """The kept words of each text with one space between them."""
    start, end, text_of = start[kept], end[kept], text_of[kept]
    later = np.zeros(len(start), bool)
    later[1:] = text_of[1:] == text_of[:-1]
    data = data.copy()
    data[start[later] - 1] = 0x20  # there is white space before every word but a text's first
    edges = np.zeros(len(data) + 1, np.int8)
    edges[start - later] += 1
    edges[end] -= 1
    chosen = np.cumsum(edges[:-1], dtype=np.int8).astype(bool)
    size = np.zeros(len(data) + 1, np.int64)
    np.cumsum(chosen, out=size[1:])
    return pa.LargeStringArray.from_buffers(len(own) - 1, pa.py_buffer(size[own].tobytes()), pa.py_buffer(data[chosen].tobytes()))


def collapse_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, runs, text) of every row: its runs, and its words without repetitions.

    ``runs`` holds start (a word's number, from 0), length and period, by start
    and period. Of each run only the first period stays, unless another run
    repeats it; the words that stay are joined by one space.
    """

    def run(batches):
        for batch in batches:
            row = 0
            for runs, texts in _collapse(batch["text"]):
                yield pa.RecordBatch.from_arrays([batch["doc_id"].slice(row, len(texts)), runs, texts.cast(pa.string())], ["doc_id", "runs", "text"])
                row += len(texts)

    rows = bound_batches(docs.selectExpr(f"`{id_col}` as doc_id", f"`{text_col}` as text"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(run, f"doc_id {kind}, runs array<struct<start: long, length: long, period: long>>, text string")
