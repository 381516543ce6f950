"""Encoding and decoding with a SentencePiece model of the merge type (BPE).

Merging picks, again and again, the best-scored pair of neighbours, so a list
of pieces is a text's encoding exactly if every two neighbours stay apart when
their joined text is merged alone. The encoder uses that: it takes the longest
piece at each place (found by one Aho-Corasick pass), tries shorter ones where
the neighbours don't fit, steps back where none fits, and marks places that
can't be reached. Characters outside the vocabulary become byte pieces.

Null texts count as empty. Only models with byte fallback, unchanged text and
a leading space are supported; others raise ``ValueError``.
"""

from __future__ import annotations

import codecs
import os
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from roomrank.llm.batches import bound_batches

SPACE = "▁"
#: Spaces with the letters, or with the other characters, that follow them.
PARTS = re.compile(f"{SPACE}*[^\\W\\d_²³¹]+|{SPACE}*(?:[^\\w{SPACE}]|[\\d_²³¹])+|{SPACE}+")
#: Most parts whose ids a worker remembers.
REMEMBERED = 150_000


def _one_by_one(error: UnicodeError) -> tuple[str, int]:
    return "�" * (error.end - error.start), error.end


codecs.register_error("replace_each_byte", _one_by_one)


class PieceModel:
    """One model's vocabulary, with ``encode`` to packed ids and ``decode``."""

    def __init__(self, path: str):
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        ids = range(model.get_piece_size())
        self.begin, self.end = model.bos_id(), model.eos_id()
        plain = [i for i in ids if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i))]
        self.text = {i: model.id_to_piece(i) for i in plain}
        #: When merging makes a piece: the best score comes first.
        self.time = {self.text[i]: -model.get_score(i) for i in plain}
        self.byte = {int(model.id_to_piece(i)[3:5], 16): i for i in ids if model.is_byte(i)}
        probe = " Ａ  b "  # normalisers change such text
        if len(self.byte) != 256 or model.decode(model.encode(probe)) != probe or any(c not in self.time for p in self.time for c in p):
            raise ValueError(f"{path}: not a merge model with byte fallback and unchanged text")
        #: No piece reaches over the border of two parts, so each can be encoded alone.
        self.apart = all(len(PARTS.findall(p)) == 1 for p in self.time)
        self.raw = [b""] * len(ids)
        for i, piece in self.text.items():
            self.raw[i] = piece.replace(SPACE, " ").encode()
        for value, i in self.byte.items():
            self.raw[i] = bytes([value])
        #: The two parts from which merging makes a piece; it never makes pieces that are left out here.
        self.parts: dict[str, tuple[str, str]] = {}
        for piece in self.time:
            if len(piece) > 1 and (parts := self._last_merge(piece)):
                self.parts[piece] = parts
        self.own = {p: i for i, p in self.text.items() if len(p) == 1 or p in self.parts}
        self.shorter = {i: next((self.own[p[:k]] for k in range(len(p) - 1, 0, -1) if p[:k] in self.own), -1) for p, i in self.own.items()}
        self.size = [len(self.text.get(i, "")) for i in ids]
        self.finder = ahocorasick.Automaton()
        for piece, i in self.own.items():
            self.finder.add_word(piece, (len(piece), i))
        self.finder.make_automaton()
        self.fits: dict[int, bool] = {}
        self.known: dict[str, bytes] = {}
        self.earlier: dict[str, bytes] = {}

    def _last_merge(self, text: str) -> tuple[str, str] | None:
        """Merge a piece's characters; the last two parts if they end as the piece."""
        parts, last = list(text), None
        while len(parts) > 1:
            joined = [(self.time[x], k) for k in range(len(parts) - 1) if (x := parts[k] + parts[k + 1]) in self.time]
            if not joined:
                return None
            k = min(joined)[1]
            last = (parts[k], parts[k + 1])
            parts[k : k + 2] = ["".join(last)]
        return last

    def _stay_apart(self, left: str, right: str) -> bool:
        """Undo the merges at the border of two pieces, latest first, and see if another merge across it came before."""
        until, also = float("inf"), False
        while True:
            across = self.time.get(left + right)
            if across is not None and (across < until or (also and across == until)):
                return False
            a = self.time[left] if left in self.parts else -1.0
            b = self.time[right] if right in self.parts else -1.0
            if a < 0 and b < 0:
                return True
            # Of equal merges the leftmost comes first.
            if a > b:
                until, also, left = a, False, self.parts[left][1]
            else:
                until, also, right = b, True, self.parts[right][0]

    def _search(self, longest: list[int], begin: int, end: int) -> list[int]:
        """Pieces of the text's part from ``begin`` to ``end``, all of known characters."""
        taken: list[int] = []
        size, shorter, fits = self.size, self.shorter, self.fits
        failed = bytearray(end + 1)
        at, piece, before = begin, longest[begin], -1
        while at < end:
            to = at + size[piece]
            fit = not failed[to]
            if fit and before >= 0:
                pair = before << 32 | piece
                fit = fits.get(pair)
                if fit is None:
                    if len(fits) > REMEMBERED:
                        fits.clear()
                    fit = fits[pair] = self._stay_apart(self.text[before], self.text[piece])
            if fit:
                taken.append(piece)
                before, at = piece, to
                piece = longest[at]
            elif shorter[piece] >= 0:
                piece = shorter[piece]
            else:
                # Step back, and let the piece before this place be tried shorter.
                failed[at] = 1
                piece = taken.pop()
                before = taken[-1] if taken else -1
                at -= size[piece]
        return taken

    def _ids(self, text: str) -> bytes:
        longest = [-1] * (len(text) + 1)
        for last, (length, i) in self.finder.iter(text):
            longest[last - length + 1] = i  # matches come by their end, so the longest is last
        if longest.index(-1) == len(text):
            return array("I", self._search(longest, 0, len(text))).tobytes()
        out: list[int] = []
        begin = 0
        while begin < len(text):
            if longest[begin] < 0:
                out += [self.byte[b] for b in text[begin].encode("utf-8", "replace")]
                begin += 1
                continue
            end = begin + 1
            while longest[end] >= 0:
                end += 1
            out += self._search(longest, begin, end)
            begin = end
        return array("I", out).tobytes()

    def forget(self) -> None:
        """Free the memory of remembered parts and pairs."""
        self.known, self.earlier = {}, {}
        self.fits.clear()

    def encode(self, text: str) -> bytes:
        """Ids with begin and end, as little-endian unsigned 32-bit integers."""
        packed = [np.array([self.begin], "<u4").tobytes()]
        if text:
            text = SPACE + text.replace(" ", SPACE)
            known = self.known
            for part in PARTS.findall(text) if self.apart else [text]:
                ids = known.get(part)
                if ids is None:
                    ids = self.earlier.get(part) or self._ids(part)
                    if len(known) >= REMEMBERED:
                        self.earlier, self.known = known, (known := {})
                    if len(part) < 100:
                        known[part] = ids
                packed.append(ids)
        packed.append(np.array([self.end], "<u4").tobytes())
        return b"".join(packed)

    def decode(self, packed: bytes) -> str:
        raw = self.raw
        text = b"".join([raw[i] for i in np.frombuffer(packed, "<u4").tolist()])
        return text.removeprefix(b" ").decode("utf-8", "replace_each_byte")


@lru_cache(maxsize=2)
def piece_model(path: str) -> PieceModel:
    return PieceModel(path)


def encode_texts(docs: DataFrame, model: str, text_col: str = "text", ids_col: str = "ids", decoded_col: str | None = None) -> DataFrame:
    """Add each whole text's ids, packed four bytes an id, and on wish their decoded text.

    ``model`` is the model file's path on every executor. All columns of
    ``docs`` stay, but one named ``ids_col`` or ``decoded_col`` is replaced.
    """
    added = [ids_col, *([decoded_col] if decoded_col else [])]
    kept = docs.select(*[f"`{c}`" for c in docs.columns if c not in added or c == text_col])
    fields = [f for f in kept.schema if f.name not in added] + [T.StructField(ids_col, T.BinaryType())]
    fields += [T.StructField(decoded_col, T.StringType())] if decoded_col else []

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = piece_model(os.fspath(model))
        for batch in batches:
            column = batch.column(text_col)
            for at in range(0, len(batch), 500):  # ids and texts of a whole batch would need much memory
                part = batch.slice(at, 500)
                ids = [pieces.encode(t or "") for t in column.slice(at, 500).to_pylist()]
                new = {ids_col: pa.array(ids, pa.binary())}
                if decoded_col:
                    new[decoded_col] = pa.array([pieces.decode(x) for x in ids], pa.string())
                yield pa.RecordBatch.from_pydict({f.name: new[f.name] if f.name in new else part.column(f.name) for f in fields})
        pieces.forget()

    return bound_batches(kept).mapInArrow(run, T.StructType(fields))


def decode_ids(docs: DataFrame, model: str, ids_col: str = "ids", text_col: str = "text") -> DataFrame:
    """Add the text of packed ids, as ``encode_texts`` makes them; null ids give an empty text."""
    kept = docs.select(*[f"`{c}`" for c in docs.columns if c != text_col])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = piece_model(os.fspath(model))
        for batch in batches:
            texts = pa.array([pieces.decode(x or b"") for x in batch.column(ids_col).to_pylist()], pa.string())
            yield pa.RecordBatch.from_arrays([*batch.columns, texts], [*batch.schema.names, text_col])

    return bound_batches(kept).mapInArrow(run, T.StructType([*kept.schema.fields, T.StructField(text_col, T.StringType())]))
