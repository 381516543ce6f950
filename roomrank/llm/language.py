"""Language identification by cross-parsing.

For each language, a suffix automaton of sample text accepts exactly what
occurs in it. A document is cut greedily into the longest phrases that the
automaton accepts; the language that needs the fewest, weighted by the length
of its sample, wins. Letters are lower-cased, other characters part words.

Null texts and texts without letters get ``und`` with score 0, as do all texts
when there was nothing to learn from.
"""

from __future__ import annotations

import sys
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roomrank.llm.batches import bound_batches
from roomrank.llm.words import slices

SYMBOLS = 64
BREAK, OTHER = 0, SYMBOLS - 1
#: Letters that are walked through at a time; a longer text starts a new phrase after so many.
PIECE = 256


class LanguageModel(NamedTuple):
    """``step[state + symbol]`` is the next state, or ``~next`` where a phrase ends before the symbol."""

    names: list[str]
    symbols: np.ndarray
    step: np.ndarray
    roots: np.ndarray
    weights: np.ndarray


def _symbol_table(texts: list[str]) -> np.ndarray:
    """The most frequent letters get symbols of their own, other letters share one."""
    letters = Counter(c for text in texts for c in text if c.isalpha())
    table = np.fromiter((OTHER if chr(c).isalpha() else BREAK for c in range(sys.maxunicode + 1)), np.uint8, sys.maxunicode + 1)
    for k, (letter, _) in enumerate(sorted(letters.items(), key=lambda x: (-x[1], x[0]))[: SYMBOLS - 2]):
        table[ord(letter)] = k + 1
    return table


def _symbols(text: str, table: np.ndarray) -> np.ndarray:
    """The symbols of a text in lower case, with one break between words."""
    points = np.frombuffer(text.lower().encode("utf-32-le", "replace"), np.uint32)
    found = table[points]
    kept = found != BREAK
    kept[1:] |= found[:-1] != BREAK
    return found[kept]


def suffix_automaton(text: list[int]) -> list[dict[int, int]]:
    """Transitions of the automaton of all substrings; state 0 is the start."""
    following: list[dict[int, int]] = [{}]
    link, length, last = [-1], [0], 0
    for symbol in text:
        new = len(following)
        following.append({})
        length.append(length[last] + 1)
        link.append(0)
        at = last
        while at >= 0 and symbol not in following[at]:
            following[at][symbol] = new
            at = link[at]
        if at >= 0:
            target = following[at][symbol]
            if length[target] != length[at] + 1:
                copy = len(following)
                following.append(dict(following[target]))
                length.append(length[at] + 1)
                link.append(link[target])
                link[target] = copy
                while at >= 0 and following[at].get(symbol) == target:
                    following[at][symbol] = copy
                    at = link[at]
                target = copy
            link[new] = target
        last = new
    return following


def learn_languages(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang", rows: int = 24, usual_chars: int = 5000) -> LanguageModel:
    """Learn from at most ``rows`` different texts a language, each taken whole.

    Texts of up to ``usual_chars`` characters come first, by hash, so the choice
    doesn't depend on partitions or copies; if there are too few, the shortest
    of the longer ones follow. The model takes at most 512 bytes a character.
    """
    usable = labelled.where(F.col(lang_col).isNotNull() & (F.length(F.trim(text_col)) > 0)).select(
        F.col(lang_col).alias("lang"), F.xxhash64(text_col).alias("hash"), F.greatest(F.length(text_col), F.lit(usual_chars)).alias("size"), F.col(text_col).alias("text")
    )
    order = Window.partitionBy("lang").orderBy("size", "hash")
    chosen = usable.select("lang", "hash", "size").distinct().withColumn("place", F.row_number().over(order)).where(F.col("place") <= rows)
    drawn = usable.drop("size").join(F.broadcast(chosen), ["lang", "hash"]).select("lang", "place", "text").dropDuplicates(["lang", "place"])
    texts: dict[str, list[str]] = {}
    for row in drawn.orderBy("lang", "place").collect():
        texts.setdefault(row["lang"], []).append(row["text"].lower())
    table = _symbol_table([t for own in texts.values() for t in own])
    steps, roots, weights, names, base = [], [], [], [], 0
    for name, own in texts.items():
        symbols = _symbols(" ".join(own), table)
        if not (symbols != BREAK).any():
            continue
        following = suffix_automaton([int(x) for x in symbols])
        first = np.full(SYMBOLS, base, np.int32)
        for symbol, state in following[0].items():
            first[symbol] = base + state * SYMBOLS
        step = np.tile(~first, (len(following), 1))
        for state, moves in enumerate(following):
            step[state, list(moves)] = [base + x * SYMBOLS for x in moves.values()]
        names.append(name)
        steps.append(step.ravel())
        roots.append(base)
        weights.append(np.log(len(symbols) + 1))
        base += step.size
    return LanguageModel(names, table, np.concatenate(steps) if steps else np.zeros(0, np.int32), np.array(roots, np.int32), np.array(weights))


def count_phrases(model: LanguageModel, texts: list[str]) -> np.ndarray:
    """Phrases that each text needs in each language; 0 for texts without letters."""
    parts, owner = [], []
    for k, text in enumerate(texts):
        found = _symbols(text, model.symbols)
        if (found != BREAK).any():
            parts.append(found)
            owner.append(k)
    counts = np.zeros((len(texts), len(model.names)))
    if not parts or not model.names:
        return counts
    sizes = np.array([len(p) for p in parts])
    pieces = -(-sizes // PIECE)
    rows = np.full(pieces.sum() * PIECE, 255, np.uint8)
    begins = np.r_[0, np.cumsum(pieces)[:-1]] * PIECE
    for part, at in zip(parts, begins):
        rows[at : at + len(part)] = part
    rows = rows.reshape(-1, PIECE)
    lengths = np.full(len(rows), PIECE)
    lengths[np.cumsum(pieces) - 1] = sizes - (pieces - 1) * PIECE
    order = np.argsort(-lengths, kind="stable")  # all pieces take each step together; short ones drop out
    columns, alive = np.ascontiguousarray(rows[order].T), np.searchsorted(-lengths[order], -np.arange(PIECE), "left")
    state = np.repeat(model.roots[:, None], len(rows), axis=1)
    phrases = np.ones(state.shape, np.int32)
    for symbols, n in zip(columns, alive):
        if not n:
            break
        moved = model.step[state[:, :n] + symbols[:n]]
        ended = moved < 0
        phrases[:, :n] += ended
        state[:, :n] = np.where(ended, ~moved, moved)
    own = np.repeat(owner, pieces)[order]
    for k in range(len(model.names)):
        counts[:, k] = np.bincount(own, phrases[k], len(texts))
    return counts


def detect_language(docs: DataFrame, model: LanguageModel, text_col: str = "text", lang_out: str = "lang_pred", score_out: str = "score") -> DataFrame:
    """Add the language of every whole text and a score from 0 to 1; other columns stay, the text goes."""
    kept = docs.select(*[f"`{c}`" for c in docs.columns if c not in (lang_out, score_out) or c == text_col])
    fields = [f for f in kept.schema if f.name not in (text_col, lang_out, score_out)]
    fields += [T.StructField(lang_out, T.StringType()), T.StructField(score_out, T.DoubleType())]
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        for batch in batches:
            column = pc.fill_null(batch.column(text_col), "")
            counts = np.zeros((len(batch), len(known.names)))
            ends = np.r_[0, np.cumsum(pc.binary_length(column).to_numpy(zero_copy_only=False).astype(np.int64))]
            for at, to in slices(ends, 2_000_000):
                counts[at:to] = count_phrases(known, column.slice(at, to - at).to_pylist())
            names, scores = ["und"] * len(batch), np.zeros(len(batch))
            if known.names:
                found = counts[:, 0] > 0
                rates = np.where(found[:, None], counts * known.weights, 1.0)
                best = rates.argmin(axis=1)
                shares = (rates.min(axis=1, keepdims=True) / rates) ** 4
                scores = np.where(found, 1 / shares.sum(axis=1), 0.0)
                names = [known.names[b] if f else "und" for b, f in zip(best, found)]
            new = {lang_out: pa.array(names, pa.string()), score_out: pa.array(scores, pa.float64())}
            yield pa.RecordBatch.from_pydict({f.name: new.get(f.name, None) if f.name in new else batch.column(f.name) for f in fields})

    return bound_batches(kept).mapInArrow(run, T.StructType(fields))
