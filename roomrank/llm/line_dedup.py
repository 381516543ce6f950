"""Delete lines that an earlier document already has, by aligning pairs of documents.

Telling runs of lines lead from a document to the first one that has them: a
line of 20 characters, or the shortest run of neighbouring lines that begins or
ends at a line and has 40. Shorter ones recur by chance and lead nowhere. Each
pair of documents is aligned as a patience diff does: of the runs that both
have, the longest series that stands in the same order in both. The aligned
blocks go from the later document, with the short lines inside them.

Which lines go depends on the documents that share them, not on how many others
there are. A run that a document repeats is matched to its repetitions in order.

Documents are ordered by id. Lines are equal if they differ at most in case
and in outer white space. Null and empty texts stay as they are; of repeated
ids each row is cut alike.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roomrank.llm.batches import bound_batches
from roomrank.llm.words import mix, run_hashes

#: Characters that tell a copy from chance: of a line by itself, and of a run of short lines.
LINE_CHARS, RUN_CHARS = 20, 40


def line_runs(chars: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and end line of each telling run; text k has lines ``offsets[k]:offsets[k + 1]``."""
    total = np.r_[0, np.cumsum(chars, dtype=np.int64)]
    line, sizes = np.arange(len(chars)), np.diff(offsets)
    end = np.searchsorted(total, total[:-1] + RUN_CHARS, "left")
    first = np.searchsorted(total, total[1:] - RUN_CHARS, "right") - 1
    onward, back, lone = end <= np.repeat(offsets[1:], sizes), first >= np.repeat(offsets[:-1], sizes), chars >= LINE_CHARS
    runs = np.unique(np.c_[np.r_[line[lone], line[onward], first[back]], np.r_[line[lone] + 1, end[onward], line[back] + 1]], axis=0)
    return runs[:, 0], runs[:, 1]


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        offsets = batch.column("lines").offsets.to_numpy().astype(np.int64)
        offsets -= offsets[0]
        hashes, chars = (batch.column(c).flatten().to_numpy() for c in ("lines", "chars"))
        first, end = line_runs(chars, offsets)
        row = np.searchsorted(offsets, first, "right") - 1
        run = run_hashes(hashes.view(np.uint64), first, end)
        # A document's second occurrence of a run is a run of its own, and so on.
        order = np.lexsort((first, run, row))
        new = np.r_[True, (np.diff(row[order]) != 0) | (run[order][1:] != run[order][:-1])][: len(run)]
        place = np.arange(len(run))
        turn = np.empty(len(run), np.uint64)
        turn[order] = place - np.maximum.accumulate(np.where(new, place, 0))
        run = np.where(turn > 0, mix(run + turn), run).view(np.int64)
        span = (first - offsets[row] << 32) + end - offsets[row]
        yield pa.RecordBatch.from_arrays([batch.column("id").take(pa.array(row)), pa.array(run), pa.array(span)], ["id", "run", "span"])


def longest_rising(values: np.ndarray) -> np.ndarray:
    """Places of a longest series of values that never falls."""
    if (np.diff(values) >= 0).all():
        return np.arange(len(values))
    tops: list[int] = []
    ends: list[int] = []
    before = np.empty(len(values), np.int64)
    for k, value in enumerate(values.tolist()):
        pile = bisect_right(tops, value)
        before[k] = ends[pile - 1] if pile else -1
        tops[pile : pile + 1], ends[pile : pile + 1] = [value], [k]
    series = [ends[-1]]
    while before[series[-1]] >= 0:
        series.append(before[series[-1]])
    return np.array(series[::-1])


def _aligned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Lines of each document in the blocks that it shares with each earlier one."""
    for batch in batches:
        shared = batch.column("shared")
        pair, span, theirs = (shared.flatten().field(c).to_numpy() for c in ("pair", "span", "theirs"))
        row = np.repeat(np.arange(len(batch)), np.diff(shared.offsets.to_numpy()))
        order = np.lexsort((theirs, span, pair, row))
        pair, span, theirs, row = pair[order], span[order], theirs[order] >> 32, row[order]
        edges = np.flatnonzero(np.r_[True, (np.diff(row) != 0) | (np.diff(pair) != 0), True])
        kept = [a + longest_rising(theirs[a:b]) for a, b in zip(edges[:-1], edges[1:])] if len(row) else []
        kept = np.concatenate(kept) if kept else np.zeros(0, np.int64)
        own = np.searchsorted(row[kept], np.arange(len(batch) + 1))
        cut = [_lines_of(span[kept[a:b]]) for a, b in zip(own[:-1], own[1:])]
        yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(cut, pa.list_(pa.int32()))], ["id", "cut"])


def _lines_of(spans: np.ndarray) -> np.ndarray:
    first, end = spans >> 32, spans & 0xFFFFFFFF
    depth = np.zeros(end.max(initial=0) + 1, np.int64)
    np.add.at(depth, first, 1)
    np.add.at(depth, end, -1)
    return np.flatnonzero(np.cumsum(depth)).astype(np.int32)


def _without_lines(text: pd.Series, cut: pd.Series) -> pd.Series:
    def left(t: str | None, lines: object) -> str | None:
        if t is None or lines is None:
            return t
        gone = set(lines)
        return "\n".join(x for k, x in enumerate(t.split("\n")) if k not in gone)

    return pd.Series([left(t, lines) for t, lines in zip(text, cut)], dtype=object)


def repeated_lines(docs: DataFrame, doc_id: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, cut): the numbers from 0 of the lines that an earlier document has, for documents with any."""
    lines = F.split(F.col(text_col), "\n")
    hashed = bound_batches(docs).where(F.col(doc_id).isNotNull() & (F.length(text_col) > 0)).select(
        F.col(doc_id).alias("id"),
        F.transform(lines, lambda x: F.xxhash64(F.lower(F.trim(x)))).alias("lines"),
        F.transform(lines, lambda x: F.length(F.trim(x))).alias("chars"),
    )
    kind = docs.schema[doc_id].dataType
    runs = hashed.mapInArrow(_runs, T.StructType([T.StructField("id", kind), T.StructField("run", T.LongType()), T.StructField("span", T.LongType())]))
    first = runs.groupBy("run").agg(F.min(F.struct("id", "span")).alias("first"), F.max("id").alias("last")).where("last > first.id").select("run", "first")
    shared = runs.join(first, "run").where("id > first.id").select("id", F.struct(F.xxhash64("first.id").alias("pair"), "span", F.col("first.span").alias("theirs")).alias("shared"))
    # The runs of one document: as many as it has lines, at most three for each.
    pairs = shared.groupBy("id").agg(F.collect_list("shared").alias("shared"))
    return pairs.mapInArrow(_aligned, T.StructType([T.StructField("id", kind), T.StructField("cut", T.ArrayType(T.IntegerType()))]))


def delete_repeated_lines(docs: DataFrame, doc_id: str = "doc_id", text_col: str = "text", count_col: str = "n_cut_lines") -> DataFrame:
    """The documents without repeated lines, and how many each lost."""
    cut = repeated_lines(docs, doc_id, text_col).select(F.col("id").alias("__id"), F.col("cut").alias("__cut"))
    joined = bound_batches(docs).drop(count_col).join(cut, F.col(doc_id) == F.col("__id"), "left")
    return (
        joined.withColumn(text_col, F.pandas_udf(_without_lines, "string")(F.col(text_col), F.col("__cut")))
        .withColumn(count_col, F.greatest(F.size("__cut"), F.lit(0)).cast("long"))
        .drop("__id", "__cut")
    )
