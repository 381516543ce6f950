"""Find passages that repeat across documents with a sparse suffix array.

Only suffixes that begin at content-selected places are kept: in every run of
``WINDOW`` words, the one where the hash of the next ``SEED`` words is lowest.
Equal passages select equal places, so two copies of ``SEED + WINDOW - 1`` words
share a suffix start. Suffixes are sorted by hashes of their next words, then by
document and place. Neighbours that begin alike are extended left and right,
word by word, to the whole common passage; it counts from ``least`` words on.

The sort is by ranges over the cluster and splits groups of equal suffixes;
the rows at the borders of its parts, two a part, are compared in a second
step. Each occurrence is compared with the one before it, so the output grows
with the number of occurrences. Words are compared by hashes, A-Z as a-z.

Null, empty and short texts have no passages. Rows without an id take no part.
Of several rows with the same id, equal ones count once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roomrank.llm.batches import bound_batches
from roomrank.llm.words import mix, shingle_hashes, words
from roomrank.session import work_dir

#: With short seeds, chance repeats would stand between the copies of a passage and hide it.
SEED, WINDOW = 25, 25


def selected_places(seeds: np.ndarray, window: int = WINDOW) -> np.ndarray:
    """Places whose hash is the lowest of some run of ``window`` places; ties go to the first."""
    if len(seeds) <= window:
        return np.array([int(seeds.argmin())]) if len(seeds) else np.zeros(0, np.int64)
    runs = np.lib.stride_tricks.sliding_window_view(seeds, window)
    return np.unique(runs.argmin(axis=1) + np.arange(len(runs)))


def _suffixes(id_col: str, text_col: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(id_col)
            for part in words(batch.column(text_col)):
                rows, places, first, then = [], [], [], []
                for row, a, b in part.texts():
                    if b - a < SEED:
                        continue
                    seeds = shingle_hashes(part.hash[a:b], SEED)
                    chosen = selected_places(mix(seeds))
                    rows.append(np.full(len(chosen), row))
                    places.append(chosen)
                    first.append(seeds[chosen])
                    then.append(seeds[np.minimum(chosen + SEED, len(seeds) - 1)])
                if rows:
                    yield pa.RecordBatch.from_arrays([
                        ids.take(pa.array(np.concatenate(rows))), pa.array(np.concatenate(places), pa.int32()),
                        pa.array(np.concatenate(first).view(np.int64)), pa.array(np.concatenate(then).view(np.int64)),
                    ], ["id", "place", "seed", "then"])

    return run


def _neighbours(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Suffixes that begin like the one before them; and, as borders, a part's first and last."""
    part, last, names = TaskContext.get().partitionId(), None, ["seed", "id", "place"]
    for rows in batches:
        if not len(rows):
            continue
        rows = rows[names]
        whole = rows if last is None else pd.concat([last, rows])
        before = whole.shift(1)
        same = (whole["seed"] == before["seed"]).to_numpy()
        out = pd.DataFrame({"seed": whole["seed"], "id": whole["id"], "place": whole["place"]})[same]
        out = out.assign(other=whole["id"].to_numpy()[:-1][same[1:]], other_place=whole["place"].to_numpy()[:-1][same[1:]], border=-1)
        yield out
        if last is None:
            yield rows.iloc[:1].assign(other=0, other_place=0, border=2 * part)
        last = rows.iloc[-1:]
    if last is not None:
        yield last.assign(other=0, other_place=0, border=2 * part + 1)


def _excerpts(id_col: str, text_col: str):
    """The word hashes of each text, four bytes a word."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in words(batch.column(text_col)):
                texts = [(r, a, b) for r, a, b in part.texts() if b - a >= SEED]
                if texts:
                    hashes = [(part.hash[a:b] >> np.uint64(32)).astype("<u4").tobytes() for _, a, b in texts]
                    yield pa.RecordBatch.from_arrays([batch.column(id_col).take(pa.array([r for r, _, _ in texts])), pa.array(hashes, pa.binary())], ["id", "words"])

    return run


def common_passage(a: np.ndarray, b: np.ndarray, at: int, other: int) -> tuple[int, int]:
    """(first word, end) in ``a`` of the longest common passage through ``a[at]`` and ``b[other]``."""
    right = a[at : at + len(b) - other] != b[other : other + len(a) - at]
    left = a[max(0, at - other) : at][::-1] != b[max(0, other - at) : other][::-1]
    return at - (int(left.argmax()) if left.any() else len(left)), at + (int(right.argmax()) if right.any() else len(right))


def _extended(least: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pairs in batches:
            out = []
            for row in pairs.itertuples(index=False):
                a, b = np.frombuffer(row.words, "<u4"), np.frombuffer(row.other_words, "<u4")
                done: dict[int, int] = {}  # by the distance of the two places: where the last passage ended
                for at, other in sorted(zip(row.places, row.other_places)):
                    if at >= done.get(at - other, -1) and at < len(a) and other < len(b):
                        begin, end = common_passage(a, b, at, other)
                        done[at - other] = end
                        if end - begin >= least:
                            out.append((row.id, begin, end, row.other, begin - at + other))
            yield pd.DataFrame(out, columns=["id", "first_word", "end_word", "other_id", "other_first_word"])

    return run


def repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", least: int = SEED + WINDOW - 1) -> DataFrame:
    """(id, first_word, end_word, other_id, other_first_word) of passages of ``least`` words or more.

    Word numbers count from 0. Occurrences of a passage form a chain, so each
    document that holds it is in the result as ``id`` or ``other_id``. Only where the seed of a passage
    also begins other, shorter repeats can one of these stand between two
    occurrences and hide a passage that has no second selected place.
    """
    if least < SEED + WINDOW - 1:
        raise ValueError(f"passages under {SEED + WINDOW - 1} words may share no selected place")
    spark = docs.sparkSession
    work_dir(spark)
    docs = bound_batches(docs).where(F.col(id_col).isNotNull()).select(F.col(id_col).cast("long").alias(id_col), text_col)
    suffixes = docs.mapInArrow(_suffixes(id_col, text_col), "id long, place int, seed long, then long")
    order = ["seed", "then", "id", "place"]
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = suffixes.repartitionByRange(parts, *order).sortWithinPartitions(*order)
    found = ordered.mapInPandas(_neighbours, "seed long, id long, place int, other long, other_place int, border int").checkpoint()
    borders = Window.orderBy("border")
    across = found.where("border >= 0").select(
        "seed", "id", "place", F.lag("id").over(borders).alias("other"), F.lag("place").over(borders).alias("other_place"), F.lag("seed").over(borders).alias("before"), "border"
    ).where("seed = before and border % 2 = 0")
    names = ["id", "place", "other", "other_place"]
    seeds = found.where("border < 0").select(*names).union(across.select(*names)).where("id <> other")
    pairs = seeds.groupBy("id", "other").agg(F.collect_list(F.struct("place", "other_place")).alias("at"))
    pairs = pairs.select("id", "other", F.col("at.place").alias("places"), F.col("at.other_place").alias("other_places"))
    texts = docs.mapInArrow(_excerpts(id_col, text_col), "id long, words binary")
    needed = pairs.select("id").union(pairs.select("other")).distinct()
    texts = texts.join(needed, "id", "left_semi").dropDuplicates(["id", "words"]).checkpoint()
    ready = pairs.join(texts, "id").join(texts.select(F.col("id").alias("other"), F.col("words").alias("other_words")), "other")
    kinds = "id long, first_word long, end_word long, other_id long, other_first_word long"
    return ready.mapInPandas(_extended(least), kinds).distinct().withColumnRenamed("id", id_col)
