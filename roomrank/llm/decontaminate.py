"""Find test items inside documents, however long the documents are.

Items are sketched by their lowest shingle hashes, as MinHash does. How many
an item needs follows from its size: to hold a share ``t`` of the item's ``m``
shingles, a document can miss ``m - ceil(t * m)`` of them, so it holds one of
any ``m - ceil(t * m) + 1``. The sketch finds every such document, and a count
of all the item's shingles in it decides. Items are partitioned by size, and
documents with too few shingles for a partition skip it.

Items with fewer words than a shingle are looked up among the documents' runs
of the same length. Null or empty texts hold nothing and are found nowhere.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

from roomrank.llm.batches import bound_batches
from roomrank.llm.words import SHINGLE_WORDS, shingle_hashes, words

#: Shingles of test items that one pass over the documents looks for (8 bytes each, and as much for the sketch).
PASS_SHINGLES = 2_000_000


def _item_shingles(items: DataFrame, id_col: str, text_col: str) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [part.hash[a:b] for part in words(batch.column(text_col)) for _, a, b in part.texts()]
            sets = [np.unique(shingle_hashes(t)).tobytes() for t in texts]
            yield pa.RecordBatch.from_arrays([batch.column(id_col), pa.array(sets, pa.binary()), pa.array([len(t) for t in texts], pa.int64())], ["item", "shingles", "size"])

    schema = T.StructType([T.StructField("item", items.schema[id_col].dataType), T.StructField("shingles", T.BinaryType()), T.StructField("size", T.LongType())])
    return items.select(id_col, text_col).mapInArrow(run, schema).where("length(shingles) > 0")


class _Items:
    """Test items of one pass: all shingles, and sketches by size."""

    def __init__(self, ids: list, sets: list[np.ndarray], sizes: list[int], share: float):
        self.ids, self.sets = ids, sets
        #: By number of words, the items shorter than a shingle: their hashes, ascending, and numbers.
        self.short = {}
        for size in {n for n in sizes if n < SHINGLE_WORDS}:
            own = np.array([k for k, n in enumerate(sizes) if n == size])
            hashes = np.array([sets[k][0] for k in own])
            order = np.argsort(hashes, kind="stable")
            self.short[size] = hashes[order], own[order]
        self.least = np.array([int(np.ceil(share * len(s) - 1e-9)) for s in sets])
        sketched = [s[: len(s) - n + 1] for s, n in zip(sets, self.least)]
        hashes, owners = np.concatenate(sketched), np.repeat(np.arange(len(sets)), [len(s) for s in sketched])
        size = np.array([len(s) for s in sets])[owners].astype(float)
        self.partitions = []
        for power in np.unique(np.floor(np.log2(size))):
            own = np.floor(np.log2(size)) == power
            order = np.argsort(hashes[own], kind="stable")
            self.partitions.append((int(self.least[owners[own]].min()), hashes[own][order], owners[own][order]))
        #: Most shingles fall through this table before any search.
        self.possible = np.zeros(1 << 22, bool)
        self.possible[hashes & np.uint64((1 << 22) - 1)] = True

    def found_short(self, text: np.ndarray) -> Iterator[tuple[int, int]]:
        """(item, 1) for the items shorter than a shingle inside a longer text, given as word hashes."""
        for size, (hashes, owners) in self.short.items():
            if size < len(text):
                runs = np.unique(shingle_hashes(text, size))
                place = np.minimum(np.searchsorted(runs, hashes), len(runs) - 1)
                yield from ((int(k), 1) for k in owners[runs[place] == hashes])

    def found(self, shingles: np.ndarray) -> Iterator[tuple[int, int]]:
        """(item, its shingles found) for the items of which a text holds enough."""
        likely = shingles[self.possible[shingles & np.uint64((1 << 22) - 1)]]
        if not len(likely):
            return
        candidates: set[int] = set()
        for least, hashes, owners in self.partitions:
            if least <= len(shingles):
                a, b = np.searchsorted(hashes, likely, "left"), np.searchsorted(hashes, likely, "right")
                for x, y in zip(a[b > a], b[b > a]):
                    candidates.update(owners[x:y].tolist())
        if candidates:
            distinct = np.unique(shingles)
            for k in sorted(candidates):
                place = np.minimum(np.searchsorted(distinct, self.sets[k]), len(distinct) - 1)
                count = int((distinct[place] == self.sets[k]).sum())
                if count >= self.least[k]:
                    yield k, count


def find_leaks(docs: DataFrame, items: DataFrame, doc_id: str = "doc_id", item_id: str = "item_id", text_col: str = "text", share: float = 0.75) -> DataFrame:
    """(doc_id, item_id, n_shared, containment) for each document that holds ``share`` of an item's shingles.

    Documents are read once for every ``PASS_SHINGLES`` shingles of the test
    items and never shuffled. Repeated rows give repeated results.
    """
    spark = docs.sparkSession
    known = _item_shingles(items, item_id, text_col)
    total = known.agg(F.sum(F.length("shingles") / 8)).first()[0] or 0
    passes = max(1, int(-(-total // PASS_SHINGLES)))
    schema = T.StructType([
        T.StructField(doc_id, docs.schema[doc_id].dataType), T.StructField(item_id, items.schema[item_id].dataType),
        T.StructField("n_shared", T.LongType()), T.StructField("containment", T.DoubleType()),
    ])
    item_type = to_arrow_type(items.schema[item_id].dataType)
    out = None
    for part in range(passes):
        rows = known.where(F.pmod(F.xxhash64("shingles"), F.lit(passes)) == part).collect()
        if not rows:
            continue
        shared = spark.sparkContext.broadcast(([r["item"] for r in rows], [np.frombuffer(r["shingles"], np.uint64) for r in rows], [r["size"] for r in rows]))

        def run(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            wanted = _Items(*shared.value, share)
            for batch in batches:
                hits = []
                for part in words(batch.column(text_col)):
                    for row, a, b in part.texts():
                        if b > a:
                            hits += [(row, *hit) for hit in wanted.found(shingle_hashes(part.hash[a:b], SHINGLE_WORDS))]
                            hits += [(row, *hit) for hit in wanted.found_short(part.hash[a:b])]
                row, item, count = zip(*hits) if hits else ((), (), ())
                yield pa.RecordBatch.from_arrays([
                    batch.column(doc_id).take(pa.array(row, pa.int64())),
                    pa.array([wanted.ids[k] for k in item], item_type),
                    pa.array(count, pa.int64()),
                    pa.array([n / len(wanted.sets[k]) for k, n in zip(item, count)], pa.float64()),
                ], schema.names)

        found = bound_batches(docs).select(doc_id, text_col).mapInArrow(run, schema)
        out = found if out is None else out.unionByName(found)
    return out if out is not None else spark.createDataFrame([], schema)
