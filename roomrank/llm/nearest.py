"""Approximate nearest neighbours by cosine, with learned partitions.

On a sample, the graph of nearest neighbours is cut into balanced partitions
that keep neighbours together, and a small network learns which partitions a
vector's neighbours lie in. Every vector is stored in its likeliest partition;
a query searches its likeliest few, where all vectors are compared in double
precision. Partitions travel as blocks of vectors, so a partition with very
many rows is many blocks, and a block's result is at most ``k`` rows a query.

Vectors that are null, zero, of another length than most, or that hold null or
non-finite numbers take no part.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


class Router(NamedTuple):
    """Network from a vector of length 1 to the log-odds of each partition."""

    size: int
    inner: np.ndarray
    inner_bias: np.ndarray
    outer: np.ndarray
    outer_bias: np.ndarray
    probes: int = 1

    def partitions(self, vectors: np.ndarray, count: int) -> np.ndarray:
        """The likeliest partitions of each vector, best first."""
        unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
        odds = np.maximum(unit @ self.inner + self.inner_bias, 0) @ self.outer + self.outer_bias
        return np.argsort(-odds, axis=1, kind="stable")[:, :count]

    def searched(self, vectors: np.ndarray, filled: np.ndarray, least: int) -> np.ndarray:
        """Whether each vector's search takes in each partition: the likeliest ``probes``, and more until they hold ``least`` rows."""
        order = self.partitions(vectors, len(filled))
        before = np.cumsum(filled[order], axis=1) - filled[order]
        taken = np.zeros(order.shape, bool)
        np.put_along_axis(taken, order, (np.arange(len(filled)) < self.probes) | (before < least), axis=1)
        return taken


def usable_vectors(table: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """(id, vector) of the vectors that take part, whatever their length."""
    vector = F.col(vector_col).cast("array<double>")
    unfit = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return table.select(F.col(id_col).alias("id"), vector.alias("vector")).where(
        F.col("id").isNotNull() & F.col("vector").isNotNull() & ~F.coalesce(unfit, F.lit(True)) & F.exists("vector", lambda x: x != 0)
    )


def neighbour_graph(unit: np.ndarray, degree: int) -> np.ndarray:
    """The nearest other rows of each row, in blocks."""
    out = np.empty((len(unit), min(degree, len(unit) - 1)), np.int64)
    for at in range(0, len(unit), 1000):
        near = unit[at : at + 1000] @ unit.T
        near[np.arange(len(near)), at + np.arange(len(near))] = -np.inf
        out[at : at + 1000] = np.argpartition(-near, out.shape[1] - 1, axis=1)[:, : out.shape[1]] if out.shape[1] else 0
    return out


def balanced_partitions(unit: np.ndarray, graph: np.ndarray, parts: int, slack: float = 1.1, turns: int = 15) -> np.ndarray:
    """Halve along the widest direction, then move rows to where most neighbours are while there is room."""
    own = np.zeros(len(unit), np.int64)
    for level in range(parts.bit_length() - 1):
        for part in range(2**level):
            rows = np.flatnonzero(own == part)
            centred = unit[rows] - unit[rows].mean(axis=0)
            along = centred @ np.linalg.svd(centred.T @ centred)[0][:, 0]
            own[rows[np.argsort(along, kind="stable")[len(rows) // 2 :]]] += 2**level
    room = int(np.ceil(len(unit) / parts * slack))
    source = np.repeat(np.arange(len(unit)), graph.shape[1])
    for _ in range(turns):
        count = np.zeros((len(unit), parts))
        np.add.at(count, (source, own[graph.ravel()]), 1)
        np.add.at(count, (graph.ravel(), own[source]), 1)
        gain = count - count[np.arange(len(unit)), own][:, None]
        filled, moved = np.bincount(own, minlength=parts), 0
        for row in np.argsort(-gain.max(axis=1), kind="stable"):
            best = int(gain[row].argmax())
            if gain[row, best] <= 0:
                break
            if filled[best] < room:
                filled[own[row]] -= 1
                filled[best] += 1
                own[row] = best
                moved += 1
        if not moved:
            break
    return own


def train_router(unit: np.ndarray, graph: np.ndarray, own: np.ndarray, parts: int, hidden: int = 96, steps: int = 400) -> Router:
    """Learn the share of each vector's neighbours in each partition, by Adam."""
    wanted = np.zeros((len(unit), parts))
    np.add.at(wanted, (np.arange(len(unit)), own), graph.shape[1] / 2 + 1)
    np.add.at(wanted, (np.repeat(np.arange(len(unit)), graph.shape[1]), own[graph.ravel()]), 1)
    wanted /= wanted.sum(axis=1, keepdims=True)
    draw = np.random.default_rng(7)
    weights = [draw.normal(0, 1, (unit.shape[1], hidden)), np.zeros(hidden), draw.normal(0, hidden**-0.5, (hidden, parts)), np.zeros(parts)]
    first, second = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
    for step in range(1, steps + 1):
        rows = draw.integers(0, len(unit), min(len(unit), 1024))
        x = unit[rows]
        inner = np.maximum(x @ weights[0] + weights[1], 0)
        odds = inner @ weights[2] + weights[3]
        odds = np.exp(odds - odds.max(axis=1, keepdims=True))
        error = (odds / odds.sum(axis=1, keepdims=True) - wanted[rows]) / len(rows)
        back = (error @ weights[2].T) * (inner > 0)
        for w, g, m, v in zip(weights, (x.T @ back, back.sum(axis=0), inner.T @ error, error.sum(axis=0)), first, second):
            m += 0.1 * (g - m)
            v += 0.01 * (g * g - v)
            w -= 0.01 * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-8)
    return Router(unit.shape[1], *weights)


def needed_probes(router: Router, known: np.ndarray, held_out: np.ndarray, k: int, recall: float) -> int:
    """The fewest partitions that hold this share of the held-out rows' nearest known rows."""
    parts = len(router.outer_bias)
    if parts == 1 or not len(held_out):
        return parts
    near = np.argpartition(-(held_out @ known.T), k - 1, axis=1)[:, :k]
    home = router.partitions(known, 1)[:, 0][near]
    place = np.argsort(router.partitions(held_out, parts), axis=1)  # of each partition in the query's order
    reached = np.bincount(np.take_along_axis(place, home, axis=1).ravel(), minlength=parts).cumsum() / home.size
    return int(np.searchsorted(reached, recall)) + 1


def learn_partitions(vectors: DataFrame, k: int, recall: float, sample: int = 5000, part_rows: int = 250, degree: int = 10) -> Router | None:
    """Fit partitions of about ``part_rows`` sampled rows; at most ``sample`` rows reach the driver.

    The rows are those of lowest hash among different vectors.
    """
    lengths = vectors.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), "size").first()
    if lengths is None:
        return None
    drawn = vectors.where(F.size("vector") == lengths["size"]).select("vector").distinct().orderBy(F.xxhash64("vector")).limit(sample).collect()
    unit = np.array([r["vector"] for r in drawn])
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    held_out, unit = unit[: len(unit) // 5], unit[len(unit) // 5 :]
    parts = 1 << max(0, int(np.log2(max(1, len(unit) / part_rows))))
    graph = neighbour_graph(unit, degree)
    router = train_router(unit, graph, balanced_partitions(unit, graph, parts), parts)
    return router._replace(probes=needed_probes(router, unit, held_out, k, recall))


def _blocks(router: Router, filled: np.ndarray | None = None, least: int = 0):
    """Rows of each batch as one block a partition, of ids and vectors.

    Rows to store go to their likeliest partition. Queries, which come with the
    number of rows ``filled`` into each partition, go to all that they search.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            rows = rows[rows["vector"].map(len) == router.size]
            if not len(rows):
                continue
            ids, vectors = rows["id"].to_numpy(np.int64), np.stack(rows["vector"].to_numpy()).astype(float)
            if filled is None:
                home = router.partitions(vectors, 1)
                found = [(int(p), home[:, 0] == p) for p in np.unique(home)]
            else:
                found = [(p, rows) for p, rows in enumerate(router.searched(vectors, filled, least).T) if rows.any()]
            yield pd.DataFrame({"part": [p for p, _ in found], "ids": [ids[m].tobytes() for _, m in found], "vectors": [vectors[m].tobytes() for _, m in found]})

    return run


def _nearest(k: int, size: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pairs in batches:
            for row in pairs.itertuples(index=False):
                queries, ids = np.frombuffer(row.query_ids, np.int64), np.frombuffer(row.ids, np.int64)
                asked, stored = (np.frombuffer(x, float).reshape(-1, size) for x in (row.query_vectors, row.vectors))
                norms = [np.sqrt(np.einsum("ij,ij->i", x, x)) for x in (asked, stored)]
                order = np.argsort(ids, kind="stable")
                ids, stored, norms[1] = ids[order], stored[order], norms[1][order]
                for at in range(0, len(queries), 256):
                    # Not a matrix product: equal vectors must get equal scores wherever they stand.
                    score = np.einsum("ij,kj->ik", asked[at : at + 256], stored) / (norms[0][at : at + 256, None] * norms[1])
                    score[queries[at : at + 256, None] == ids] = -np.inf
                    best = np.argsort(-score, axis=1, kind="stable")[:, :k]
                    value = np.take_along_axis(score, best, axis=1)
                    real = np.isfinite(value)
                    yield pd.DataFrame({"query_id": np.repeat(queries[at : at + 256], real.sum(axis=1)), "vec_id": ids[best][real], "score": value[real]})

    return run


def nearest_neighbours(table: DataFrame, queries: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", k: int = 5, recall: float = 0.95) -> DataFrame:
    """(query_id, rank, vec_id, score): the ``k`` nearest rows found for each query, but itself.

    Ties go to the smaller id. Equal ids count as one row. A query whose likeliest
    partitions hold too few rows searches more of them, so it finds ``k`` where there are so many.
    """
    vectors = usable_vectors(table, id_col, vector_col)
    empty = "query_id long, vec_id long, score double"
    router = learn_partitions(vectors, k, recall)
    if router is None:
        found = table.sparkSession.createDataFrame([], empty)
    else:
        kind = "part int, ids binary, vectors binary"
        stored = vectors.mapInPandas(_blocks(router), kind)
        filled = np.zeros(len(router.outer_bias), np.int64)
        for row in stored.groupBy("part").agg(F.sum(F.length("ids") / 8).alias("rows")).collect():  # a row a partition
            filled[row["part"]] = row["rows"]
        asked = usable_vectors(queries, id_col, vector_col).mapInPandas(_blocks(router, filled, k + 1), kind)  # one may be the query itself
        pairs = stored.join(asked.withColumnsRenamed({"ids": "query_ids", "vectors": "query_vectors"}), "part").drop("part")
        found = pairs.mapInPandas(_nearest(k, router.size), empty).distinct()
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
