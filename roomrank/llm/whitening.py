"""Whitening of vectors: projections on the widest components, each scaled to variance 1.

Components come from the Jacobi-Davidson method. The covariance matrix is never
formed: Spark multiplies the centred vectors with a few columns at a time and
adds up the products. On the driver, a search space of those columns gives the
best approximations; correction equations, solved by a few MINRES steps, say
how to widen it. Components whose residual is down to rounding errors are
locked. All wanted components advance together, so each step is one pass.

Entries are turned into whole numbers first, so that sums, means and deviations
are exact. Covariances are over the different vectors, each counted once.

Vectors take no part that are null, of another length than most (of equally
frequent lengths the longest counts), or hold null, non-finite or huge entries
(beyond 2**40 steps). Components without variance are left out, so equal
vectors, a single one or an empty table give no rows.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Steps a unit of an entry, and what is added so that entries are rarely negative.
STEPS, SHIFT = 64, 1_000_000
#: MINRES steps for one correction, and columns of the search space for each wanted component.
INNER_STEPS, SPACE = 5, 6
EPS = np.finfo(float).eps

_BLOCK = "size int, block binary"


def whole_vectors(table: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """(vec_id, x) of the vectors that take part, as whole numbers."""
    vector = F.col(vector_col).cast("array<double>")
    fit = F.forall(vector, lambda c: F.coalesce(F.abs(c) < 2**40 / STEPS, F.lit(False)))  # false for NaN, which is above all numbers
    rows = table.select(F.col(id_col).alias("vec_id"), vector.alias("v")).where(F.coalesce(fit, F.lit(False)))
    longest = rows.groupBy(F.size("v").alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    rows = rows.where(F.size("v") == (longest["length"] if longest else 0))
    return rows.select("vec_id", F.transform("v", lambda c: F.floor(c * STEPS) + SHIFT).alias("x"))


def _matrix(column: pa.Array) -> np.ndarray:
    flat = column.flatten().to_numpy(zero_copy_only=False).astype(np.int64, copy=False)
    return flat.reshape(len(column), -1)


def _pack(batches):
    for batch in batches:
        if len(batch):
            x = _matrix(batch["x"])
            yield pa.RecordBatch.from_pydict({"size": pa.array([x.shape[1]], pa.int32()), "block": pa.array([x.tobytes()], pa.binary())})


def _deviations(x: np.ndarray, n: int, sums: list[int]) -> np.ndarray:
    """n * x - sums, exact: as 64-bit numbers where they fit, else as Python's."""
    wide = n * int(np.abs(x).max(initial=0)) + max(map(abs, sums), default=0) >= 2**62
    return x.astype(object) * n - np.array(sums, object) if wide else x * n - np.array(sums, np.int64)


def _sum_over_blocks(blocks: DataFrame, part: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """Add up ``part`` of every block; only one small array a partition is shuffled."""

    def run(frames):
        total = None
        for frame in frames:
            for size, block in zip(frame["size"], frame["block"]):
                found = part(np.frombuffer(block, np.int64).reshape(-1, size))
                total = found if total is None else total + found
        if total is not None:
            yield pd.DataFrame({"place": np.arange(total.size), "value": total.ravel()})

    rows = blocks.mapInPandas(run, "place int, value double").groupBy("place").agg(F.sum("value")).toPandas()
    return rows.sort_values("place").iloc[:, 1].to_numpy()


def _count_and_sums(blocks: DataFrame) -> tuple[int, list[int]]:
    """The number of vectors and the exact sum of each dimension."""

    def run(frames):
        for frame in frames:
            for size, block in zip(frame["size"], frame["block"]):
                x = np.frombuffer(block, np.int64).reshape(-1, size)
                yield pd.DataFrame({"place": np.arange(size + 1), "value": np.append(len(x), x.sum(axis=0))})

    rows = blocks.mapInPandas(run, "place int, value long").groupBy("place").agg(F.sum(F.col("value").cast("decimal(38,0)"))).collect()
    count, *sums = [int(total) for _, total in sorted(rows)] or [0]
    return count, sums


def _minres(apply: Callable[[np.ndarray], np.ndarray], right: np.ndarray, steps: int) -> np.ndarray:
    """Approximate solutions of symmetric systems, one for each column, after a few steps."""
    beta = np.linalg.norm(right, axis=0)
    v, before = right / np.where(beta > 0, beta, 1), np.zeros_like(right)
    found, w, w_before = np.zeros_like(right), np.zeros_like(right), np.zeros_like(right)
    c, s, c_before, s_before = np.ones(len(beta)), np.zeros(len(beta)), np.ones(len(beta)), np.zeros(len(beta))
    rest, last = beta.copy(), np.zeros(len(beta))
    for _ in range(steps):
        u = apply(v) - last * before
        alpha = (u * v).sum(axis=0)
        u -= alpha * v
        beta = np.linalg.norm(u, axis=0)
        # Two earlier rotations act on the new column of the tridiagonal matrix, a third clears its last entry.
        far, side = s_before * last, c_before * last
        near, corner = c * side + s * alpha, c * alpha - s * side
        size = np.hypot(corner, beta)
        safe = np.where(size > 0, size, 1)
        c_before, s_before, c, s = c, s, corner / safe, beta / safe
        w, w_before = (v - near * w - far * w_before) / safe, w
        found += c * rest * w
        rest, before, last = -s * rest, v, beta
        v = u / np.where(beta > 0, beta, 1)
    return found


def _new_directions(columns: np.ndarray, basis: np.ndarray) -> np.ndarray:
    """Orthonormal columns that add to ``basis`` what ``columns`` have beyond it."""
    columns = columns / np.maximum(np.linalg.norm(columns, axis=0), np.finfo(float).tiny)
    for _ in range(2):
        columns = columns - basis @ (basis.T @ columns)
        left, size, _ = np.linalg.svd(columns, full_matrices=False)
        columns = left[:, size > 1e-8]
    return columns


def widest_components(product: Callable[[np.ndarray], np.ndarray], size: int, wanted: int, seed: int = 1, turns: int = 200) -> tuple[np.ndarray, np.ndarray]:
    """The largest eigenvalues of a symmetric matrix, falling, and their unit eigenvectors as columns.

    ``product`` multiplies the matrix, which has no negative eigenvalues, with
    columns. Raises an error if residuals stay above rounding errors.
    """
    wanted = min(wanted, size)
    locked, values = np.zeros((size, 0)), np.zeros(0)
    basis = _new_directions(np.random.default_rng(seed).standard_normal((size, min(size, wanted + 4))), locked)
    image = product(basis)
    least, patience = np.inf, 0
    for _ in range(turns):
        inner = basis.T @ image
        theta, turn = np.linalg.eigh((inner + inner.T) / 2)
        theta, turn = theta[::-1], turn[:, ::-1]
        open_ = wanted - locked.shape[1]
        near, near_image = basis @ turn, image @ turn
        y, value = near[:, :open_], theta[:open_]
        residual = near_image[:, :open_] - y * value
        residual -= locked @ (locked.T @ residual)
        size_of = np.linalg.norm(residual, axis=0)
        top = max(value.max(initial=0), values.max(initial=0))
        # Rounding errors of a product are a few units in the last place of the largest value.
        done = size_of <= 4 * EPS * np.sqrt(size) * top
        worst = size_of.max(initial=0)
        patience = patience + 1 if worst > least / 2 else 0
        least = min(least, worst)
        if basis.shape[1] + locked.shape[1] == size or (patience >= 3 and worst <= 1e-13 * np.sqrt(size) * top):
            done[:] = True  # the space is whole, or further turns only stir rounding errors
        ready = len(done) if done.all() else int(np.argmin(done))
        if ready:
            locked, values = np.hstack([locked, y[:, :ready]]), np.concatenate([values, value[:ready]])
        if locked.shape[1] >= wanted:
            order = np.argsort(-values, kind="stable")
            return values[order], locked[:, order]
        y, value, residual = y[:, ready:], value[ready:], residual[:, ready:]
        near, near_image = near[:, ready:], near_image[:, ready:]
        if near.shape[1] > SPACE * wanted:  # begin again with the best part of the space
            near, near_image = near[:, : 2 * wanted], near_image[:, : 2 * wanted]
        known = np.hstack([locked, y])

        def apply(t: np.ndarray, known=known, value=value) -> np.ndarray:
            t = product(t) - t * value
            return t - known @ (known.T @ t)

        fix = _minres(apply, -(residual - known @ (known.T @ residual)), INNER_STEPS)
        more = _new_directions(fix, np.hstack([locked, near]))
        if not more.shape[1]:
            more = _new_directions(np.random.default_rng(seed + near.shape[1]).standard_normal((size, len(value))), np.hstack([locked, near]))
        basis, image = np.hstack([near, more]), np.hstack([near_image, product(more)])
    raise RuntimeError("components did not settle")


def whiten(table: DataFrame, components: int = 16, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """Each vector's whitened projections: (vec_id, component, n, deviation, whitened, explained, identity_error).

    ``n`` counts the different vectors. ``deviation`` is the exact sum over
    dimensions of (n * x - sum of x) squared. ``explained`` is the component's
    share of all variance, ``identity_error`` the largest difference between
    the covariance of the whitened vectors and the identity matrix.
    """
    schema = "vec_id long, component int, n long, deviation decimal(38,0), whitened double, explained double, identity_error double"
    rows = whole_vectors(table, id_col, vector_col)
    distinct = rows.select("x").distinct()
    blocks = distinct.mapInArrow(_pack, _BLOCK).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        n, sums = _count_and_sums(blocks)
        size = len(sums)
        if not size:
            return table.sparkSession.createDataFrame([], schema)

        def product(columns: np.ndarray) -> np.ndarray:
            def part(x: np.ndarray) -> np.ndarray:
                centred = (_deviations(x, n, sums) / n).astype(float)
                return centred.T @ (centred @ columns)

            return _sum_over_blocks(blocks, part).reshape(columns.shape) / n

        trace = float(_sum_over_blocks(blocks, lambda x: np.atleast_1d(np.sum((_deviations(x, n, sums) / n).astype(float) ** 2)))[0]) / n
        values, vectors = widest_components(product, size, components) if trace else (np.zeros(0), np.zeros((size, 0)))
        kept = values > size * EPS * values.max(initial=0)
        values, scaled = values[kept], vectors[:, kept] / np.sqrt(values[kept])

        def covariance(x: np.ndarray) -> np.ndarray:
            white = (_deviations(x, n, sums) / n).astype(float) @ scaled
            return white.T @ white

        if not len(values):
            return table.sparkSession.createDataFrame([], schema)
        error = float(np.abs(_sum_over_blocks(blocks, covariance).reshape(len(values), -1) / n - np.eye(len(values))).max())
    finally:
        blocks.unpersist()
    shares, count = values / trace, len(values)

    def project(batches):
        for batch in batches:
            if not len(batch):
                continue
            off = _deviations(_matrix(batch["x"]), n, sums)
            exact = off.astype(object) if off.dtype == object or size * int(np.abs(off).max()) ** 2 >= 2**63 else off
            total = [int(d) for d in (exact * exact).sum(axis=1)]
            white = (off / n).astype(float) @ scaled
            yield pa.RecordBatch.from_pydict({
                "vec_id": batch["vec_id"].take(pa.array(np.repeat(np.arange(len(off)), count))),
                "component": pa.array(np.tile(np.arange(1, count + 1, dtype=np.int32), len(off))),
                "n": pa.array(np.full(white.size, n)),
                "deviation": pa.array(np.repeat(np.array(total, object), count), pa.decimal128(38, 0)),
                "whitened": pa.array(white.ravel()),
                "explained": pa.array(np.tile(shares, len(off))),
                "identity_error": pa.array(np.full(white.size, error)),
            })

    return rows.mapInArrow(project, schema)
