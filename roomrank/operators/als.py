"""Latent factors of a sparse rating table by alternating least squares.

Hotels that no search links, directly or over other hotels, have no influence
on each other's factors. A linked group of hotels with its searches is therefore
solved inside one task, all iterations at once, so that nothing travels between
them. In groups too large for a task the ratings stay in their tasks, too, and
only sums for each hotel travel. Both minimise the same sum: squared errors,
plus the penalty times each squared factor length times that row's number of
ratings.
"""

from __future__ import annotations

import pickle
from collections.abc import Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roomrank.llm.components import connected_components
from roomrank.session import default_store

#: Ratings of a linked group that one task solves at most.
GROUP_RATINGS = 1_000_000
#: Ratings that a part of a larger group has at least and at most.
PART_RATINGS = 500_000, 5_000_000
#: Ratings of a hotel for each part of its group. The sums that a part sends for a hotel are as long as
#: some dozen ratings, so with fewer parts less data travels.
HOTEL_RATINGS = 80
#: Hotels of larger groups that one task solves.
HOTELS_AT_A_TIME = 5_000
#: Numbers that a step of a local fit works on at a time.
NUMBERS_AT_A_TIME = 100_000
#: Pairs of a search and a hotel for each rating up to which a group is solved as a full matrix, which is faster.
DENSE_CELLS = 8

_FACTORS = "srch_id long, prop_id int, factors array<double>"


def _batches(own: np.ndarray, other: np.ndarray, rating: np.ndarray, others: int, rank: int) -> list[tuple]:
    """Rows of one side with about as many ratings each: (rows, their other sides, ratings, counts), filled up with ``others`` and 0."""
    order = np.argsort(own, kind="stable")
    rows, start, count = np.unique(own[order], return_index=True, return_counts=True)
    by_count = np.argsort(count, kind="stable")
    rows, start, count = rows[by_count], start[by_count], count[by_count]
    found, at = [], 0
    while at < len(rows):
        end = min(np.searchsorted(count, 1.5 * count[at], "right"), at + max(1, int(NUMBERS_AT_A_TIME // (1.5 * count[at] * rank))))
        width = np.arange(count[end - 1])
        filled = width < count[at:end, None]
        place = order[np.where(filled, start[at:end, None] + width, 0)]
        found.append((rows[at:end], np.where(filled, other[place], others), np.where(filled, rating[place], 0.0), count[at:end]))
        at = end
    return found


def _solve_many(squares: np.ndarray, right: np.ndarray, ridge: np.ndarray) -> np.ndarray:
    """Solutions (n, rank) of n small systems (rank, rank, n) with ``ridge`` (n) on their diagonals and right sides (rank, n)."""
    rank = len(right)
    a = np.concatenate([squares, right[:, None]], axis=1)
    a[np.arange(rank), np.arange(rank)] += ridge
    for j in range(rank):
        a[j, j + 1 :] /= a[j, j]
        a[j + 1 :, j + 1 :] -= a[j + 1 :, j, None] * a[j, j + 1 :]
    found = a[:, rank]
    for j in reversed(range(1, rank)):
        found[:j] -= a[:j, j] * found[j]
    return found.T


def _solve_dense(count: np.ndarray, total: np.ndarray, other: np.ndarray, penalty: float) -> np.ndarray:
    """The best factors of one side for the other side's; ``count`` and ``total`` hold each pair's ratings (other side first)."""
    rank = other.shape[1]
    squares = (other[:, :, None] * other[:, None, :]).reshape(-1, rank * rank).T @ count
    return _solve_many(squares.reshape(rank, rank, -1), other.T @ total, np.maximum(penalty * count.sum(axis=0), 1e-12))


def _solve_sparse(batches: list[tuple], size: int, other: np.ndarray, penalty: float) -> np.ndarray:
    """As ``_solve_dense`` from the batches of one side; rows without ratings get 0."""
    known, found = np.vstack([other, np.zeros(other.shape[1])]), np.zeros((size, other.shape[1]))
    for rows, others, rating, count in batches:
        x = known[others]
        turned = x.transpose(0, 2, 1)
        squares = turned @ x + np.maximum(penalty * count, 1e-12)[:, None, None] * np.eye(x.shape[2])
        found[rows] = np.linalg.solve(squares, turned @ rating[:, :, None])[:, :, 0]
    return found


def _random_start(size: int, rank: int, seed: int | list[int]) -> np.ndarray:
    start = np.random.default_rng(seed).normal(size=(size, rank))
    return start / np.linalg.norm(start, axis=1, keepdims=True)


def fit_group(search: np.ndarray, hotel: np.ndarray, rating: np.ndarray, sizes: tuple[int, int], rank: int, iterations: int, penalty: float, seed: int, dense: int = DENSE_CELLS) -> tuple[np.ndarray, np.ndarray]:
    """Factors of searches and hotels, numbered from 0, that are fitted to the ratings from a random start."""
    searches = _random_start(sizes[0], rank, seed)
    hotels = np.zeros((sizes[1], rank))
    if sizes[0] * sizes[1] <= dense * len(rating):
        pair = search * sizes[1] + hotel
        count, total = (np.bincount(pair, w, sizes[0] * sizes[1]).reshape(sizes) for w in (np.ones(len(pair)), rating))
        for _ in range(iterations):
            hotels = _solve_dense(count, total, searches, penalty)
            searches = _solve_dense(count.T, total.T, hotels, penalty)
        return searches, hotels
    by_search, by_hotel = _batches(search, hotel, rating, sizes[1], rank), _batches(hotel, search, rating, sizes[0], rank)
    for _ in range(iterations):
        hotels = _solve_sparse(by_hotel, sizes[1], searches, penalty)
        searches = _solve_sparse(by_search, sizes[0], hotels, penalty)
    return searches, hotels


def _ratings_of(group: pa.Table) -> tuple[np.ndarray, ...]:
    """Search ids and hotel ids in order, then each rating's search, hotel, value and whether it is held out."""
    group = group.sort_by("srch_id").combine_chunks()
    column = {name: group[name].combine_chunks() for name in ("hotels", "ratings", "held_out")}
    hotel_ids, hotel = np.unique(column["hotels"].flatten().to_numpy(), return_inverse=True)
    search = np.repeat(np.arange(len(group)), column["hotels"].value_lengths().to_numpy())
    return group["srch_id"].to_numpy(), hotel_ids, search, hotel, column["ratings"].flatten().to_numpy(), column["held_out"].flatten().to_numpy(zero_copy_only=False)


def _try_penalties(penalties: Sequence[float], **how):
    def run(group: pa.Table) -> pa.Table:
        searches, hotels, search, hotel, rating, out = _ratings_of(group)
        errors = []
        for penalty in penalties:
            p, q = fit_group(search[~out], hotel[~out], rating[~out], (len(searches), len(hotels)), penalty=penalty, **how)
            errors.append(float(((np.einsum("nk,nk->n", p[search[out]], q[hotel[out]]) - rating[out]) ** 2).sum()))
        return pa.table({"penalty": pa.array(penalties, pa.float64()), "error": pa.array(errors, pa.float64())})

    return run


def _factor_rows(searches: np.ndarray, hotels: np.ndarray, factors: np.ndarray) -> pa.Table:
    """Rows of (srch_id, prop_id, factors) for searches and then hotels; the other id is null."""
    return pa.table({
        "srch_id": pa.concat_arrays([pa.array(searches, pa.int64()), pa.nulls(len(hotels), pa.int64())]),
        "prop_id": pa.concat_arrays([pa.nulls(len(searches), pa.int32()), pa.array(hotels, pa.int32())]),
        "factors": pa.ListArray.from_arrays(np.arange(len(factors) + 1, dtype=np.int32) * factors.shape[1], factors.ravel()),
    })


def _fit(**how):
    def run(group: pa.Table) -> pa.Table:
        searches, hotels, search, hotel, rating, _ = _ratings_of(group)
        p, q = fit_group(search, hotel, rating, (len(searches), len(hotels)), **how)
        return _factor_rows(searches, hotels, np.vstack([p, q]))

    return run


def _sums(batches: list[tuple], size: int, other: np.ndarray) -> np.ndarray:
    """For each row of one side what its best factors depend on: products of the other side's factors (upper half), ratings times factors, number of ratings."""
    rank = other.shape[1]
    upper = np.triu_indices(rank)
    known, found = np.vstack([other, np.zeros(rank)]), np.zeros((size, len(upper[0]) + rank + 1), np.float32)
    for rows, others, rating, count in batches:
        x = known[others]
        turned = x.transpose(0, 2, 1)
        found[rows] = np.hstack([(turned @ x)[:, upper[0], upper[1]], (turned @ rating[:, :, None])[:, :, 0], count[:, None]])
    return found


def _solve_sums(sums: np.ndarray, rank: int, penalty: float) -> np.ndarray:
    """The factors that belong to the rows of ``_sums``."""
    upper = np.triu_indices(rank)
    squares = np.zeros((len(sums), rank, rank))
    squares[:, upper[0], upper[1]] = squares[:, upper[1], upper[0]] = sums[:, : len(upper[0])]
    squares += np.maximum(penalty * sums[:, -1], 1e-12)[:, None, None] * np.eye(rank)
    return np.linalg.solve(squares, sums[:, len(upper[0]) : -1, None])[:, :, 0]


def _of_hotels(known: tuple[np.ndarray, np.ndarray], hotel_ids: np.ndarray) -> np.ndarray:
    """Factors of some hotels out of those known, given as ids in order and factors; others get 0."""
    ids, factors = known
    if not len(ids):
        return np.zeros((len(hotel_ids), factors.shape[1]))
    place = np.minimum(np.searchsorted(ids, hotel_ids), len(ids) - 1)
    return np.where((ids[place] == hotel_ids)[:, None], factors[place], 0.0)


class _LargeGroups:
    """The ratings of groups too large for a task, fitted over many tasks.

    The searches of a group are dealt to parts, which stay where they are. In
    each iteration a part finds the best factors of its searches and sends one
    row of sums for each of its hotels; added up, these give the hotels' next
    factors, which go back to all parts. Only the hotels' factors pass through
    the driver, 80 bytes each at rank 10.
    """

    def __init__(self, rows: DataFrame, sizes: DataFrame, ratings: int, rank: int, iterations: int, seed: int):
        self.ratings, self.rank, self.iterations, self.seed = ratings, rank, iterations, seed
        few = F.least(F.col("size") / PART_RATINGS[0], F.col("size") / F.col("hotels") / HOTEL_RATINGS)
        parts = F.ceil(F.greatest(few, F.col("size") / PART_RATINGS[1], F.lit(1))).cast("int")
        dealt = sizes.select("group", parts.alias("parts"), F.col("hotels").alias("_hotels")).toPandas()
        dealt["first"] = dealt["parts"].cumsum() - dealt["parts"]
        self.parts, self.slices = int(dealt["parts"].sum()), -(-int(dealt["_hotels"].sum()) // HOTELS_AT_A_TIME)
        first = rows.sparkSession.createDataFrame(dealt[["group", "parts", "first"]], "group int, parts int, first int")
        part = (F.col("first") + F.pmod(F.xxhash64("srch_id"), "parts")).cast("int")
        rows = rows.join(F.broadcast(first), "group").select(part.alias("part"), "srch_id", "hotels", "ratings", "held_out")
        self.rows = default_store(rows.sparkSession).save(rows.repartitionById(self.parts, "part"), "large_groups")

    def _prepared(self, without_held_out: bool) -> DataFrame:
        """One row for each part, with its ratings laid out by search and by hotel."""
        rank = self.rank

        def run(group: pa.Table) -> pa.Table:
            searches, hotel_ids, search, hotel, rating, out = _ratings_of(group)
            keep = ~out if without_held_out else slice(None)
            search, hotel, rating = search[keep].astype(np.int32), hotel[keep].astype(np.int32), rating[keep]
            laid_out = hotel_ids, len(searches), _batches(search, hotel, rating, len(hotel_ids), rank), _batches(hotel, search, rating, len(searches), rank)
            return pa.table({"part": group["part"][:1], "data": pa.array([pickle.dumps(laid_out, protocol=5)], pa.binary())})

        packed = self.rows.groupBy("part").applyInArrow(run, "part int, data binary")
        return packed.repartitionById(self.parts, "part").persist(StorageLevel.MEMORY_AND_DISK)

    def _hotels(self, penalties: Sequence[float], without_held_out: bool) -> dict[float, tuple[np.ndarray, np.ndarray]]:
        """Ids and factors of the hotels for each penalty after all iterations."""
        context, rank, seed, slices = self.rows.sparkSession.sparkContext, self.rank, self.seed, self.slices
        prepared = self._prepared(without_held_out)
        tried = reduce(DataFrame.union, [prepared.withColumn("penalty", F.lit(float(p))) for p in penalties])
        found: dict[float, tuple[np.ndarray, np.ndarray]] = {}

        def send(known):
            def run(batches):
                for part, data, penalty in (row.values() for batch in batches for row in batch.to_pylist()):
                    hotel_ids, size, by_search, by_hotel = pickle.loads(data)
                    if known.value:
                        searches = _solve_sparse(by_search, size, _of_hotels(known.value[penalty], hotel_ids), penalty)
                    else:
                        searches = _random_start(size, rank, [seed, part])
                    sums = _sums(by_hotel, len(hotel_ids), searches)
                    for k in range(slices):
                        mine = hotel_ids % slices == k
                        yield pa.RecordBatch.from_pydict({"penalty": [penalty], "slice": pa.array([k], pa.int32()), "ids": [hotel_ids[mine].astype(np.int32).tobytes()], "numbers": [sums[mine].tobytes()]})

            return run

        def solve(group: pa.Table) -> pa.Table:
            ids, place = np.unique(np.concatenate([np.frombuffer(i, np.int32) for i in group["ids"].to_pylist()]), return_inverse=True)
            sums, at = np.zeros((len(ids), rank * (rank + 3) // 2 + 1)), 0
            for numbers in group["numbers"].to_pylist():
                part = np.frombuffer(numbers, np.float32).reshape(-1, sums.shape[1])
                sums[place[at : at + len(part)]] += part  # a part names a hotel once
                at += len(part)
            factors = _solve_sums(sums, rank, group["penalty"][0].as_py())
            return pa.table({"penalty": group["penalty"][:1], "ids": [ids.tobytes()], "numbers": [factors.tobytes()]})

        try:
            for _ in range(self.iterations):
                known = context.broadcast(found)
                sums = tried.mapInArrow(send(known), "penalty double, slice int, ids binary, numbers binary")
                rows = sums.groupBy("penalty", "slice").applyInArrow(solve, "penalty double, ids binary, numbers binary").collect()
                known.destroy()
                found = {}
                for penalty in penalties:
                    mine = [r for r in rows if r["penalty"] == penalty]
                    ids = np.concatenate([np.frombuffer(r["ids"], np.int32) for r in mine])
                    order = np.argsort(ids)
                    found[penalty] = ids[order], np.concatenate([np.frombuffer(r["numbers"]).reshape(-1, rank) for r in mine])[order]
        finally:
            prepared.unpersist()
        return found

    def errors(self, penalties: Sequence[float]) -> dict[float, float]:
        """Squared errors on the rows held out, for each penalty."""
        rank, known = self.rank, self.rows.sparkSession.sparkContext.broadcast(self._hotels(penalties, True))

        def run(group: pa.Table) -> pa.Table:
            searches, hotel_ids, search, hotel, rating, out = _ratings_of(group)
            by_search, errors = _batches(search[~out], hotel[~out], rating[~out], len(hotel_ids), rank), []
            for penalty in penalties:
                q = _of_hotels(known.value[penalty], hotel_ids)
                p = _solve_sparse(by_search, len(searches), q, penalty)
                errors.append(float(((np.einsum("nk,nk->n", p[search[out]], q[hotel[out]]) - rating[out]) ** 2).sum()))
            return pa.table({"penalty": pa.array(penalties, pa.float64()), "error": pa.array(errors, pa.float64())})

        return _total_errors(self.rows.groupBy("part").applyInArrow(run, "penalty double, error double"))

    def factors(self, penalty: float) -> DataFrame:
        rank, spark = self.rank, self.rows.sparkSession
        ids, factors = self._hotels([penalty], False)[penalty]
        known = spark.sparkContext.broadcast((ids, factors))

        def run(group: pa.Table) -> pa.Table:
            searches, hotel_ids, search, hotel, rating, _ = _ratings_of(group)
            p = _solve_sparse(_batches(search, hotel, rating, len(hotel_ids), rank), len(searches), _of_hotels(known.value, hotel_ids), penalty)
            return _factor_rows(searches, np.array([], np.int32), p)

        hotels = spark.createDataFrame(_factor_rows(np.array([], np.int64), ids, factors), _FACTORS)
        return self.rows.groupBy("part").applyInArrow(run, _FACTORS).unionByName(hotels)


def _total_errors(tried: DataFrame) -> dict[float, float]:
    return {row["penalty"]: row["error"] for row in tried.groupBy("penalty").agg(F.sum("error").alias("error")).collect()}


def rated_hotels(value: str, seed: int) -> Column:
    """Aggregate of a search's rows: its hotels in order, each with ``value`` and whether the row is held out by hash.

    Rows without a hotel or number are left out.
    """
    held_out = F.pmod(F.xxhash64(F.lit(seed), "srch_id", "prop_id"), F.lit(10)) == 0
    rated = F.struct(F.col("prop_id").cast("int").alias("prop_id"), F.col(value).cast("double").alias("rating"), held_out.alias("held_out"))
    return F.array_sort(F.collect_list(F.when(F.col("prop_id").isNotNull() & F.col(value).isNotNull() & ~F.isnan(value), rated)))


def fit_factors(ratings: DataFrame, rank: int, iterations: int, penalties: Sequence[float], seed: int) -> tuple[DataFrame, DataFrame]:
    """Searches (srch_id, factors) and hotels (prop_id, factors) for rows of (srch_id, prop_id, resid).

    Repeated rows count as often as they occur; rows without a search, hotel or
    number are left out.
    """
    lists = ratings.groupBy("srch_id").agg(rated_hotels("resid", seed).alias("rated"))
    return fit_lists(default_store(ratings.sparkSession).save(lists, "lists"), rank, iterations, penalties, seed)


def fit_lists(lists: DataFrame, rank: int, iterations: int, penalties: Sequence[float], seed: int) -> tuple[DataFrame, DataFrame]:
    """As ``fit_factors`` for stored rows of (srch_id, rated), with ``rated`` as ``rated_hotels`` gives it.

    Of several penalties, the one with the smallest error on the tenth of the
    rows that is held out is taken.
    """
    from roomrank.operators.factors import maybe_broadcast

    store = default_store(lists.sparkSession)
    lists = lists.where("srch_id is not null and size(rated) > 0").select(
        "srch_id", F.col("rated.prop_id").alias("hotels"), F.col("rated.rating").alias("ratings"), F.col("rated.held_out").alias("held_out")
    ).withColumn("first", F.col("hotels")[0])
    edges = lists.select("first", F.explode(F.array_distinct("hotels")).alias("hotel"))
    linked = store.save(connected_components(edges, "first", "hotel"), "linked")
    groups = lists.join(maybe_broadcast(linked.withColumnRenamed("node", "first")), "first", "left").withColumn("group", F.coalesce("component", "first")).drop("component", "first")
    sizes = groups.groupBy("group").agg(F.sum(F.size("hotels")).alias("size")).where(F.col("size") > GROUP_RATINGS)
    sizes = sizes.join(linked.groupBy(F.col("component").alias("group")).agg(F.count("*").alias("hotels")), "group", "left").fillna(1, "hotels")
    sizes = store.save(sizes, "large")
    in_large = sizes.agg(F.sum("size")).first()[0]
    small, large = groups, None
    if in_large:
        small = groups.join(F.broadcast(sizes), "group", "left_anti")  # each has over GROUP_RATINGS rows, so they are few
        large = _LargeGroups(groups.join(F.broadcast(sizes), "group", "left_semi"), sizes, in_large, rank, iterations, seed)
    how = {"rank": rank, "iterations": iterations, "seed": seed}
    penalty = penalties[0]
    if len(penalties) > 1:
        tried = small.groupBy("group").applyInArrow(_try_penalties(penalties, **how), "penalty double, error double")
        errors, of_large = _total_errors(tried), large.errors(penalties) if large else {}
        penalty = min(penalties, key=lambda p: errors.get(p, 0.0) + of_large.get(p, 0.0))
    found = small.groupBy("group").applyInArrow(_fit(penalty=penalty, **how), _FACTORS)
    found = store.save(found if large is None else found.unionByName(large.factors(penalty)), "factors")
    return found.where("srch_id is not null").select("srch_id", "factors"), found.where("srch_id is null").select("prop_id", "factors")
