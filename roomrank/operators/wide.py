"""Logistic models with more features than one machine holds: training and scoring.

The rows are kept in blocks. A block knows which features it has, so that one
number a feature and block travels, not one a row: even a feature that every
row has is no hot key. Weights are a table split by feature, as are the
gradients and search directions; only a few sums reach the driver.

Where rows that have rare features in common lie together, only a few features
are in more than one block. For given weights of these, each block finds the best
weights of its own features by itself; what is left is a small problem in the
shared weights, solved by Newton steps of one pass over the blocks each.

With many shared features, training takes Newton steps over all weights, each
solved by conjugate gradients with the Hessian's diagonal as preconditioner. One
pass over the blocks gives the product of the Hessian with a direction.
"""

from __future__ import annotations

import logging
import math

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import StorageLevel, TaskContext
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from roomrank.functions.columns import classify, sigmoid
from roomrank.schema import INTERCEPT_FEATURE
from roomrank.session import scratch_path, work_dir

log = logging.getLogger(__name__)

#: Rows of a block at most, and about as many as a task is worth starting for; entries that a feature has at least for its weight to be sent to all tasks.
BLOCK_ROWS, TASK_ROWS = 100_000, 20_000
FREQUENT_ENTRIES = 1_000_000
#: Features in several blocks up to which each block solves its own features by itself, and the length of the gradient where it stops.
SHARED_FEATURES, OWN_TOLERANCE = 200, 1e-5

_BLOCK = "block long, features binary, row binary, place binary, value binary, n binary, k binary"


def _pack(batches):
    """The rows of a partition as blocks: entries by row and by place among the block's own features."""
    number, held, count = TaskContext.get().partitionId() << 32, [], 0

    def block(rows: pa.Table) -> pa.RecordBatch:
        sizes = rows["features"].combine_chunks().value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
        entries = rows["features"].combine_chunks().flatten()
        features, place = np.unique(entries.field("feature").to_numpy(zero_copy_only=False), return_inverse=True)
        value = entries.field("value").to_numpy(zero_copy_only=False)
        parts = [features, np.repeat(np.arange(len(rows)), sizes), place, value, rows["n"].to_numpy(), rows["k"].to_numpy()]
        columns = [pa.array([number])] + [pa.array([part.tobytes()], pa.binary()) for part in parts]
        return pa.RecordBatch.from_arrays(columns, names=["block", "features", "row", "place", "value", "n", "k"])

    for batch in batches:
        held.append(batch)
        count += len(batch)
        if count >= BLOCK_ROWS:
            # Equal values of near stay in one block, if a block can hold them.
            rows = pa.Table.from_batches(held)
            near = rows["near"].to_numpy()
            ends = np.flatnonzero(near[1:] != near[:-1]) + 1
            end = int(ends[-1]) if len(ends) else len(rows)
            yield block(rows.slice(0, end))
            number, held, count = number + 1, rows.slice(end).to_batches(), len(rows) - end
    if count:
        yield block(pa.Table.from_batches(held))


def _features_of(blocks):
    for frame in blocks:
        for number, features in zip(frame["block"], frame["features"]):
            known = np.frombuffer(features, np.int64)
            yield pd.DataFrame({"feature": known, "block": number, "place": np.arange(len(known))})


def _pass_over_block(direction: bool):
    """Sums over a block for each of its features.

    Without a direction: the loss's slope and curvature; with one: the
    Hessian's product with it.
    """

    def run(block: pd.DataFrame, sent: pd.DataFrame) -> pd.DataFrame:
        if not len(block):
            return pd.DataFrame({"feature": [], "first": [], "second": []})
        held = block.iloc[0]
        features, row, place = (np.frombuffer(held[c], np.int64) for c in ("features", "row", "place"))
        value, n, k = (np.frombuffer(held[c], np.float64) for c in ("value", "n", "k"))
        weight, step = np.zeros(len(features)), np.zeros(len(features))
        weight[sent["place"]], step[sent["place"]] = sent["w"], sent["p"]

        def of_rows(v: np.ndarray) -> np.ndarray:
            return np.bincount(row, value * v[place], len(n))

        def of_features(v: np.ndarray, power: int = 1) -> np.ndarray:
            return np.bincount(place, value**power * v[row], len(features))

        chance = 1 / (1 + np.exp(-np.clip(of_rows(weight), -700, 700)))
        spread = n * chance * (1 - chance)
        if direction:
            first, second = of_features(spread * of_rows(step)), np.zeros(len(features))
        else:
            first, second = of_features(n * chance - k), of_features(spread, 2)
        return pd.DataFrame({"feature": features, "first": first, "second": second})

    return run


class WideLogit:
    """Rows in blocks, ready for passes; ``rows`` has features (array of feature, value), n and k.

    ``n`` is how often a row was seen and ``k`` how often with class 1.
    ``feature`` is a 64-bit number. ``near`` names a column whose equal values
    should lie together, so that blocks have few features in common.
    """

    def __init__(self, rows: DataFrame, near: str | None = None):
        work_dir(rows.sparkSession)
        parts = max(1, rows.count() // TASK_ROWS)
        rows = rows.withColumn("near", F.xxhash64(near) if near else F.monotonically_increasing_id())
        rows = rows.repartition(parts, "near").sortWithinPartitions("near") if near else rows.repartition(parts)
        entry = "transform(features, e -> named_struct('feature', cast(e.feature as bigint), 'value', cast(e.value as double))) as features"
        packed = rows.selectExpr(entry, "cast(n as double) as n", "cast(k as double) as k", "near").mapInArrow(_pack, _BLOCK)
        # Written down, since a repeated task could deal the rows to blocks in another order.
        self.blocks = packed.checkpoint().repartition(parts, "block").persist(StorageLevel.MEMORY_AND_DISK)
        self.places = self.blocks.select("block", "features").mapInPandas(_features_of, "feature long, block long, place long").repartition(parts, "feature").persist(StorageLevel.MEMORY_AND_DISK)

    def features(self) -> DataFrame:
        return self.places.select("feature").distinct()

    def sums(self, vectors: DataFrame, direction: bool = False) -> DataFrame:
        """(feature, first, second) of one pass; ``vectors`` has feature, w and, for a direction, p."""
        step = F.col("p") if direction else F.lit(0.0)
        sent = self.places.join(vectors.select("feature", "w", step.alias("p")), "feature").select("block", "place", "w", "p")
        found = self.blocks.groupBy("block").cogroup(sent.groupBy("block")).applyInPandas(_pass_over_block(direction), "feature long, first double, second double")
        return found.groupBy("feature").agg(F.sum("first").alias("first"), F.sum("second").alias("second"))

    def close(self) -> None:
        self.places.unpersist()
        self.blocks.unpersist()


class _Block:
    """A block's rows, with the features of its own apart from those that it shares with other blocks."""

    def __init__(self, held: pd.Series, shared: np.ndarray):
        features, row, place = (np.frombuffer(held[c], np.int64) for c in ("features", "row", "place"))
        value, self.n, self.k, penalty, start = (np.frombuffer(held[c], np.float64) for c in ("value", "n", "k", "penalty", "w"))
        own = ~np.isin(features, shared)
        self.features, self.penalty, self.start = features[own], penalty[own], start[own]
        here = own[place]
        self.row, self.place, self.value = row[here], (np.cumsum(own) - 1)[place[here]], value[here]
        cell = row[~here] * len(shared) + np.searchsorted(shared, features[place[~here]])
        self.shared = np.bincount(cell, value[~here], len(self.n) * len(shared)).reshape(len(self.n), len(shared))

    def of_rows(self, v: np.ndarray) -> np.ndarray:
        return np.bincount(self.row, self.value * v[self.place], len(self.n))

    def of_features(self, v: np.ndarray, power: int = 1) -> np.ndarray:
        return np.bincount(self.place, self.value**power * v[self.row], len(self.features))

    def solve(self, right: np.ndarray, spread: np.ndarray, diagonal: np.ndarray, exact: float, turns: int = 1000) -> np.ndarray:
        """What the Hessian of the own features turns into ``right``, by conjugate gradients."""
        x, r, p = np.zeros(len(right)), right, right / diagonal
        first = rest = r @ p
        for _ in range(turns):
            if rest <= exact**2 * first:
                break
            u = self.of_features(spread * self.of_rows(p)) + self.penalty * p
            a = rest / (p @ u)
            x, r = x + a * p, r - a * u
            left = r @ (r / diagonal)
            p, rest = r / diagonal + left / rest * p, left
        return x

    def fit(self, weights: np.ndarray, turns: int = 200) -> tuple[np.ndarray, ...]:
        """The own features' best weights for those of the shared ones, their loss's slope, then each row's surplus and spread, and the Hessian's diagonal."""
        given, w, x, step, fall = self.shared @ weights, self.start, np.zeros(len(self.start)), 1.0, 0.0
        for _ in range(turns):
            here = w + step * x
            chance = 1 / (1 + np.exp(-np.clip(given + self.of_rows(here), -700, 700)))
            surplus, spread = self.n * chance - self.k, self.n * chance * (1 - chance)
            slope = self.of_features(surplus)
            g = slope + self.penalty * here
            if fall and g @ x > fall / 2:  # too far: half the step
                step /= 2
                continue
            diagonal, length = np.maximum(self.of_features(spread, 2) + self.penalty, 1e-12), np.linalg.norm(g)
            if length <= OWN_TOLERANCE:
                return here, slope, surplus, spread, diagonal
            w, x, step = here, self.solve(-g, spread, diagonal, min(0.1, length)), 1.0
            fall = -g @ x
        raise RuntimeError(f"the gradient of a block was still {length} after {turns} steps")


def _with_start(block: pd.DataFrame, sent: pd.DataFrame) -> pd.DataFrame:
    sent = sent.sort_values("place")
    return block.assign(penalty=[sent["penalty"].to_numpy(float).tobytes()] * len(block), w=[sent["w"].to_numpy(float).tobytes()] * len(block))


def _shared_sums(shared: np.ndarray, weights: np.ndarray):
    """Slope and curvature of the loss in the shared weights, while all other weights follow as their best."""

    def run(frames):
        slope, curvature = np.zeros(len(shared)), np.zeros((len(shared), len(shared)))
        for frame in frames:
            for _, held in frame.iterrows():
                block = _Block(held, shared)
                _, _, surplus, spread, diagonal = block.fit(weights)
                slope += block.shared.T @ surplus
                curvature += block.shared.T @ (spread[:, None] * block.shared)
                mixed = np.array([block.of_features(spread * x) for x in block.shared.T])
                curvature -= mixed @ np.array([block.solve(m, spread, diagonal, 0.01) for m in mixed]).T
        found = np.concatenate([slope, curvature.ravel()])
        yield pd.DataFrame({"place": np.arange(len(found)), "value": found})

    return run


def _own_weights(shared: np.ndarray, weights: np.ndarray):
    def run(frames):
        for frame in frames:
            for _, held in frame.iterrows():
                block = _Block(held, shared)
                weight, slope, *_ = block.fit(weights)
                yield pd.DataFrame({"feature": block.features, "weight": weight, "slope": slope})

    return run


def _fit_inside_blocks(data: WideLogit, start: DataFrame, shared: list, tolerance: float, newton_steps: int) -> DataFrame:
    """As ``fit_wide``, for the few features ``shared`` (feature, penalty, w) that lie in several blocks."""
    spark, path = start.sparkSession, scratch_path(start.sparkSession, "weights")
    shared = sorted(shared)
    ids, penalty, w = np.array([r[0] for r in shared], np.int64), np.array([r[1] for r in shared], float), np.array([r[2] for r in shared], float)
    sent = data.places.join(start, "feature").select("block", "place", "penalty", "w")
    blocks = data.blocks.groupBy("block").cogroup(sent.groupBy("block")).applyInPandas(_with_start, f"{_BLOCK}, penalty binary, w binary").persist(StorageLevel.MEMORY_AND_DISK)
    try:
        slope, x, step, fall, length = np.zeros(len(ids)), np.zeros(len(ids)), 1.0, 0.0, 0.0
        for turn in range(newton_steps if len(ids) else 0):
            here = w + step * x
            sums = blocks.mapInPandas(_shared_sums(ids, here), "place int, value double").groupBy("place").agg(F.sum("value").alias("value"))
            found = np.array([r["value"] for r in sorted(sums.collect())])
            slope, curvature = found[: len(ids)], found[len(ids) :].reshape(len(ids), -1)
            g = slope + penalty * here
            length = np.linalg.norm(g)
            log.info("newton step %d: gradient %.3g", turn, length)
            if length > tolerance / 2 and fall and g @ x > fall / 2:  # too far: half the step
                step /= 2
                continue
            w = here
            if length <= tolerance / 2:
                break
            x, step = np.linalg.solve((curvature + curvature.T) / 2 + np.diag(penalty + 1e-12), -g), 1.0
            fall = -g @ x
        else:
            if len(ids):
                raise RuntimeError(f"the gradient was still {length} after {newton_steps} steps")
        schema = "feature long, weight double, slope double"
        blocks.mapInPandas(_own_weights(ids, w), schema).write.parquet(path)
    finally:
        blocks.unpersist()
    return spark.read.schema(schema).parquet(path).unionByName(spark.createDataFrame([(int(f), float(a), float(b)) for f, a, b in zip(ids, w, slope)], schema))


def _keep(vectors: DataFrame, **sums: Column) -> tuple[DataFrame, dict[str, float]]:
    """Store a table of vectors and add up expressions of it in the same job."""
    spark, path, seen = vectors.sparkSession, scratch_path(vectors.sparkSession, "vectors"), Observation()
    vectors.observe(seen, *[F.sum(value).alias(name) for name, value in sums.items()]).write.parquet(path)
    return spark.read.schema(vectors.schema).parquet(path), {name: value or 0.0 for name, value in seen.get.items()}


def fit_wide(data: WideLogit, start: DataFrame, tolerance: float = 3e-3, newton_steps: int = 30, inner_steps: int = 50) -> DataFrame:
    """Weights that minimise the loss plus half the sum of penalty * weight squared: (feature, weight, slope).

    ``start`` has feature, penalty and a first weight w of every feature. The
    fit ends when the length of the gradient is at most ``tolerance``, which
    also bounds how far weights with penalty 1 are from the minimum's; else an
    error is raised. ``slope`` is the loss's own, without the penalty.
    """
    c = F.col
    common = data.places.groupBy("feature").count().where("count > 1").join(start, "feature").select("feature", "penalty", "w").limit(SHARED_FEATURES + 1).collect()
    if len(common) <= SHARED_FEATURES:
        return _fit_inside_blocks(data, start, common, tolerance, newton_steps)
    state, step, fall = start.select("feature", "penalty", "w", F.lit(0.0).alias("x")), 1.0, 0.0
    for turn in range(newton_steps):
        here = state.withColumn("w", c("w") + step * c("x"))
        there = here.join(data.sums(here), "feature").select(
            "feature", "penalty", "w", "x", c("first").alias("slope"),
            (c("first") + c("penalty") * c("w")).alias("g"), F.greatest(c("second") + c("penalty"), F.lit(1e-12)).alias("h"),
        )
        there, found = _keep(there, square=c("g") ** 2, along=c("g") * c("x"), rest=c("g") ** 2 / c("h"))
        length = math.sqrt(found["square"])
        log.info("newton step %d: gradient %.3g", turn, length)
        if length <= tolerance:
            return there.select("feature", c("w").alias("weight"), "slope")
        if fall and found["along"] > fall:  # the loss rises faster here than it fell at the start: half the step
            step /= 2
            continue
        # Conjugate gradients for the next step; the closer the minimum, the more exact.
        now = there.select("feature", "penalty", "w", "h", "g", F.lit(0.0).alias("x"), (-c("g")).alias("r"), (-c("g") / c("h")).alias("p"))
        first = rest = found["rest"]
        for _ in range(inner_steps):
            u = c("first") + c("penalty") * c("p")
            now = now.join(data.sums(now, direction=True).select("feature", "first"), "feature").withColumn("u", u).drop("first")
            now, found = _keep(now, pu=c("p") * c("u"), ru=c("r") * c("u") / c("h"), uu=c("u") ** 2 / c("h"))
            if found["pu"] <= 0:
                break
            a = rest / found["pu"]
            left = max(rest - 2 * a * found["ru"] + a * a * found["uu"], 0.0)
            b, rest, r = left / rest, left, c("r") - a * c("u")
            now = now.select("feature", "penalty", "w", "h", "g", (c("x") + a * c("p")).alias("x"), r.alias("r"), (r / c("h") + b * c("p")).alias("p"))
            if rest <= min(0.1, length) ** 2 * first:
                break
        state, found = _keep(now.select("feature", "penalty", "w", "x", "g"), fall=-c("g") * c("x"))
        state, step, fall = state.drop("g"), 1.0, found["fall"]
    raise RuntimeError(f"the gradient was still {length} after {newton_steps} steps")


def train_wide(sparse: DataFrame, penalty: float = 1.0) -> DataFrame:
    """Logistic model of sparse rows (label, features) with an intercept as feature 0: (feature, weight).

    Every feature gets a weight, however rare; ``penalty`` keeps the weights of
    features finite that only rows of one class have. The intercept has none.
    """
    entry = F.struct(F.lit(INTERCEPT_FEATURE).cast("long").alias("feature"), F.lit(1.0).alias("value"))
    known = F.transform(F.filter("features", lambda e: e["feature"] != INTERCEPT_FEATURE), lambda e: F.struct(e["feature"].cast("long").alias("feature"), e["value"].cast("double").alias("value")))
    rows = sparse.select(F.array_append(F.coalesce(known, F.array().cast("array<struct<feature: long, value: double>>")), entry).alias("features"), F.lit(1.0).alias("n"), (F.col("label") == 1).cast("double").alias("k"))
    share = min(max(rows.agg(F.avg("k")).first()[0] or 0.0, 1e-6), 1 - 1e-6)
    data = WideLogit(rows)
    try:
        free = F.col("feature") == INTERCEPT_FEATURE
        start = data.features().select("feature", F.when(free, 0.0).otherwise(penalty).alias("penalty"), F.when(free, math.log(share / (1 - share))).otherwise(0.0).alias("w"))
        return fit_wide(data, start).select(F.col("feature").cast("int").alias("feature"), "weight")
    finally:
        data.close()


def predict_wide(rows: DataFrame, model: DataFrame, id_col: str = "rowid", frequent: int = FREQUENT_ENTRIES) -> DataFrame:
    """(rowid, margin, prob, label) of sparse rows by a (feature, weight) table of any size.

    Features with at least ``frequent`` entries, of which there can only be
    few, have their weights sent to all tasks; entries of the others meet their
    weights by a shuffle. What a row's entries add up to is summed before it
    travels. Rows without any known feature have a null margin and class 0.
    """
    entries = rows.select(id_col, F.inline("features"))
    model = model.where("weight is not null").select("feature", "weight")
    counts = entries.groupBy("feature").agg(F.count("*").alias("entries")).where(F.col("entries") >= frequent)
    hot = F.broadcast(counts.select("feature", F.lit(True).alias("hot")).join(model, "feature", "left"))
    split = entries.join(hot, "feature", "left")
    common = split.where("hot").select(id_col, (F.col("weight") * F.col("value")).alias("part"))
    rare = split.where("hot is null").select(id_col, "feature", "value").join(model, "feature").select(id_col, (F.col("weight") * F.col("value")).alias("part"))
    every = rows.select(id_col, F.lit(None).cast("double").alias("part"))
    margins = every.unionByName(common).unionByName(rare).groupBy(id_col).agg(F.sum("part").alias("margin"))
    return margins.withColumn("prob", sigmoid(F.col("margin"))).withColumn("label", classify(F.col("prob")))
