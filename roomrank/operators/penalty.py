"""Choose the penalty of an L1-penalised logistic model by cross-validation.

The fits of all folds and penalties advance together. One pass over the rows
gives each fit the slope and curvature of its own training rows, and the
deviance of the fold that it has not seen; the fits then take a penalised
Newton step on the driver, where each is a handful of numbers. Most passes look
at one point for each penalty instead of one for each fit; only the last ones
look at every fit's own.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Chances that a task works out at a time.
NUMBERS_AT_A_TIME = 200_000


def penalised_steps(curvature: np.ndarray, slope: np.ndarray, at: np.ndarray, penalty: np.ndarray, sweeps: int = 2000) -> np.ndarray:
    """Minimise each model's quadratic approximation around ``at`` plus its L1 penalty, by coordinate descent.

    All arrays have one row a model; a penalty of 0 leaves a coefficient free.
    """
    new = at.copy()
    for _ in range(sweeps):
        most = 0.0
        for j in range(at.shape[1]):
            own = np.maximum(curvature[:, j, j], 1e-300)
            pull = slope[:, j] - np.einsum("mk,mk->m", curvature[:, j], new - at) + curvature[:, j, j] * new[:, j]
            value = np.where(curvature[:, j, j] > 1e-14, np.sign(pull) * np.maximum(np.abs(pull) - penalty[:, j], 0) / own, 0.0)
            most = max(most, np.abs(value - new[:, j]).max())
            new[:, j] = value
        if most < 1e-10:
            break
    return new


def _statistics(x: np.ndarray, y: np.ndarray, coef: np.ndarray, bend: bool) -> np.ndarray:
    """For each row of ``coef``, the log-likelihood's slope over some rows and, with ``bend``, the upper part of its curvature."""
    chance = x @ coef.T
    with np.errstate(over="ignore"):
        np.exp(np.negative(chance, out=chance), out=chance)
    np.reciprocal(np.add(chance, 1, out=chance), out=chance)
    sums = [(x.T @ y)[:, None] - x.T @ chance]
    if bend:
        upper = np.triu_indices(x.shape[1])
        sums.append((x[:, upper[0]] * x[:, upper[1]]).T @ (chance * (1 - chance)))
    return np.vstack(sums).T


def _pass(rows: DataFrame, label: str, columns: Sequence[str], scale: tuple[np.ndarray, np.ndarray], coef: np.ndarray, folds: int, bend: bool) -> tuple[np.ndarray, np.ndarray | None, np.ndarray | None]:
    """Slopes (folds, penalties, p) and, with ``bend``, curvatures (.., p, p) over each fit's training rows, and held-out deviances (folds, penalties).

    ``coef`` has the shape of the slopes. With a size of 1 instead of the folds, the fits of all
    folds share their coefficients, which takes a fraction of the work; there are no deviances then.
    """
    mean, deviation = scale
    shared, penalties, p = len(coef) < folds, coef.shape[1], coef.shape[2]
    upper = np.triu_indices(p)
    width = p + (len(upper[0]) if bend else 0) + 1
    chunk_rows = max(1, NUMBERS_AT_A_TIME // (len(coef) * penalties))

    def reduce(frames):
        total = np.zeros((folds, penalties, width))
        for frame in frames:
            for fold, part in frame.groupby("fold"):
                every = np.column_stack([np.ones(len(part)), (part[list(columns)].to_numpy(float) - mean) / deviation])
                classes = part[label].to_numpy(float)
                others = np.arange(folds) != fold
                for start in range(0, len(part), chunk_rows):
                    x, y = every[start : start + chunk_rows], classes[start : start + chunk_rows]
                    if shared:
                        total[fold, :, :-1] += _statistics(x, y, coef[0], bend)
                        continue
                    total[others, :, :-1] += _statistics(x, y, coef[others].reshape(-1, p), bend).reshape(-1, penalties, width - 1)
                    unseen = x @ coef[fold].T
                    total[fold, :, -1] += 2 * (np.log(1 + np.exp(-np.abs(unseen))) + np.maximum(unseen, 0)).sum(axis=0) - 2 * y @ unseen
        yield pd.DataFrame({"place": np.arange(total.size), "value": total.ravel()})

    found = rows.select("fold", label, *columns).mapInPandas(reduce, "place int, value double").groupBy("place").agg(F.sum("value").alias("value"))
    table = found.toPandas().sort_values("place")["value"].to_numpy().reshape(folds, penalties, width)
    if shared:
        table = table.sum(axis=0) - table
    curvature = None
    if bend:
        curvature = np.zeros((folds, penalties, p, p))
        curvature[:, :, upper[0], upper[1]] = table[:, :, p:-1]
        curvature[:, :, upper[1], upper[0]] = table[:, :, p:-1]
    return table[:, :, :p], curvature, None if shared else table[:, :, -1]


def cross_validate_lasso(rows: DataFrame, label: str, columns: Sequence[str], steps: int = 100, least: float = 1e-4, turns: int = 50) -> list[tuple]:
    """(step, lambda, deviance, se, is_min, is_1se) of a falling grid of penalties.

    ``rows`` has ``fold`` (from 0) and no missing values, and should be cached.
    Predictors have unit variance over each fit's own rows. The grid begins
    where all coefficients are 0 on the whole input and ends at ``least`` times
    that. Without both classes, or any predictor that varies, there are no rows.
    """
    sums = [F.count("*").alias("n"), F.sum(label).alias("hits")] + [s for c in columns for s in (F.avg(c), F.stddev_pop(c), F.covar_pop(c, label))]
    n, hits, *rest = rows.agg(*sums).first()
    if not n or not 0 < hits < n:
        return []
    mean, spread, with_label = (np.array(rest[k::3], float) for k in range(3))
    deviation = np.where(spread > 0, spread, 1.0)
    top = np.abs(with_label / deviation).max()
    if top == 0:
        return []
    lambdas = top * least ** (np.arange(steps) / max(steps - 1, 1))
    scaled = {c: (F.col(c) - F.lit(float(m))) / F.lit(float(d)) for c, m, d in zip(columns, mean, deviation)}
    by_fold = rows.groupBy("fold").agg(F.count("*"), F.sum(label), *[s for c in columns for s in (F.sum(scaled[c]), F.sum(scaled[c] ** 2))]).collect()
    folds = max(row["fold"] for row in by_fold) + 1
    table = np.zeros((folds, 2 + 2 * len(columns)))
    for row in by_fold:
        table[row["fold"]] = row[1:]
    train = table.sum(axis=0) - table
    size = np.maximum(train[:, 0], 1)
    own_spread = np.sqrt(np.maximum(train[:, 3::2] / size[:, None] - (train[:, 2::2] / size[:, None]) ** 2, 0))
    penalty = np.zeros((folds, steps, len(columns) + 1))
    penalty[:, :, 1:] = lambdas[None, :, None] * own_spread[:, None, :]
    coef = np.zeros_like(penalty)
    share = np.clip(train[:, 1] / size, 1e-9, 1 - 1e-9)
    coef[:, :, 0] = np.log(share / (1 - share))[:, None]
    flat, scale = (folds * steps, len(columns) + 1), np.repeat(size, steps)

    def stepped(at: np.ndarray) -> np.ndarray:
        return penalised_steps(curvature.reshape(*flat, flat[1]) / scale[:, None, None], slope.reshape(flat) / scale[:, None], at.reshape(flat), penalty.reshape(flat)).reshape(at.shape)

    # The folds' fits for one penalty lie close together, so steps from their mean bring all of them near their minima.
    last = np.inf
    for _ in range(turns):
        mean_coef = coef.mean(axis=0, keepdims=True)
        slope, curvature, _ = _pass(rows, label, columns, (mean, deviation), mean_coef, folds, True)
        new = stepped(np.repeat(mean_coef, folds, axis=0))
        moved = np.abs(new.mean(axis=0) - mean_coef).max()
        if not moved < 2 * last:
            break
        coef, last = new, moved
        if moved < 1e-6:
            break
    # From there each fit goes on from its own coefficients; it needs a new curvature only where the last one leads on slowly.
    last, bend = np.inf, False
    for _ in range(turns):
        slope, found, deviance = _pass(rows, label, columns, (mean, deviation), coef, folds, bend)
        curvature = found if bend else curvature
        new = stepped(coef)
        moved = np.abs(new - coef).max()
        coef = new
        if moved < 1e-6:
            break
        last, bend = moved, not moved < 0.1 * last
    else:
        raise RuntimeError(f"fits still moved by {moved} after {turns} passes")
    filled = table[:, 0] > 0
    means = deviance[filled] / table[filled, :1]
    mean_deviance = deviance.sum(axis=0) / n
    error = means.std(axis=0, ddof=1) / np.sqrt(len(means)) if len(means) > 1 else np.zeros(steps)
    best = int(np.argmin(mean_deviance))
    simple = int(np.flatnonzero(mean_deviance <= mean_deviance[best] + error[best])[0])
    return [(k + 1, float(lambdas[k]), float(mean_deviance[k]), float(error[k]), k == best, k == simple) for k in range(steps)]
