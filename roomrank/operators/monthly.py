"""Ridge logistic models that learn from ever more periods, all fitted by the same passes.

The predictors' means and deviations are sums that merge: those of a model are
the sums of its periods. Missing values take the training mean; columns that
are constant or empty in training count as 0.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roomrank.operators.linear import newton_step


@dataclass
class Scaling:
    """Means and population deviations of training columns; a deviation of 0 marks a constant column."""

    mean: np.ndarray
    deviation: np.ndarray

    def apply(self, values: np.ndarray) -> np.ndarray:
        filled = np.where(np.isnan(values), self.mean, values)
        return np.where(self.deviation > 0, (filled - self.mean) / np.where(self.deviation > 0, self.deviation, 1), 0.0)


@dataclass
class PeriodModel:
    """A model for ``period`` from all periods before it; ``coef`` starts with the intercept, None with one class only."""

    period: str
    rows: int
    scaling: Scaling
    coef: np.ndarray | None


def fit_scalings(rows: DataFrame, period: str, label: str, columns: Sequence[str]) -> tuple[list[str], list[int], list[float], list[Scaling]]:
    """Periods in order, and before each but the first: rows, rows of class 1, and the columns' scaling.

    Sums are taken of differences from the columns' overall means, so that
    large values lose no digits.
    """
    centre = rows.agg(*[F.coalesce(F.avg(c), F.lit(0.0)).alias(c) for c in columns]).first()
    off = {c: F.col(c) - F.lit(float(centre[c])) for c in columns}
    sums = [F.count("*").alias("rows"), F.sum(label).alias("hits")]
    sums += [s for c in columns for s in (F.count(c), F.coalesce(F.sum(off[c]), F.lit(0.0)), F.coalesce(F.sum(off[c] ** 2), F.lit(0.0)), F.min(c), F.max(c))]
    by_period = sorted(map(tuple, rows.groupBy(period).agg(*sums).collect()))  # a row a period
    periods, table = [row[0] for row in by_period], np.array([[np.nan if v is None else float(v) for v in row[1:]] for row in by_period]).reshape(len(by_period), -1)
    total = np.cumsum(table, axis=0)
    scalings = []
    for k in range(1, len(periods)):
        known, first, second = (total[k - 1, 2 + j :: 5] for j in range(3))
        with np.errstate(all="ignore"):
            mean = np.where(known > 0, first / np.maximum(known, 1), 0.0)
            spread = np.sqrt(np.maximum(second - known * mean**2, 0) / total[k - 1, 0])  # missing values lie on the mean
            constant = ~(np.fmin.reduce(table[:k, 5::5]) < np.fmax.reduce(table[:k, 6::5]))
        scalings.append(Scaling(mean + np.array([float(centre[c]) for c in columns]), np.where(constant, 0.0, spread)))
    return periods, [int(n) for n in total[:-1, 0]], list(total[:-1, 1]), scalings


def fit_periods(rows: DataFrame, period: str, label: str, columns: Sequence[str], penalty: float = 1.0, steps: int = 50) -> list[PeriodModel]:
    """A model for each period but the first; ``rows`` should be cached, as each Newton step reads them once.

    Models minimise the loss plus ``penalty`` / 2 times the sum of squared
    coefficients, without the intercept's. Only sums of a few numbers a model
    reach the driver.
    """
    periods, counts, hits, scalings = fit_scalings(rows, period, label, columns)
    models = [PeriodModel(p, n, s, None) for p, n, s in zip(periods[1:], counts, scalings)]
    width = len(columns) + 1
    open_ = {}
    for k, (n, hit) in enumerate(zip(counts, hits)):
        if 0 < hit < n:
            open_[k] = np.r_[np.log(hit / (n - hit)), np.zeros(width - 1)]
    ridge = np.r_[0.0, np.full(width - 1, penalty)]
    for _ in range(steps):
        if not open_:
            return models
        now = dict(open_)

        def reduce(frames, now=now):
            total = {k: np.zeros((width, width + 1)) for k in now}
            for frame in frames:
                values, y = frame[list(columns)].to_numpy(float), frame[label].to_numpy(float)
                for k, coef in now.items():
                    used = (frame[period] < models[k].period).to_numpy()
                    x = np.column_stack([np.ones(used.sum()), models[k].scaling.apply(values[used])])
                    p = 1 / (1 + np.exp(-np.clip(x @ coef, -700, 700)))
                    total[k][:, 0] += x.T @ (y[used] - p)
                    total[k][:, 1:] += (x * (p * (1 - p))[:, None]).T @ x
            for k, sums in total.items():
                yield pd.DataFrame({"model": k, "place": np.arange(sums.size), "value": sums.ravel()})

        sums = rows.select(period, label, *columns).mapInPandas(reduce, "model int, place int, value double")
        found = sums.groupBy("model", "place").agg(F.sum("value").alias("value")).toPandas().sort_values(["model", "place"])
        for k, part in found.groupby("model"):
            table = part["value"].to_numpy().reshape(width, width + 1)
            step = newton_step(table[:, 1:] + np.diag(ridge), table[:, 0] - ridge * now[k])
            open_[k] = now[k] + step
            if np.abs(step).max() < 1e-9:
                models[k].coef = open_.pop(k)
    raise RuntimeError(f"{len(open_)} models did not settle in {steps} steps")
