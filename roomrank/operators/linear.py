"""Linear booking models: scoring with a weight table, training and GLM fits.

Models stay small tables ``(feature, weight)``; feature 0 is the intercept.
Scoring a dense row reads the weights into one column expression (a model
has at most one weight per feature index, so it is bounded by the feature
count), which keeps scoring a narrow projection in generated code without a
join or a shuffle.

GLM fits use iteratively reweighted least squares: every Newton step is one
distributed aggregation that returns the gradient, the Hessian (a
(p+1)x(p+1) matrix) and the log-likelihood; only these reach the driver.
Several models (for example all candidates of one stepwise step) are fitted
in lockstep by the same scan.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roomrank import schema as S
from roomrank.functions.columns import classify, sigmoid
from roomrank.operators.sparse import add_bias
from roomrank.operators.wide import predict_wide, train_wide

#: Features that are fitted as dense columns at most, and weights that scoring holds in one expression.
DENSE_FEATURES, MAP_WEIGHTS = 200, 2000


# --------------------------------------------------------------------------
# Scoring with a weight table
# --------------------------------------------------------------------------


def model_weights(model: DataFrame, max_feature: int, key: str = "feature", value: str = "weight") -> dict[int, float]:
    """The weights of features 0..max_feature as a dict (bounded by the feature count)."""
    rows = model.where(F.col(key).between(0, max_feature) & F.col(value).isNotNull()).select(key, value).collect()
    return {int(r[key]): float(r[value]) for r in rows}


def dense_margin(weights: Mapping[int, float], columns: Sequence[str] = tuple(S.FEATURE_COLUMNS)) -> Column:
    """``sum w_i * x_i`` over the intercept and the features with a weight whose
    value is neither NULL nor 0; NULL when no term applies."""
    terms: list[Column] = []
    if S.INTERCEPT_FEATURE in weights:
        terms.append(F.lit(weights[S.INTERCEPT_FEATURE]))
    for i, c in enumerate(columns, start=1):
        if i in weights:
            x = F.col(c).cast("double")
            terms.append(F.when(x.isNotNull() & (x != F.lit(0.0)), x * F.lit(weights[i])))
    if not terms:
        return F.lit(None).cast("double")
    total = terms[0] if len(terms) == 1 else F.aggregate(
        F.filter(F.array(*terms), lambda t: t.isNotNull()), F.lit(0.0), lambda acc, t: acc + t
    )
    present = F.exists(F.array(*terms), lambda t: t.isNotNull()) if len(terms) > 1 else terms[0].isNotNull()
    return F.when(present, total)


def score_dense(
    rows: DataFrame,
    weights: Mapping[int, float],
    columns: Sequence[str] = tuple(S.FEATURE_COLUMNS),
    threshold: float = 0.5,
    inclusive: bool = True,
) -> DataFrame:
    """Add ``margin``, ``probability`` and ``predicted`` to dense feature rows."""
    margin = dense_margin(weights, columns)
    return (
        rows.withColumn("margin", margin)
        .withColumn("probability", sigmoid(F.col("margin")))
        .withColumn("predicted", classify(F.col("probability"), threshold, inclusive))
    )


def join_model_weights(long_rows: DataFrame, model: DataFrame, broadcast_limit: int = 1_000_000) -> DataFrame:
    """Left join of long ``(.., feature, value)`` rows with a ``(feature, weight)`` model.

    The model has one row per feature; it is broadcast when its row count is
    under ``broadcast_limit`` and joined by a shuffle otherwise.
    """
    m = model.select("feature", "weight")
    n = m.count()
    m = F.broadcast(m) if n <= broadcast_limit else m
    return long_rows.join(m, "feature", "left")


def sparse_margin(weights: Mapping[int, float], col: str = "features") -> Column:
    """``sum weight * value`` over entries whose feature has a weight; NULL if none has."""
    if not weights:
        return F.lit(None).cast("double")
    wmap = F.create_map(*[x for k, v in sorted(weights.items()) for x in (F.lit(int(k)), F.lit(float(v)))])
    terms = F.transform(F.col(col), lambda e: e["value"] * wmap[e["feature"]])
    known = F.filter(terms, lambda t: t.isNotNull())
    return F.when(F.size(known) > 0, F.aggregate(known, F.lit(0.0), lambda acc, t: acc + t))


def predict_rows(rows: DataFrame, model: DataFrame, map_weights: int = MAP_WEIGHTS) -> DataFrame:
    """``(rowid, margin, prob, label)`` per sparse row by a ``(feature, weight)`` table of any size.

    A model of at most ``map_weights`` weights becomes a map in the row's own
    expression, without a join; a larger one stays a table (``predict_wide``).
    """
    known = model.where("weight is not null").select("feature", "weight")
    weights = known.limit(map_weights + 1).collect()
    if len(weights) > map_weights:
        return predict_wide(add_bias(rows), known)
    return predict_sparse(rows, {int(r["feature"]): float(r["weight"]) for r in weights})


def predict_sparse(rows: DataFrame, weights: Mapping[int, float], threshold: float = 0.5, with_bias: bool = True) -> DataFrame:
    """``(rowid, margin, prob, label)`` per sparse row: a per-row map lookup, no shuffle."""
    scored = add_bias(rows) if with_bias else rows
    return scored.select(
        "rowid",
        sparse_margin(weights).alias("margin"),
    ).withColumn("prob", sigmoid(F.col("margin"))).withColumn(
        "label", classify(F.col("prob"), threshold, True)
    )


# --------------------------------------------------------------------------
# Training a logistic model on sparse rows (MLlib)
# --------------------------------------------------------------------------


def dense_from_sparse(col: str, features: Sequence[int]) -> Column:
    """Sparse entries as an array with one value for each of ``features`` (absent = 0)."""
    lookup = F.map_from_entries(F.filter(F.col(col), lambda e: e["feature"].isin(*features)))
    return F.array(*[F.coalesce(F.element_at(lookup, F.lit(i)), F.lit(0.0)) for i in features])


def train_logistic(sparse: DataFrame, max_iter: int = 25, dense_features: int = DENSE_FEATURES) -> DataFrame:
    """Fit a logistic model with intercept on sparse rows, whatever features they hold; return ``(feature, weight)``.

    Up to ``dense_features`` features are laid out as dense columns (absent =
    0) and fitted without a penalty by ``train_logistic_dense``. With more,
    weights are split over the cluster and have a penalty of 1 (``train_wide``).
    """
    found = sparse.select(F.inline("features")).where("feature > 0 and value <> 0").select("feature").distinct()
    features = sorted(r[0] for r in found.limit(dense_features + 1).collect())
    if len(features) > dense_features:
        return train_wide(sparse)
    names = [f"x{i}" for i in features]
    dense = sparse.select(F.col("label").cast("double").alias("label"), (dense_from_sparse("features", features) if features else F.array()).alias("_x"))
    frame = dense.select("label", *[F.get(F.col("_x"), i).alias(n) for i, n in enumerate(names)])
    return train_logistic_dense(frame, "label", names, features, max_iter)


def train_logistic_dense(
    rows: DataFrame, label: str, columns: Sequence[str], features: Sequence[int], max_iter: int = 25
) -> DataFrame:
    """Unpenalised logistic fit on dense columns (NULL counts as 0) as ``(feature, weight)``.

    Newton-Raphson with one distributed pass per step (``fit_logits``) over
    a cached frame, which converges in a handful of passes where a
    first-order solver needs hundreds. A column that is 0 in every row has
    a zero Hessian diagonal at the first pass; it is left out of the fit and
    of the model.
    """
    from pyspark import StorageLevel

    from roomrank.session import spread

    spark = rows.sparkSession
    names = [f"_f{i}" for i in range(len(columns))]
    frame = rows.select(
        F.col(label).cast("double").alias("label"),
        *[F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(n) for c, n in zip(columns, names)],
    )
    frame = spread(frame).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        # The Hessian diagonal of the first step is zero exactly for columns
        # that are 0 in every row; those are dropped before the fit.
        first = fit_logits(frame, "label", [names], max_iter=1)[0]
        used = [i for i in range(len(names)) if first.hessian[i + 1, i + 1] > 0]
        start = np.concatenate([[first.coef[0]], np.asarray(first.coef[1:])[used]])
        fit = fit_logits(frame, "label", [[names[i] for i in used]], max_iter=max_iter, starts=[start])[0]
    finally:
        frame.unpersist()
    out = [(S.INTERCEPT_FEATURE, float(fit.coef[0]))] + [(int(features[i]), float(w)) for i, w in zip(used, fit.coef[1:])]
    return spark.createDataFrame(out, "feature int, weight double")


# --------------------------------------------------------------------------
# IRLS fits of binomial GLMs with logit link
# --------------------------------------------------------------------------


@dataclass
class LogitFit:
    """A maximum-likelihood logistic fit of ``label ~ terms``."""

    terms: list[str]
    coef: np.ndarray
    hessian: np.ndarray
    loglik: float
    n: int
    iterations: int
    converged: bool
    null_loglik: float = float("nan")

    @property
    def deviance(self) -> float:
        return -2.0 * self.loglik

    @property
    def aic(self) -> float:
        return self.deviance + 2.0 * (len(self.terms) + 1)

    def std_errors(self) -> np.ndarray:
        """Square roots of the diagonal of the inverse Fisher information
        (pseudo-inverse, so a coefficient of a constant column gets 0)."""
        return np.sqrt(np.clip(np.diag(np.linalg.pinv(self.hessian)), 0.0, None))


def _eta(coef: Sequence[float], terms: Sequence[str]) -> Column:
    expr: Column = F.lit(float(coef[0]))
    for b, t in zip(coef[1:], terms):
        expr = expr + F.lit(float(b)) * F.col(t)
    return expr


def _stat_count(p: int) -> int:
    # log-likelihood, gradient (p+1), upper triangle of the Hessian
    return 1 + (p + 1) + (p + 1) * (p + 2) // 2


def gram_pass(
    data: DataFrame, label: str, models: Sequence[tuple[Sequence[str], np.ndarray]]
) -> list[tuple[float, np.ndarray, np.ndarray]]:
    """One distributed pass: log-likelihood, gradient and Hessian of each model.

    Every task reduces its Arrow batches with numpy to one partial vector per
    model and emits it as ``(pos, value)`` rows; Spark sums them by position
    (a partial aggregation), and only the summed statistics, a few hundred
    numbers, reach the driver. The coefficients travel with the function, so
    the plan stays the same from pass to pass and is not recompiled.
    """
    cols = [label] + sorted({t for terms, _ in models for t in terms})
    specs = [(list(terms), np.asarray(coef, dtype=float)) for terms, coef in models]
    offsets = []
    total = 0
    for terms, _ in specs:
        offsets.append(total)
        total += _stat_count(len(terms))
    label_name = label

    # Self-contained (numpy and pandas only), so executors need not import
    # this package to run it.
    def reduce_partition(batches):
        import numpy
        import pandas

        acc = numpy.zeros(total)
        for pdf in batches:
            if not len(pdf):
                continue
            y = pdf[label_name].to_numpy(dtype=float)
            for (terms, coef), off in zip(specs, offsets):
                x = numpy.column_stack([numpy.ones(len(pdf))] + [pdf[t].to_numpy(dtype=float) for t in terms])
                eta = x @ coef
                prob = numpy.exp(-numpy.logaddexp(0.0, -eta))
                w = prob * (1.0 - prob)
                # Beyond |eta| = 30 the mean is held at eps from 0 or 1 and the
                # weight at eps, as the logit link of R's glm does, so separated
                # classes give large but finite coefficients.
                far = numpy.abs(eta) > 30.0
                if far.any():
                    eps = numpy.finfo(float).eps
                    prob = numpy.where(eta > 30.0, 1.0 / (1.0 + eps), numpy.where(eta < -30.0, eps / (1.0 + eps), prob))
                    w = numpy.where(far, eps, w)
                k = len(terms) + 1
                loglik = numpy.where(
                    far, y * numpy.log(prob) + (1.0 - y) * numpy.log1p(-prob), y * eta - numpy.logaddexp(0.0, eta)
                )
                acc[off] += float(numpy.sum(loglik))
                acc[off + 1 : off + 1 + k] += x.T @ (y - prob)
                h = (x * w[:, None]).T @ x
                upper = h[numpy.triu_indices(k)]
                acc[off + 1 + k : off + 1 + k + len(upper)] += upper
        yield pandas.DataFrame({"pos": numpy.arange(total, dtype=numpy.int32), "value": acc})

    partials = data.select(*cols).mapInPandas(reduce_partition, "pos int, value double")
    sums = partials.groupBy("pos").agg(F.sum("value").alias("value")).collect()
    vec = np.zeros(total)
    for r in sums:
        vec[r["pos"]] = r["value"]
    out = []
    for (terms, _), off in zip(specs, offsets):
        k = len(terms) + 1
        ll = float(vec[off])
        g = vec[off + 1 : off + 1 + k].copy()
        h = np.zeros((k, k))
        h[np.triu_indices(k)] = vec[off + 1 + k : off + _stat_count(k - 1)]
        h = h + np.triu(h, 1).T
        out.append((ll, g, h))
    return out


def newton_step(h: np.ndarray, g: np.ndarray, rcond: float = 1e-12) -> np.ndarray:
    """Solve ``h d = g`` for the Newton step, rank-revealing.

    The Hessian is scaled to a unit diagonal, so only true collinearity
    (a constant column beside the intercept, a column repeating another)
    shows as a small singular value; such directions get no step, as R's
    glm leaves aliased terms out, instead of a step that runs away.
    """
    diag = np.diag(h).copy()
    scale = np.where(diag > 0, 1.0 / np.sqrt(np.where(diag > 0, diag, 1.0)), 0.0)
    hs = h * scale[:, None] * scale[None, :]
    z = np.linalg.lstsq(hs, g * scale, rcond=rcond)[0]
    return z * scale


def model_frame(df: DataFrame, label: str, terms: Sequence[str]) -> DataFrame:
    """Label and terms as doubles, rows with a NULL among them dropped."""
    cols = [label, *terms]
    return df.select(*[F.col(c).cast("double").alias(c) for c in cols]).na.drop(subset=cols)


def fit_logits(
    data: DataFrame,
    label: str,
    models: Sequence[Sequence[str]],
    max_iter: int = 25,
    tol: float = 1e-8,
    starts: Sequence[np.ndarray | None] | None = None,
) -> list[LogitFit]:
    """Fit several logistic models on the same rows by Newton-Raphson (IRLS).

    ``data`` should already be a model frame (no NULLs), cached or
    checkpointed by the caller. All models advance together: one
    aggregation per iteration computes every model's step.
    """
    n_rows = None
    coefs: list[np.ndarray] = []
    ybar_row = data.agg(F.count(F.lit(1)).alias("n"), F.avg(label).alias("ybar")).first()
    n_rows = int(ybar_row["n"])
    ybar = float(ybar_row["ybar"]) if ybar_row["ybar"] is not None else 0.5
    ybar = min(max(ybar, 1e-12), 1 - 1e-12)
    for m, terms in enumerate(models):
        start = starts[m] if starts is not None else None
        if start is not None:
            c = np.asarray(start, dtype=float).copy()
        else:
            c = np.zeros(len(terms) + 1)
            c[0] = math.log(ybar / (1 - ybar))
        coefs.append(c)
    done = [False] * len(models)
    lls = [float("-inf")] * len(models)
    hess: list[np.ndarray] = [np.eye(len(t) + 1) for t in models]
    iters = [0] * len(models)
    null_ll = n_rows * (ybar * math.log(ybar) + (1 - ybar) * math.log(1 - ybar)) if n_rows else 0.0
    for _ in range(max_iter):
        active = [m for m in range(len(models)) if not done[m]]
        if not active:
            break
        stats = gram_pass(data, label, [(models[m], coefs[m]) for m in active])
        for m, (ll, g, h) in zip(active, stats):
            hess[m] = h
            step = newton_step(h, g)
            prev = lls[m]
            lls[m] = ll
            iters[m] += 1
            coefs[m] = coefs[m] + step
            # Converged when the deviance stops changing relative to its size
            # (R's glm rule, epsilon 1e-8, at most 25 steps); the step just
            # taken makes the coefficients far more precise than the test. With
            # separated classes the coefficients keep growing while the
            # likelihood flattens, so this also ends those fits.
            if abs(ll - prev) <= tol * (abs(ll) + 0.1):
                done[m] = True
    return [
        LogitFit(
            terms=list(models[m]),
            coef=coefs[m],
            hessian=hess[m],
            loglik=lls[m],
            n=n_rows,
            iterations=iters[m],
            converged=done[m],
            null_loglik=null_ll,
        )
        for m in range(len(models))
    ]


def normal_two_sided_p(z: float) -> float:
    """Two-sided standard-normal tail probability of ``z``."""
    return math.erfc(abs(z) / math.sqrt(2.0))


def glm_summary_rows(fit: LogitFit) -> list[tuple]:
    """Rows of the coefficient table with the fit statistics repeated."""
    se = fit.std_errors()
    names = [S.INTERCEPT_TERM, *fit.terms]
    k = len(names)
    rows = []
    for name, b, s in zip(names, fit.coef, se):
        z = float(b / s) if s > 0 else float("nan")
        rows.append(
            (
                name,
                float(b),
                float(s),
                z,
                normal_two_sided_p(z),
                -2.0 * fit.null_loglik,
                fit.deviance,
                fit.deviance + 2.0 * k,
                fit.n - 1,
                fit.n - k,
            )
        )
    return rows


GLM_SUMMARY_SCHEMA = (
    "term string, estimate double, std_error double, z_value double, p_value double, "
    "null_deviance double, deviance double, aic double, df_null bigint, df_residual bigint"
)


def _restricted_start(coef: np.ndarray, hessian: np.ndarray, drop: int) -> np.ndarray:
    keep = [i for i in range(len(coef)) if i != drop]
    h_kk = hessian[np.ix_(keep, keep)]
    shift = newton_step(h_kk, hessian[keep, drop] * coef[drop])
    return coef[keep] + shift


def stepwise_aic(data: DataFrame, label: str, terms: Sequence[str], max_iter: int = 25) -> list[tuple]:
    """Backward elimination by AIC; one batched fit per step.

    Returns ``(step, removed, aic, terms)`` rows starting at the full model.
    """
    current = list(terms)
    fit = fit_logits(data, label, [current], max_iter=max_iter)[0]
    trace = [(0, None, fit.aic, list(current))]
    aic = fit.aic
    step = 0
    while current:
        candidates = [[t for t in current if t != drop] for drop in current]
        # Each candidate starts from the current fit with the dropped term's
        # effect moved onto the others (the Newton step of the restricted
        # model at the current optimum), which leaves about two passes.
        starts = [_restricted_start(fit.coef, fit.hessian, j + 1) for j in range(len(current))]
        fits = fit_logits(data, label, candidates, max_iter=max_iter, starts=starts)
        best = min(range(len(fits)), key=lambda i: fits[i].aic)
        if not fits[best].aic < aic:
            break
        step += 1
        removed = current[best]
        current = candidates[best]
        fit = fits[best]
        aic = fit.aic
        trace.append((step, removed, aic, list(current)))
    return trace


# --------------------------------------------------------------------------
# L1-penalised logistic regression (proximal Newton with coordinate descent)
# --------------------------------------------------------------------------


@dataclass
class LassoFit:
    lam: float
    coef: np.ndarray  # original scale, intercept first
    loglik: float
    passes: int


class LassoProblem:
    """-(1/n) loglik + lambda * sum_j sd_j |beta_j| on one cached input.

    Predictors are standardised internally (divisor n). Each outer step is
    one distributed aggregation at the current coefficients; the inner
    coordinate descent works on the (p+1)x(p+1) quadratic model on the
    driver.
    """

    def __init__(self, data: DataFrame, label: str, terms: Sequence[str]):
        self.data = data
        self.label = label
        self.terms = list(terms)
        stats = data.agg(
            F.count(F.lit(1)).alias("n"),
            F.avg(label).alias("ybar"),
            *[F.avg(t).alias(f"m_{t}") for t in terms],
            *[F.stddev_pop(t).alias(f"s_{t}") for t in terms],
            *[F.avg(F.col(t) * F.col(label)).alias(f"xy_{t}") for t in terms],
        ).first()
        self.n = int(stats["n"])
        self.ybar = float(stats["ybar"])
        self.means = np.array([stats[f"m_{t}"] for t in terms], dtype=float)
        self.sds = np.array([stats[f"s_{t}"] or 0.0 for t in terms], dtype=float)
        cov = np.array([stats[f"xy_{t}"] for t in terms], dtype=float) - self.means * self.ybar
        with np.errstate(divide="ignore", invalid="ignore"):
            grads = np.where(self.sds > 0, np.abs(cov) / np.where(self.sds > 0, self.sds, 1.0), 0.0)
        self.lambda_max = float(grads.max()) if len(grads) else 0.0
        yb = min(max(self.ybar, 1e-12), 1 - 1e-12)
        self.null_loglik = self.n * (yb * math.log(yb) + (1 - yb) * math.log(1 - yb))
        p = len(terms)
        # beta = T gamma maps standardised coefficients to the original scale.
        t = np.eye(p + 1)
        for j in range(p):
            if self.sds[j] > 0:
                t[j + 1, j + 1] = 1.0 / self.sds[j]
                t[0, j + 1] = -self.means[j] / self.sds[j]
            else:
                t[j + 1, j + 1] = 0.0
        self.T = t
        self.passes = 0
        self._cache: tuple[np.ndarray, float, np.ndarray, np.ndarray] | None = None
        self._center: np.ndarray | None = None

    def _pass(self, beta: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
        if self._cache is not None and np.array_equal(self._cache[0], beta):
            return self._cache[1], self._cache[2], self._cache[3]
        ll, g, h = gram_pass(self.data, self.label, [(self.terms, beta)])[0]
        self.passes += 1
        self._cache = (beta.copy(), ll, g, h)
        return ll, g, h

    def initial(self) -> np.ndarray:
        g = np.zeros(len(self.terms) + 1)
        yb = min(max(self.ybar, 1e-12), 1 - 1e-12)
        g[0] = math.log(yb / (1 - yb))
        return g

    def _quadratic(self, ll: float, g: np.ndarray, h: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The smooth part's quadratic model in standardised coordinates."""
        return self.T.T @ (h / self.n) @ self.T, self.T.T @ (g / self.n)

    def _descend(self, a: np.ndarray, r: np.ndarray, center: np.ndarray, start: np.ndarray, lam: float) -> np.ndarray:
        """Coordinate descent on ``1/2 d'Ad - r'd + lam |gamma|_1`` with d = gamma - center."""
        p = len(self.terms)
        active = [True] + [s > 0 for s in self.sds]
        new = start.copy()
        for _sweep in range(10_000):
            biggest = 0.0
            for j in range(p + 1):
                if not active[j] or a[j, j] <= 0:
                    if j > 0:
                        new[j] = 0.0
                    continue
                z = a[j, j] * new[j] - (a[j] @ (new - center) - r[j])
                if j == 0:
                    val = z / a[j, j]
                elif abs(z) <= lam * (1.0 + 1e-10):
                    # At the threshold (as at lambda_max) round-off must not
                    # admit a coefficient of size 1e-17.
                    val = 0.0
                else:
                    val = math.copysign(abs(z) - lam, z) / a[j, j]
                biggest = max(biggest, abs(val - new[j]))
                new[j] = val
            if biggest < 1e-14:
                break
        return new

    def _accept_loglik(self, ll: float, g: np.ndarray, h: np.ndarray, step: np.ndarray) -> float:
        d = self.T @ step
        return ll + float(g @ d) - 0.5 * float(d @ h @ d)

    def solve(self, lam: float, gamma: np.ndarray, max_outer: int = 100, tol: float = 1e-9) -> tuple[np.ndarray, float]:
        """Minimise at ``lam`` from a warm start (standardised coefficients).

        Each outer step builds the quadratic model of the smooth part at the
        last evaluated point (one distributed pass, reused when the point has
        not changed) and solves the penalised model by coordinate descent.
        The fit is accepted once the solution stays within ``tol`` of the
        point the model was built at.
        """
        center = self._center if self._center is not None else gamma.copy()
        new = gamma.copy()
        ll = float("nan")
        for _ in range(max_outer):
            ll, g, h = self._pass(self.T @ center)
            a, r = self._quadratic(ll, g, h)
            new = self._descend(a, r, center, new, lam)
            step = new - center
            if float(np.max(np.abs(step))) < tol:
                ll = self._accept_loglik(ll, g, h, step)
                break
            center = new.copy()
        self._center = center
        return new.copy(), ll

    def path_block(self, lams: Sequence[float], gamma: np.ndarray, tol: float = 1e-9, max_rounds: int = 50) -> list[tuple[np.ndarray, float]]:
        """Solve several consecutive lambdas with batched passes.

        Starting points for the whole block come from the current quadratic
        model; then every round evaluates all unfinished points in one
        distributed pass (one model per lambda) and refines each on its own
        quadratic model, until each solution stays within ``tol``.
        """
        center = self._center if self._center is not None else gamma.copy()
        ll0, g0, h0 = self._pass(self.T @ center)
        a0, r0 = self._quadratic(ll0, g0, h0)
        points, start = [], gamma.copy()
        for lam in lams:
            start = self._descend(a0, r0, center, start, lam)
            points.append(start.copy())
        results: list[tuple[np.ndarray, float] | None] = [None] * len(lams)
        pending = list(range(len(lams)))
        for _ in range(max_rounds):
            if not pending:
                break
            stats = gram_pass(self.data, self.label, [(self.terms, self.T @ points[i]) for i in pending])
            self.passes += 1
            still = []
            for i, (ll, g, h) in zip(pending, stats):
                a, r = self._quadratic(ll, g, h)
                new = self._descend(a, r, points[i], points[i], lams[i])
                step = new - points[i]
                if float(np.max(np.abs(step))) < tol:
                    results[i] = (new, self._accept_loglik(ll, g, h, step))
                    if i == len(lams) - 1:
                        self._cache = (self.T @ points[i], ll, g, h)
                        self._center = points[i].copy()
                else:
                    points[i] = new
                    still.append(i)
            pending = still
        for i in pending:
            results[i] = self.solve(lams[i], points[i])
        return [r for r in results if r is not None]

    def coefficients(self, gamma: np.ndarray) -> np.ndarray:
        return self.T @ gamma

    def path(self, steps: int = S.LASSO_PATH_STEPS, min_ratio: float = S.LASSO_PATH_MIN_RATIO, block: int = 10) -> list[LassoFit]:
        """Fits over ``steps`` lambdas falling geometrically from lambda_max,
        solved ``block`` lambdas at a time with batched passes."""
        lams = [self.lambda_max * (min_ratio ** (k / (steps - 1))) for k in range(steps)] if steps > 1 else [self.lambda_max]
        gamma = self.initial()
        self._center = None
        fits = []
        for i in range(0, len(lams), block):
            chunk = lams[i : i + block]
            for lam, (g, ll) in zip(chunk, self.path_block(chunk, gamma)):
                fits.append(LassoFit(lam, self.coefficients(g), ll, self.passes))
                gamma = g
        return fits

    def fit(self, lam: float) -> LassoFit:
        self._center = None
        gamma, ll = self.solve(lam, self.initial())
        return LassoFit(lam, self.coefficients(gamma), ll, self.passes)

    def dev_ratio(self, loglik: float) -> float:
        null_dev = -2.0 * self.null_loglik
        return 1.0 - (-2.0 * loglik) / null_dev if null_dev else float("nan")


def linear_probability(coef: Sequence[float], terms: Sequence[str]) -> Column:
    """``1 / (1 + exp(-(b0 + sum b_j x_j)))`` for a dense row."""
    return sigmoid(_eta(coef, terms))

