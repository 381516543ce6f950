"""Iterative fits against independent solvers and stated optimality conditions."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from roomrank.operators import factors as FX
from roomrank.operators import linear as L
from roomrank.operators import metrics as M
from roomrank.functions.columns import sigmoid
from roomrank.operators.sparse import add_bias


def _newton(x, y, iters=50):
    """Plain numpy Newton-Raphson for logistic regression with intercept."""
    xi = np.column_stack([np.ones(len(y)), x])
    b = np.zeros(xi.shape[1])
    for _ in range(iters):
        p = 1 / (1 + np.exp(-(xi @ b)))
        h = (xi * (p * (1 - p))[:, None]).T @ xi
        step = np.linalg.solve(h, xi.T @ (y - p))
        b += step
        if np.max(np.abs(step)) < 1e-12:
            break
    p = 1 / (1 + np.exp(-(xi @ b)))
    ll = float(np.sum(y * np.log(p) + (1 - y) * np.log(1 - p)))
    return b, h, ll


@pytest.fixture(scope="module")
def synthetic(spark):
    # Made-up regression data with three informative and two noise columns.
    rng = np.random.default_rng(5)
    n = 3000
    x = rng.normal(size=(n, 5)) * np.array([1.0, 2.0, 0.5, 1.0, 3.0])
    eta = -2.0 + x @ np.array([0.8, -0.3, 1.2, 0.0, 0.0])
    y = (rng.random(n) < 1 / (1 + np.exp(-eta))).astype(float)
    df = spark.createDataFrame([(float(yy), *map(float, xx)) for yy, xx in zip(y, x)], "y double, a double, b double, c double, d double, e double")
    return x, y, df.cache()


def test_irls_matches_numpy_newton(synthetic):
    x, y, df = synthetic
    fit = L.fit_logits(df, "y", [["a", "b", "c", "d", "e"]])[0]
    b, h, ll = _newton(x, y)
    assert np.allclose(fit.coef, b, atol=1e-8)
    assert fit.loglik == pytest.approx(ll, rel=1e-10)
    assert np.allclose(fit.std_errors(), np.sqrt(np.diag(np.linalg.inv(h))), rtol=1e-6)


def test_summary_matches_spark_glm(spark, synthetic):
    from pyspark.ml.feature import VectorAssembler
    from pyspark.ml.regression import GeneralizedLinearRegression

    _, _, df = synthetic
    terms = ["a", "b", "c", "d", "e"]
    fit = L.fit_logits(df, "y", [terms])[0]
    rows = L.glm_summary_rows(fit)
    vec = VectorAssembler(inputCols=terms, outputCol="features").transform(df)
    glr = GeneralizedLinearRegression(family="binomial", link="logit", labelCol="y", tol=1e-12, maxIter=100).fit(vec)
    assert np.allclose([r[1] for r in rows[1:]], glr.coefficients.toArray(), atol=1e-6)
    summary = glr.summary
    assert np.allclose([r[2] for r in rows[1:]], summary.coefficientStandardErrors[:-1], rtol=1e-5)
    assert rows[0][6] == pytest.approx(summary.deviance, rel=1e-8)
    assert rows[0][5] == pytest.approx(summary.nullDeviance, rel=1e-8)
    assert rows[0][7] == pytest.approx(summary.aic, rel=1e-8)


def test_stepwise_matches_brute_force(synthetic):
    x, y, df = synthetic
    names = ["a", "b", "c", "d", "e"]
    trace = L.stepwise_aic(df, "y", names)
    current = list(range(5))
    _, _, ll = _newton(x[:, current], y)
    aic = -2 * ll + 2 * (len(current) + 1)
    assert trace[0][2] == pytest.approx(aic, rel=1e-9)
    for step, removed, got_aic, terms in trace[1:]:
        options = []
        for j in current:
            rest = [c for c in current if c != j]
            _, _, ll_j = _newton(x[:, rest], y) if rest else _newton(np.zeros((len(y), 0)), y)
            options.append((-2 * ll_j + 2 * (len(rest) + 1), j))
        best_aic, best = min(options)
        assert names[best] == removed and got_aic == pytest.approx(best_aic, rel=1e-9)
        current = [c for c in current if c != best]
        assert terms == [names[c] for c in current]
    # The final model cannot be improved by another removal.
    final = [(-2 * _newton(x[:, [c for c in current if c != j]], y)[2] + 2 * len(current), j) for j in current]
    assert not current or min(final)[0] >= trace[-1][2]


def _kkt_violation(x, y, coef, lam):
    """Largest violation of the L1 optimality conditions (standardised scale)."""
    n = len(y)
    sd = x.std(axis=0)
    p = 1 / (1 + np.exp(-(coef[0] + x @ coef[1:])))
    grad = x.T @ (y - p) / n  # derivative of (1/n) loglik on the original scale
    worst = abs(np.mean(y - p))
    for j in range(x.shape[1]):
        g = grad[j] / sd[j]
        gamma = coef[j + 1] * sd[j]
        if gamma != 0:
            worst = max(worst, abs(g - lam * np.sign(gamma)))
        else:
            worst = max(worst, max(abs(g) - lam, 0.0))
    return worst


def test_lasso_meets_optimality_conditions(synthetic):
    x, y, df = synthetic
    problem = L.LassoProblem(df, "y", ["a", "b", "c", "d", "e"])
    for lam in (problem.lambda_max * 1.01, problem.lambda_max * 0.3, problem.lambda_max * 0.01):
        fit = problem.fit(lam)
        assert _kkt_violation(x, y, fit.coef, lam) < 1e-7
    assert np.all(problem.fit(problem.lambda_max * 1.01).coef[1:] == 0)


def test_lasso_path_warm_starts_agree_with_direct_fits(synthetic):
    _, _, df = synthetic
    problem = L.LassoProblem(df, "y", ["a", "b", "c", "d", "e"])
    path = problem.path(steps=12)
    assert not path[0].coef[1:].any()
    direct = L.LassoProblem(df, "y", ["a", "b", "c", "d", "e"]).fit(path[6].lam)
    assert np.allclose(path[6].coef, direct.coef, atol=1e-6)
    ratios = [problem.dev_ratio(f.loglik) for f in path]
    assert all(b >= a - 1e-9 for a, b in zip(ratios, ratios[1:]))


def test_logistic_training_quality(spark, small):
    from roomrank.plans import classifier

    sparse = classifier.encode_sparse(spark, small)
    model = L.train_logistic(sparse)
    weights = {r["feature"]: r["weight"] for r in model.collect()}
    probs = add_bias(sparse).select(
        sigmoid(L.sparse_margin(weights)).alias("probability"), F.col("label").cast("int").alias("actual")
    )
    assert M.roc_auc(probs).first()["auc"] >= 0.55
    stats = probs.agg(F.avg("probability"), F.avg("actual")).first()
    assert abs(stats[0] - stats[1]) < 0.01


def test_factor_model_finds_planted_interactions(spark):
    # Made-up ratings with biases plus a rank-2 interaction.
    rng = np.random.default_rng(3)
    users, items = 60, 40
    pu, qi = rng.normal(size=(users, 2)), rng.normal(size=(items, 2))
    bu, bi = rng.normal(size=users), rng.normal(size=items)
    rows = []
    for u in range(users):
        for i in rng.choice(items, size=25, replace=False):
            rows.append((u + 1, int(i) + 1, float(1.0 + bu[u] + bi[i] + pu[u] @ qi[i] + rng.normal(scale=0.1))))
    ratings = spark.createDataFrame(rows, "srch_id long, prop_id int, rating double")
    model = FX.train_factors(ratings, rank=2, iterations=15)
    scored = FX.predict_ratings(ratings, model)
    rmse_model = M.rating_errors(scored.select("predicted", F.col("rating").alias("actual"))).first()["rmse"]
    mu, items_b, users_b, _ = FX.bias_model(ratings)
    base = ratings.join(items_b, "prop_id").join(users_b, "srch_id").select(
        (F.lit(mu) + F.col("bu") + F.col("bi")).alias("predicted"), F.col("rating").alias("actual")
    )
    rmse_bias = M.rating_errors(base).first()["rmse"]
    assert rmse_model < 0.5 * rmse_bias


def test_factor_ids_outside_int_range_are_mapped(spark):
    big = 2**40
    rows = [(big + u, i, float(u % 3 + i % 2)) for u in range(6) for i in range(1, 5)]
    ratings = spark.createDataFrame(rows, "srch_id long, prop_id int, rating double")
    model = FX.train_factors(ratings, rank=2, iterations=3, reg=0.1)
    ids = sorted(r["srch_id"] for r in model.users.collect())
    assert ids == [big + u for u in range(6)]
    assert all(r["factors"] is not None and len(r["factors"]) == 2 for r in model.users.collect())


def test_linked_groups_are_fitted_alone_and_large_ones_alike(spark, monkeypatch):
    from roomrank.operators import als

    # Made-up ratings of three towns; no search shows hotels of two of them.
    rng = np.random.default_rng(7)
    rows = []
    for town in range(3):
        p, q = rng.normal(size=(40 + 60 * town, 2)), rng.normal(size=(15, 2))
        rows += [(2**40 * town + s, 100 * town + int(h), float(p[s] @ q[h])) for s in range(len(p)) for h in rng.choice(15, 10)]
    table = spark.createDataFrame(rows, "srch_id long, prop_id int, resid double").repartition(5)

    def products():
        searches, hotels = als.fit_factors(table, 2, 60, (0.01,), 31)
        found = table.join(searches.withColumnRenamed("factors", "p"), "srch_id").join(hotels.withColumnRenamed("factors", "q"), "prop_id").toPandas()
        assert len(found) == len(rows)
        found["product"] = [np.dot(p, q) for p, q in zip(found["p"], found["q"])]
        return found.sort_values(["srch_id", "prop_id"])

    fits = []
    monkeypatch.setattr(als._LargeGroups, "factors", lambda self, penalty, usual=als._LargeGroups.factors: fits.append(self.ratings) or usual(self, penalty))
    alone = products()
    assert not fits and (alone["product"] - alone["resid"]).abs().max() < 0.5
    monkeypatch.setattr(als, "GROUP_RATINGS", 500)  # the two larger towns are now fitted over many tasks
    assert np.allclose(products()["product"], alone["product"], atol=0.02) and fits == [2600]


def test_parts_of_a_large_group_send_sums_and_find_the_same_factors(spark, monkeypatch):
    from roomrank.operators import als

    # Made-up ratings of one town, with a hotel that only one search shows.
    rng = np.random.default_rng(5)
    p, q = rng.normal(size=(150, 2)), rng.normal(size=(20, 2))
    rows = [(s, int(h), float(p[s] @ q[h])) for s in range(150) for h in rng.choice(19, 10, replace=False)] + [(3, 19, 1.0)]
    table = spark.createDataFrame(rows, "srch_id long, prop_id int, resid double")
    monkeypatch.setattr(als, "GROUP_RATINGS", 500)
    monkeypatch.setattr(als, "PART_RATINGS", (400, 1000))
    monkeypatch.setattr(als, "HOTELS_AT_A_TIME", 8)
    monkeypatch.setattr(als, "HOTEL_RATINGS", 10)
    parts = []
    monkeypatch.setattr(als._LargeGroups, "factors", lambda self, penalty, usual=als._LargeGroups.factors: parts.append((self.parts, self.slices, penalty)) or usual(self, penalty))
    searches, hotels = (dict(t.collect()) for t in als.fit_factors(table, 2, 25, (0.01, 5.0), 31))
    assert parts == [(4, 3, 0.01)] and len(searches) == 150 and len(hotels) == 20
    search, hotel, rating = (np.array(c) for c in zip(*rows))
    alone = als.fit_group(search, hotel, rating, (150, 20), 2, 25, 0.01, 1)
    found = np.array([searches[s] for s in range(150)]) @ np.array([hotels[h] for h in range(20)]).T
    # One rating leaves the direction of the last hotel open, so only that pair counts.
    alone = alone[0] @ alone[1].T
    assert np.allclose(found[:, :19], alone[:, :19], atol=0.02) and abs(found[3, 19] - alone[3, 19]) < 0.02


def test_sparse_groups_get_the_factors_of_full_ones():
    from roomrank.operators import als

    rng = np.random.default_rng(3)
    search, hotel = rng.integers(0, 150, 2000), rng.integers(0, 40, 2000)
    rating = rng.normal(size=2000)
    full, sparse = (als.fit_group(search, hotel, rating, (151, 41), 3, 20, 0.1, 1, dense=cells) for cells in (10**6, 0))
    assert np.allclose(full[0] @ full[1].T, sparse[0] @ sparse[1].T, atol=1e-8) and not full[0][150].any()
