"""The GLM study: binomial GLM, stepwise AIC, ROC, confusion counts, lasso.

Fits read one narrow, cached model frame (label and predictors as doubles);
every Newton or proximal-Newton step is one aggregation over it, and only
the small coefficient and curvature summaries come back to the driver.
"""

from __future__ import annotations

import logging

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roomrank import schema as S
from roomrank.functions.columns import classify
from roomrank.operators import linear as L
from roomrank.operators import metrics as M
from roomrank.operators import prepare as P
from roomrank.operators import sampling as SA
from roomrank.operators.penalty import cross_validate_lasso
from roomrank.plans.common import glm_rows
from roomrank.session import ROWS_PER_TASK, default_store, read_table, spread
from roomrank.sources import text as TX

log = logging.getLogger(__name__)

ROW_KEYS = ("srch_id", "prop_id", "position")


def _frame(df: DataFrame, predictors) -> DataFrame:
    return spread(L.model_frame(df, S.LABEL, predictors)).persist(StorageLevel.MEMORY_AND_DISK)


def fit_glm_model(rows: DataFrame, predictors=tuple(S.GLM_PREDICTORS)) -> L.LogitFit:
    frame = _frame(rows, predictors)
    try:
        return L.fit_logits(frame, S.LABEL, [list(predictors)])[0]
    finally:
        frame.unpersist()


def fit_glm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maximum-likelihood coefficients of booking on the eight predictors."""
    fit = fit_glm_model(glm_rows(spark, data_dir))
    names = [S.INTERCEPT_TERM, *fit.terms]
    return spark.createDataFrame([(n, float(b)) for n, b in zip(names, fit.coef)], "term string, estimate double")


def glm_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coefficient table with standard errors, z and p values, deviances and AIC."""
    fit = fit_glm_model(glm_rows(spark, data_dir))
    return spark.createDataFrame(L.glm_summary_rows(fit), L.GLM_SUMMARY_SCHEMA)


def variable_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """|z| of each predictor's coefficient in the full fit."""
    fit = fit_glm_model(glm_rows(spark, data_dir))
    se = fit.std_errors()
    rows = [(t, float(abs(b / s))) for t, b, s in zip(fit.terms, fit.coef[1:], se[1:])]
    return spark.createDataFrame(rows, "predictor string, importance double")


def predict_glm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probability from the fitted GLM per row, class by a strict 0.5 threshold."""
    rows = glm_rows(spark, data_dir, keep=ROW_KEYS)
    fit = fit_glm_model(rows)
    prob = L.linear_probability(fit.coef, fit.terms)
    return rows.select(
        *ROW_KEYS,
        F.col(S.LABEL).alias("actual"),
        prob.alias("probability"),
        classify(prob, 0.5, inclusive=False).alias("predicted"),
    )


def stepwise_aic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backward elimination by AIC, one row per step."""
    frame = _frame(glm_rows(spark, data_dir), S.GLM_PREDICTORS)
    try:
        trace = L.stepwise_aic(frame, S.LABEL, S.GLM_PREDICTORS)
    finally:
        frame.unpersist()
    return spark.createDataFrame(trace, "step int, removed string, aic double, terms array<string>")


def _lasso(rows: DataFrame) -> tuple[L.LassoProblem, DataFrame]:
    frame = _frame(rows, S.LASSO_PREDICTORS)
    return L.LassoProblem(frame, S.LABEL, S.LASSO_PREDICTORS), frame


def lasso_path(spark: SparkSession, data_dir: str, steps: int = S.LASSO_PATH_STEPS) -> DataFrame:
    """L1-penalised fits over a falling lambda grid."""
    problem, frame = _lasso(glm_rows(spark, data_dir, S.LASSO_PREDICTORS))
    try:
        fits = problem.path(steps)
    finally:
        frame.unpersist()
    names = [S.INTERCEPT_TERM, *S.LASSO_PREDICTORS]
    rows = []
    for step, fit in enumerate(fits, start=1):
        nonzero = int(sum(1 for b in fit.coef[1:] if b != 0.0))
        ratio = problem.dev_ratio(fit.loglik)
        rows += [(step, n, float(fit.lam), float(b), nonzero, float(ratio)) for n, b in zip(names, fit.coef)]
    return spark.createDataFrame(rows, "step int, term string, lambda double, coefficient double, nonzero int, dev_ratio double")


def lasso_coefficients(spark: SparkSession, data_dir: str, lam: float = S.LASSO_LAMBDA_COEF) -> DataFrame:
    """Coefficients of the L1-penalised fit at exactly ``lam``."""
    problem, frame = _lasso(glm_rows(spark, data_dir, S.LASSO_PREDICTORS))
    try:
        fit = problem.fit(lam)
    finally:
        frame.unpersist()
    names = [S.INTERCEPT_TERM, *S.LASSO_PREDICTORS]
    return spark.createDataFrame([(n, float(b)) for n, b in zip(names, fit.coef)], "term string, coefficient double")


def lasso_classify(spark: SparkSession, data_dir: str, lam: float = S.LASSO_LAMBDA_CLASSIFY) -> DataFrame:
    """Confusion counts of the classes from the L1-penalised fit at ``lam``."""
    rows = glm_rows(spark, data_dir, S.LASSO_PREDICTORS)
    problem, frame = _lasso(rows)
    try:
        fit = problem.fit(lam)
        prob = L.linear_probability(fit.coef, S.LASSO_PREDICTORS)
        scored = frame.select(
            F.col(S.LABEL).cast("int").alias("actual"), classify(prob, 0.5, inclusive=False).alias("predicted")
        )
        return spark.createDataFrame(M.confusion_matrix(scored).collect(), "predicted int, actual int, n bigint")
    finally:
        frame.unpersist()


def choose_lasso_penalty(spark: SparkSession, data_dir: str, folds: int = 10, seed: int = S.SEED) -> DataFrame:
    """Held-out deviance of each penalty of the L1-penalised booking model, over random folds of equal size."""
    # Stored, as the split looks at the key many times for each row.
    keyed = default_store(spark).save(SA.shuffle_key(glm_rows(spark, data_dir, S.LASSO_PREDICTORS), seed), "keyed")
    dealt = SA.split_by_rank(keyed, "rnd", lambda n: [n // folds + (k < n % folds) for k in range(folds)], [str(k) for k in range(folds)])
    numbers = [F.col(c).cast("double").alias(c) for c in (S.LABEL, *S.LASSO_PREDICTORS)]
    tasks = max(spark.sparkContext.defaultParallelism, -(-keyed.count() // ROWS_PER_TASK))
    rows = dealt.select(F.col("split").cast("int").alias("fold"), *numbers).repartition(tasks).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        found = cross_validate_lasso(rows, S.LABEL, S.LASSO_PREDICTORS, S.LASSO_PATH_STEPS, S.LASSO_PATH_MIN_RATIO)
    finally:
        rows.unpersist()
    return spark.createDataFrame(found, "step int, lambda double, deviance double, se double, is_min boolean, is_1se boolean")


def split_sampled(spark: SparkSession, data_dir: str, seed: int = S.SEED) -> DataFrame:
    """floor(0.8n) rows for training, then floor(0.2n) of the rest for testing."""
    rows = glm_rows(spark, data_dir)
    keyed = default_store(spark).save(SA.shuffle_key(rows, seed), "glm_keyed")
    return SA.split_by_rank(keyed, "rnd", SA.sampled_sizes, ["train", "test"], rest_label="unused").drop("rnd")


# --------------------------------------------------------------------------
# The study's input: exported feature files as text lines
# --------------------------------------------------------------------------


def feature_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    lines = read_table(spark, data_dir, "csv_lines")
    return lines.where(F.col("file").startswith("landing/features/"))


def load_feature_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed 19-column feature rows; bad lines quarantined and stored."""
    store = default_store(spark)
    good, bad = TX.parse_feature_lines(feature_lines(spark, data_dir))
    store.save(bad, "feature_quarantine")
    return good


def sentinel_to_null(spark: SparkSession, data_dir: str) -> DataFrame:
    return TX.sentinel_to_null(feature_lines(spark, data_dir))


def cast_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    return TX.cast_feature_fields(feature_lines(spark, data_dir))


def prepare_glm_input(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 9-column GLM input from the feature files, review and location imputed."""
    good, _ = TX.parse_feature_lines(feature_lines(spark, data_dir))
    return P.glm_input(good, S.GLM_PREDICTORS, keep=("file", "line_no"))


def design_matrix(spark: SparkSession, data_dir: str, cols=tuple(S.LASSO_PREDICTORS)) -> DataFrame:
    """Label and predictor array per row; rows with a NULL are dropped."""
    rows = prepare_glm_input(spark, data_dir)
    used = [S.LABEL, *cols]
    return rows.na.drop(subset=used).select(
        "file",
        "line_no",
        F.col(S.LABEL).cast("double").alias("label"),
        F.array(*[F.col(c).cast("double") for c in cols]).alias("x"),
    )


def glm_study(spark: SparkSession, data_dir: str, seed: int = S.SEED) -> DataFrame:
    """From the exported feature files to GLM, stepwise, ROC, confusion and lasso results.

    The fit uses the sampled training rows, predictions the test rows. The
    result is a long table ``(section, name, value)`` of the study's numbers;
    the detailed tables are stored.
    """
    store = default_store(spark)
    rows = prepare_glm_input(spark, data_dir)
    frame_all = L.model_frame(rows, S.LABEL, S.GLM_PREDICTORS)
    keyed = store.save(SA.shuffle_key(frame_all, seed), "glm_keyed")
    n = keyed.count()
    train_n, test_n = SA.sampled_sizes(n)
    split = store.save(SA.split_by_rank(keyed, "rnd", [train_n, test_n], ["train", "test"], rest_label="unused"), "glm_split")
    train = spread(split.where(F.col("split") == "train").drop("split", "rnd")).persist(StorageLevel.MEMORY_AND_DISK)
    test = split.where(F.col("split") == "test").drop("split", "rnd")
    try:
        fit = L.fit_logits(train, S.LABEL, [S.GLM_PREDICTORS])[0]
        summary = store.save(spark.createDataFrame(L.glm_summary_rows(fit), L.GLM_SUMMARY_SCHEMA), "glm_summary")
        trace = L.stepwise_aic(train, S.LABEL, S.GLM_PREDICTORS)
        store.save(spark.createDataFrame(trace, "step int, removed string, aic double, terms array<string>"), "stepwise")
        train_scored = train.select(
            F.col(S.LABEL).cast("int").alias("actual"), L.linear_probability(fit.coef, fit.terms).alias("probability")
        )
        auc = M.roc_auc(train_scored).first()
        prob = L.linear_probability(fit.coef, fit.terms)
        test_scored = test.select(F.col(S.LABEL).cast("int").alias("actual"), classify(prob, 0.5, inclusive=False).alias("predicted"))
        glm_cells = M.confusion_counts(test_scored).first()
        lasso = L.LassoProblem(train, S.LABEL, S.LASSO_PREDICTORS)
        path = lasso.path(S.LASSO_PATH_STEPS)
        at_coef = lasso.fit(S.LASSO_LAMBDA_COEF)
        lfit = lasso.fit(S.LASSO_LAMBDA_CLASSIFY)
        lprob = L.linear_probability(lfit.coef, S.LASSO_PREDICTORS)
        lasso_scored = test.select(F.col(S.LABEL).cast("int").alias("actual"), classify(lprob, 0.5, inclusive=False).alias("predicted"))
        lasso_cells = M.confusion_counts(lasso_scored).first()
    finally:
        train.unpersist()
    out = [("split", "train", float(train_n)), ("split", "test", float(test_n))]
    out += [("glm", r["term"], r["estimate"]) for r in summary.collect()]
    out += [("glm", "aic", fit.aic), ("roc", "auc_train", auc["auc"])]
    out += [("stepwise", f"step{s}:{rem}", a) for s, rem, a, _ in trace]
    for prefix, cells in (("glm_test", glm_cells), ("lasso_test", lasso_cells)):
        out += [(prefix, k, float(cells[k])) for k in ("tn", "fp", "fn", "tp")]
        out.append((prefix, "error", (cells["fp"] + cells["fn"]) / cells["n"] if cells["n"] else None))
    terms = [S.INTERCEPT_TERM, *S.LASSO_PREDICTORS]
    out += [("lasso", name, float(b)) for name, b in zip(terms, lfit.coef)]
    out += [("lasso_coefficients", name, float(b)) for name, b in zip(terms, at_coef.coef)]
    out += [("lasso_path", f"{step}:{name}", float(b)) for step, f in enumerate(path, start=1) for name, b in zip(["lambda", *terms], [f.lam, *f.coef])]
    out += [("importance", r["term"], abs(r["z_value"])) for r in summary.collect() if r["term"] != S.INTERCEPT_TERM and r["z_value"] is not None]
    return spark.createDataFrame(out, "section string, name string, value double")
