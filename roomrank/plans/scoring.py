"""Jobs that score the feature view with the averaged partial linear model
and evaluate the scores: classes, confusion cells, error rates, ROC and AUC."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roomrank.operators import metrics as M
from roomrank.plans.common import averaged_linear_model, scored_feature_rows
from roomrank.session import default_store


def average_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the partial models into ``(feature, weight, trainers)`` and store it."""
    store = default_store(spark)
    return store.save(averaged_linear_model(spark, data_dir), "linear_model")


def classify_probabilities(spark: SparkSession, data_dir: str, threshold: float = 0.5, inclusive: bool = True) -> DataFrame:
    """Probability and class per feature-view row (threshold inclusive by default)."""
    scored = scored_feature_rows(spark, data_dir, threshold, inclusive)
    return scored.select("srch_id", "prop_id", "position", "probability", "predicted")


def accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.accuracy(scored_feature_rows(spark, data_dir))


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.confusion_matrix(scored_feature_rows(spark, data_dir))


def class_error(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.class_error(scored_feature_rows(spark, data_dir))


def misclassification_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.misclassification_rate(scored_feature_rows(spark, data_dir))


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.roc_curve(scored_feature_rows(spark, data_dir))


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.roc_auc(scored_feature_rows(spark, data_dir))


def approx_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.approx_roc_auc(scored_feature_rows(spark, data_dir))


def evaluate_fixed_linear_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy, confusion cells, class errors and AUC of the averaged model in one row."""
    store = default_store(spark)
    store.save(averaged_linear_model(spark, data_dir), "linear_model")
    scored = scored_feature_rows(spark, data_dir).select("actual", "predicted", "probability")
    return M.evaluation_summary(scored, M.roc_auc(scored))
