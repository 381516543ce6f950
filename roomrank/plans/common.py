"""Inputs shared by the jobs: the log, its feature view, scored rows and models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roomrank import schema as S
from roomrank.operators import factors as FX
from roomrank.operators import linear as L
from roomrank.operators import prepare as P
from roomrank.operators import stats as ST
from roomrank.session import read_table


def impressions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "impressions")


def averaged_linear_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean weight per feature over the partial models of ``trainer_weights``."""
    return ST.average_weights(read_table(spark, data_dir, "trainer_weights"))


def scored_feature_rows(spark: SparkSession, data_dir: str, threshold: float = 0.5, inclusive: bool = True) -> DataFrame:
    """Feature-view rows scored by the averaged partial model.

    Columns: srch_id, prop_id, position, date_time, actual, margin,
    probability, predicted, plus the 19 view columns.
    """
    weights = L.model_weights(averaged_linear_model(spark, data_dir), len(S.FEATURE_COLUMNS))
    rows = impressions(spark, data_dir).where(F.col("random_bool") == 0).select(
        "srch_id", "prop_id", "position", "date_time", *S.FEATURE_VIEW_COLUMNS
    )
    return L.score_dense(rows, weights, S.FEATURE_COLUMNS, threshold, inclusive).withColumn(
        "actual", F.col(S.LABEL)
    )


def rating_rows(spark: SparkSession, data_dir: str, star_weight: float = 1.0) -> DataFrame:
    return P.ratings(impressions(spark, data_dir), star_weight)


def trainer_factor_model(spark: SparkSession, data_dir: str, mu: float = S.FACTOR_MU) -> FX.FactorModel:
    """The factor model averaged over the per-trainer partial models."""
    return FX.average_factor_model(
        read_table(spark, data_dir, "trainer_user_factors"),
        read_table(spark, data_dir, "trainer_item_factors"),
        mu,
    )


def glm_rows(spark: SparkSession, data_dir: str, predictors=tuple(S.GLM_PREDICTORS), keep=()) -> DataFrame:
    """The GLM study's rows from the log's feature view."""
    view = impressions(spark, data_dir).where(F.col("random_bool") == 0)
    return P.glm_input(view, predictors, keep)
