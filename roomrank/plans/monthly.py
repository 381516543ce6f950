"""Retrain the booking model every month and measure it on the month that follows."""

from __future__ import annotations

import logging

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roomrank.catalogue import Catalogue, default_catalogue
from roomrank.functions.columns import sigmoid
from roomrank.operators.metrics import roc_auc_by
from roomrank.operators.monthly import PeriodModel, fit_periods
from roomrank.plans.common import impressions
from roomrank.session import spread

log = logging.getLogger(__name__)

NAME = "monthly_booking_model"
PREDICTORS = (
    "srch_booking_window", "srch_children_count", "srch_length_of_stay", "srch_room_count",
    "prop_starrating", "prop_review_score", "promotional_flag", "prop_location_score2",
)
_MODEL = "month string, train_rows bigint, intercept double, terms array<struct<name: string, mean: double, deviation: double, coefficient: double>>"


def publish_model(spark: SparkSession, catalogue: Catalogue, model: PeriodModel) -> int:
    """Store coefficients with the means and deviations they belong to, as one new version."""
    coef = [None] * (len(PREDICTORS) + 1) if model.coef is None else [float(c) for c in model.coef]
    terms = list(zip(PREDICTORS, map(float, model.scaling.mean), map(float, model.scaling.deviation), coef[1:]))
    store = catalogue.begin()
    store.save(spark.createDataFrame([(model.period, model.rows, coef[0], terms)], _MODEL), "model")
    return catalogue.publish(NAME, store)


def score_months(rows: DataFrame, models: DataFrame) -> DataFrame:
    """Add ``train_rows`` and ``probability`` to rows whose month has a model; no probability where it has no coefficients."""
    margin = F.col("intercept")
    for k, name in enumerate(PREDICTORS):
        term = F.get("terms", F.lit(k))
        off = F.coalesce(F.col(name).cast("double"), term["mean"]) - term["mean"]
        margin = margin + F.when(term["deviation"] > 0, off / term["deviation"]).otherwise(0.0) * term["coefficient"]
    return rows.join(F.broadcast(models), "month").withColumn("probability", sigmoid(margin)).drop("terms", "intercept")  # a row a month


def retrain_monthly(spark: SparkSession, data_dir: str, catalogue: Catalogue | None = None) -> DataFrame:
    """Per month but the first: rows, bookings, expected bookings, log loss and AUC of the model of all earlier months.

    Each month's model is published as a version of ``monthly_booking_model``,
    and the month is scored by what then is the newest version.
    """
    catalogue = catalogue or default_catalogue(spark)
    month, booked = F.substring("date_time", 1, 7).alias("month"), F.coalesce((F.col("booking_bool") == 1).cast("int"), F.lit(0)).alias("booked")
    numbers = [F.col(c).cast("double").alias(c) for c in PREDICTORS]
    rows = spread(impressions(spark, data_dir).where("random_bool = 0").select(month, booked, *numbers)).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        models = None
        for model in fit_periods(rows, "month", "booked", PREDICTORS):
            version = publish_model(spark, catalogue, model)
            newest = catalogue.load(NAME, "model")
            log.info("version %d of %s is for %s", version, NAME, model.period)
            models = newest if models is None else models.unionByName(newest)
        if models is None:
            return spark.createDataFrame([], "month string, train_rows bigint, scored_rows bigint, booked bigint, expected double, log_loss double, auc double")
        scored = score_months(rows, models)
        chance = F.when(F.col("booked") == 1, F.col("probability")).otherwise(1 - F.col("probability"))
        report = scored.groupBy("month").agg(
            F.first("train_rows").alias("train_rows"), F.count("*").alias("scored_rows"), F.sum("booked").alias("booked"),
            F.sum("probability").alias("expected"), F.avg(-F.log(chance)).alias("log_loss"),
        )
        report = report.join(roc_auc_by(scored, "month", actual="booked"), "month", "left")
        store = catalogue.begin()
        report = store.save(report, "report")
        catalogue.publish(f"{NAME}_report", store)
        return report
    finally:
        rows.unpersist()
