"""Ratings of new searches on the scale of all earlier ones."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roomrank import schema as S
from roomrank.catalogue import Catalogue, default_catalogue
from roomrank.operators.prepare import filter_known_hotels, weighted_rating
from roomrank.operators.scaling import column_moments, merge_moments, standardise
from roomrank.plans.common import impressions

log = logging.getLogger(__name__)

NAME = "rating_scale"
#: The rated hotel attributes and the names of their standardised values.
SCALED = {"prop_location_score2": "z_location", "prop_review_score": "z_review", "promotional_flag": "z_promotion", "prop_starrating": "z_stars"}


def rate_newest_month(spark: SparkSession, data_dir: str, catalogue: Catalogue | None = None) -> DataFrame:
    """The last month's offers, rated with means and deviations of the months before.

    Every earlier month is a load with moments of its own. Merged, they are
    published as ``rating_scale``, from which the new rows are rated: attributes
    without a value count as the mean. Without an earlier month ratings are NULL.
    """
    catalogue = catalogue or default_catalogue(spark)
    rows = filter_known_hotels(impressions(spark, data_dir)).withColumn("month", F.substring("date_time", 1, 7))
    newest = rows.agg(F.max("month")).first()[0]
    store = catalogue.begin()
    store.save(merge_moments(column_moments(rows.where(F.col("month") < newest), list(SCALED), by=["month"])), "moments")
    log.info("published %s, version %d", NAME, catalogue.publish(NAME, store))

    scaled = standardise(rows.where(F.col("month") == newest), catalogue.load(NAME, "moments"), list(SCALED))
    scaled = scaled.select("srch_id", "prop_id", *[F.col(c).alias(z) for c, z in SCALED.items()])
    return weighted_rating(scaled, weights=S.RATING_WEIGHTS)
