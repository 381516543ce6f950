"""Which hotels are booked more than their place in the result list explains."""

from __future__ import annotations

import logging
import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roomrank.catalogue import Catalogue, default_catalogue
from roomrank.operators.wide import WideLogit, fit_wide
from roomrank.plans.common import impressions
from roomrank.session import default_store

log = logging.getLogger(__name__)

_SCHEMA = "feature string, shown bigint, booked bigint, expected double, weight double"


def hotel_appeal(spark: SparkSession, data_dir: str, catalogue: Catalogue | None = None) -> DataFrame:
    """Shown, booked and expected bookings and the weight of every place, hotel, and hotel with visitors' country.

    One booking model has a feature for each of them. All weights but the
    intercept's have a penalty of 1, so a weight is how many more bookings
    there were than expected. The model is published as ``hotel_appeal``.
    Without both booked and unbooked rows there is no model and no row.
    """
    catalogue = catalogue or default_catalogue(spark)
    log_rows = impressions(spark, data_dir).where("random_bool = 0 and prop_id is not null")
    booked = F.coalesce((F.col("booking_bool") == 1).cast("long"), F.lit(0))
    rows = log_rows.groupBy("position", "prop_id", "visitor_location_country_id").agg(F.count("*").alias("n"), F.sum(booked).alias("k"))
    rows = default_store(spark).save(rows, "shown")
    place, hotel = F.concat(F.lit("position:"), "position"), F.concat(F.lit("hotel:"), "prop_id")
    names = F.array(F.lit("intercept"), place, hotel, F.concat(hotel, F.lit(",country:"), "visitor_location_country_id"))
    rows = rows.withColumn("names", names)
    total, hits = rows.agg(F.sum("n"), F.sum("k")).first()
    if not hits or hits == total:
        return spark.createDataFrame([], _SCHEMA)
    features = rows.select("n", "k", F.explode("names").alias("name")).groupBy("name").agg(F.sum("n").alias("shown"), F.sum("k").alias("booked"))
    features = default_store(spark).save(features.withColumn("feature", F.xxhash64("name")), "features")
    if features.select("feature").distinct().count() < features.count():
        raise RuntimeError("two features have the same 64-bit hash")
    entries = F.transform("names", lambda name: F.struct(F.xxhash64(name).alias("feature"), F.lit(1.0).alias("value")))
    free = F.col("name") == "intercept"
    start = features.select("feature", F.when(free, 0.0).otherwise(1.0).alias("penalty"), F.when(free, math.log(hits / (total - hits))).otherwise(0.0).alias("w"))
    data = WideLogit(rows.withColumn("features", entries), near="prop_id")
    try:
        fitted = fit_wide(data, start)
    finally:
        data.close()
    found = features.join(fitted, "feature").select(F.col("name").alias("feature"), "shown", "booked", (F.col("booked") + F.col("slope")).alias("expected"), "weight")
    store = catalogue.begin()
    found = store.save(found, "appeal")
    store.save(found.select("feature", "weight"), "model")
    log.info("published hotel_appeal, version %d", catalogue.publish("hotel_appeal", store))
    return found
