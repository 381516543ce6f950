"""Whether a shown hotel's price is a bargain, against its list and its own past."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roomrank.catalogue import Catalogue, default_catalogue
from roomrank.plans.common import impressions

log = logging.getLogger(__name__)


def price_bargains(spark: SparkSession, data_dir: str, catalogue: Catalogue | None = None) -> DataFrame:
    """Each offer's price beside those of its list and the hotel's earlier ones; published as ``price_bargains``.

    Rows of one search and hotel are one offer. Earlier prices are summed up
    over days, then over the seconds of a day, so that even a hotel that is
    offered everywhere never has more rows in one group than a day has seconds.
    """
    catalogue = catalogue or default_catalogue(spark)
    offers = impressions(spark, data_dir).where("prop_id is not null and price_usd > 0").groupBy("srch_id", "prop_id").agg(
        F.min("price_usd").alias("price"), F.min("date_time").alias("date_time")
    )
    search = Window.partitionBy("srch_id")
    listed = offers.select(
        "srch_id", "prop_id", "price", "date_time", F.count("*").over(search).alias("hotels"),
        F.rank().over(search.orderBy("price")).alias("price_rank"), (F.col("price") / F.median("price").over(search)).alias("list_ratio"),
    )
    moments = offers.groupBy("prop_id", F.substring("date_time", 1, 10).alias("day"), "date_time").agg(F.count("*").alias("n"), F.sum(F.log("price")).alias("logs"))

    def before(rows: DataFrame, group: list[str], order: str, suffix: str) -> DataFrame:
        earlier = Window.partitionBy(*group).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
        return rows.select(*group, order, *[F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias(c + suffix) for c in ("n", "logs")])

    days = before(moments.groupBy("prop_id", "day").agg(F.sum("n").alias("n"), F.sum("logs").alias("logs")), ["prop_id"], "day", "_days")
    past = before(moments, ["prop_id", "day"], "date_time", "_today").join(days, ["prop_id", "day"])
    past = past.select("prop_id", "date_time", (F.col("n_days") + F.col("n_today")).alias("prior_offers"), (F.col("logs_days") + F.col("logs_today")).alias("logs"))
    usual = F.exp(F.try_divide("logs", "prior_offers"))
    found = listed.join(past, ["prop_id", "date_time"]).select(
        "srch_id", "prop_id", "price", "hotels", "price_rank", "list_ratio", "prior_offers", (F.col("price") / usual).alias("usual_ratio")
    )
    store = catalogue.begin()
    found = store.save(found, "offers")
    log.info("published price_bargains, version %d", catalogue.publish("price_bargains", store))
    return found
