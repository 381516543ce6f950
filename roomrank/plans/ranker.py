"""Order the hotels of a search by a model that learned from pairs of hotels in one list."""

from __future__ import annotations

import logging

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roomrank import schema as S
from roomrank.catalogue import Catalogue, default_catalogue
from roomrank.operators import linear as L
from roomrank.operators import sampling as SA
from roomrank.plans.common import impressions
from roomrank.session import spread

log = logging.getLogger(__name__)

#: What a hotel is judged by; none of it tells where it was shown or what came of it.
_TRAITS = {
    "stars": "prop_starrating", "reviews": "prop_review_score", "brand": "prop_brand_bool", "location": "prop_location_score1",
    "attraction": "prop_location_score2", "usual_price": "prop_log_historical_price", "promotion": "promotional_flag",
    "price": "ln(1 + greatest(price_usd, 0D))",
}


def ranking_items(log_rows: DataFrame) -> DataFrame:
    """One item per search and hotel: its traits, place and whether it was booked. Missing traits count as 0."""
    booked = F.max(F.coalesce((F.col("booking_bool") == 1).cast("int"), F.lit(0))).alias("booked")
    traits = [F.coalesce(F.max(F.expr(text).cast("double")), F.lit(0.0)).alias(name) for name, text in _TRAITS.items()]
    return log_rows.where("prop_id is not null").groupBy("srch_id", "prop_id").agg(*traits, F.min("position").alias("position"), booked)


def fit_ranking(items: DataFrame) -> DataFrame:
    """(feature, weight) that put booked hotels above the others of their lists.

    Each booked hotel meets every unbooked one of its search, and a logistic
    model tells from the difference of their traits which is which. Half of
    the pairs, drawn by hash, are turned round, so that both classes occur.
    """
    traits = list(_TRAITS)
    other = items.where("booked = 0").select("srch_id", F.col("prop_id").alias("other"), *[F.col(c).alias(f"other_{c}") for c in traits])
    pairs = items.where("booked = 1").join(other, "srch_id")
    side = F.pmod(F.xxhash64("srch_id", "prop_id", "other"), F.lit(2)) * 2 - 1
    pairs = pairs.select(((side + 1) / 2).alias("first"), *[((F.col(c) - F.col(f"other_{c}")) * side).alias(c) for c in traits])
    pairs = spread(pairs).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        fit = L.fit_logits(pairs, "first", [traits])[0]
    finally:
        pairs.unpersist()
    return items.sparkSession.createDataFrame(list(zip(traits, map(float, fit.coef[1:]))), "feature string, weight double")


def pairs_in_order(items: DataFrame, order: str) -> DataFrame:
    """(ordering, searches, share): mean share of pairs whose booked hotel comes first by ``order``, which has no ties."""
    search = Window.partitionBy("srch_id").orderBy(order)
    below = F.sum(1 - F.col("booked")).over(search.rowsBetween(1, Window.unboundedFollowing))
    placed = items.select("srch_id", "booked", F.when(F.col("booked") == 1, F.coalesce(below, F.lit(0))).alias("below"))
    searches = placed.groupBy("srch_id").agg(F.sum("below").alias("right"), (F.sum("booked") * F.sum(1 - F.col("booked"))).alias("pairs")).where("pairs > 0")
    return searches.agg(F.lit(order).alias("ordering"), F.count("*").alias("searches"), F.avg(F.col("right") / F.col("pairs")).alias("share"))


def search_ranker(spark: SparkSession, data_dir: str, seed: int = S.SEED, catalogue: Catalogue | None = None) -> DataFrame:
    """Hotels of every held-out search, likeliest booking first: (srch_id, prop_id, score, rank, booked).

    Whole searches are drawn for training. Model, answers and their quality,
    beside that of the order shown, are published as ``search_ranker``.
    """
    catalogue = catalogue or default_catalogue(spark)
    store = catalogue.begin()
    items = store.save(ranking_items(impressions(spark, data_dir)), "items")
    searches = SA.shuffle_key(items.select("srch_id").distinct(), seed, key=["srch_id"])
    split = store.save(SA.split_by_rank(searches, "rnd", lambda n: SA.train_test_sizes(n, S.TRAIN_SHARE), ["train", "test"]), "split")
    model = store.save(fit_ranking(items.join(split.where("split = 'train'"), "srch_id", "left_semi")), "model")
    weights = {row["feature"]: row["weight"] for row in model.collect()}  # one for each trait
    score = sum((F.col(c) * F.lit(w) for c, w in weights.items()), F.lit(0.0))
    best_first, shown = Window.partitionBy("srch_id").orderBy(F.desc("score"), "prop_id"), Window.partitionBy("srch_id").orderBy(F.asc_nulls_last("position"), "prop_id")
    test = items.join(split.where("split = 'test'"), "srch_id", "left_semi").withColumn("score", score)
    ranked = store.save(test.select("srch_id", "prop_id", "score", F.row_number().over(best_first).alias("rank"), "booked", F.row_number().over(shown).alias("shown")), "ranking")
    quality = store.save(pairs_in_order(ranked, "rank").unionByName(pairs_in_order(ranked, "shown")), "quality")
    log.info("pairs in order: %s", [row.asDict() for row in quality.collect()])
    catalogue.publish("search_ranker", store)
    return ranked.drop("shown")
