"""How well lists of hotels are ordered, what is known of a hotel beforehand,
and answers for searches that no factor model knows.

An item is a hotel that a search showed; repeated log rows of the same search
and hotel count as one item.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roomrank import schema as S
from roomrank.operators import linear as L
from roomrank.plans.common import averaged_linear_model, impressions
from roomrank.session import TableStore, default_store, read_table, split_by

log = logging.getLogger(__name__)

#: Places of a result list that count for its gain.
LIST_PLACES = 38


def evaluate_search_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean normalised discounted gain of the shown order and of the averaged model's order.

    A booked hotel has grade 5, a clicked one 1. Searches without either are
    left out. Random and sorted lists are reported apart.
    """
    weights = L.model_weights(averaged_linear_model(spark, data_dir), len(S.FEATURE_COLUMNS))
    score = F.round(F.coalesce(L.dense_margin(weights), F.lit(0.0)), 9)
    grade = F.when(F.col("booking_bool") == 1, 5).when(F.col("click_bool") == 1, 1).otherwise(0)
    items = impressions(spark, data_dir).where("prop_id is not null").groupBy("srch_id", "prop_id").agg(
        F.min("position").alias("position"), F.max(score).alias("score"), F.max(grade).alias("grade"), F.max("random_bool").alias("random_bool")
    )
    orders = {
        "shown": [F.asc_nulls_last("position"), F.col("prop_id")],
        "model": [F.desc("score"), F.col("prop_id")],
        "best": [F.desc("grade")],
    }
    search = Window.partitionBy("srch_id")
    placed = items.select("srch_id", "random_bool", "grade", *[F.row_number().over(search.orderBy(*by)).alias(name) for name, by in orders.items()])

    def gain(name: str):
        part = (F.pow(F.lit(2.0), F.col("grade")) - 1) / F.log2(F.col(name) + 1)
        return F.sum(F.when(F.col(name) <= LIST_PLACES, part).otherwise(0.0)).alias(name)

    searches = placed.groupBy("srch_id").agg(F.max("random_bool").alias("random_bool"), *map(gain, orders)).where("best > 0")
    long = searches.select("random_bool", "best", F.explode(F.create_map(F.lit("shown"), F.col("shown"), F.lit("model"), F.col("model"))).alias("ordering", "gain"))
    return long.groupBy("ordering", "random_bool").agg(F.count("*").alias("searches"), F.avg(F.col("gain") / F.col("best")).alias("ndcg"))


def hotel_history_features(spark: SparkSession, data_dir: str, store: TableStore | None = None) -> DataFrame:
    """Each shown hotel's showings, clicks and bookings before that search; stored as ``hotel_history``.

    Earlier days count by their totals, the same day by its single showings.
    A hotel that is shown everywhere so has no more rows in one group than a
    day has searches.
    """
    shown = impressions(spark, data_dir)
    size = shown.count()
    shown = shown.where("prop_id is not null").select("srch_id", "prop_id", "date_time", "click_bool", "booking_bool")
    showings = split_by(shown, "srch_id", "prop_id", rows=size).groupBy("srch_id", "prop_id").agg(
        F.min("date_time").alias("date_time"),
        F.coalesce(F.max((F.col("click_bool") == 1).cast("int")), F.lit(0)).alias("clicked"),
        F.coalesce(F.max((F.col("booking_bool") == 1).cast("int")), F.lit(0)).alias("booked"),
    ).withColumns({"shown": F.lit(1), "day": F.substring("date_time", 1, 10)})
    counts, day = ["shown", "clicked", "booked"], ["prop_id", "day"]

    totals = showings.where("day is not null").groupBy(*day).agg(*[F.sum(c).alias(c) for c in counts])
    earlier = Window.partitionBy("prop_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = totals.select(*day, *[F.sum(c).over(earlier).alias(f"{c}_days") for c in counts])

    until, same = Window.partitionBy(*day).orderBy("date_time"), Window.partitionBy(*day, "date_time")  # both with all of the same second
    today = split_by(showings, *day, rows=size).select(
        "srch_id", "date_time", *day, *[(F.sum(c).over(until) - F.sum(c).over(same)).alias(f"{c}_today") for c in counts]
    )
    priors = [(F.coalesce(f"{c}_days", F.lit(0)) + F.col(f"{c}_today")).alias(f"prior_{c}") for c in counts]
    features = today.join(days, day, "left").select("srch_id", "prop_id", "date_time", *priors)
    store = store or default_store(spark)
    log.info("hotel_history is stored under %s", store.root)
    return store.save(features.withColumn("booking_rate", F.try_divide("prior_booked", "prior_shown")), "hotel_history")


def recommend_cold_requests(spark: SparkSession, data_dir: str, default_k: int = S.DEFAULT_TOP_K) -> DataFrame:
    """Answer requests of searches without factors by the most booked unseen hotels of their destinations.

    Each destination's hotels are ranked once. A search that saw s hotels
    finds its k best among the first k + s of each of its destinations.
    """
    requests = read_table(spark, data_dir, "rec_requests").select("request_id", "srch_id", F.coalesce("k", F.lit(default_k)).alias("k"))
    known = read_table(spark, data_dir, "trainer_user_factors").select("srch_id")
    cold = requests.where("k > 0").join(known, "srch_id", "left_anti")
    rows = impressions(spark, data_dir).select("srch_id", "prop_id", "srch_destination_id", "click_bool", "booking_bool")

    outcome = [F.max(F.coalesce((F.col(c) == 1).cast("long"), F.lit(0))).alias(c) for c in ("booking_bool", "click_bool")]
    per_search = rows.where("prop_id is not null").withColumn("known", F.col("srch_id").isNotNull()).groupBy("prop_id", "srch_id", "known").agg(*outcome)
    hotels = per_search.groupBy("prop_id").agg(*[F.sum(F.when(F.col("known"), F.col(c)).otherwise(0)).alias(c) for c in ("booking_bool", "click_bool")])
    hotel = F.struct((-F.col("booking_bool")).alias("booked"), (-F.col("click_bool")).alias("clicked"), "prop_id")  # ascending: best first
    places = rows.where("prop_id is not null and srch_destination_id is not null").select("srch_destination_id", "prop_id").distinct()
    ranked = places.join(hotels, "prop_id").groupBy("srch_destination_id").agg(F.sort_array(F.collect_list(hotel)).alias("hotels"))

    searches = rows.join(cold.select("srch_id").distinct(), "srch_id", "left_semi").groupBy("srch_id").agg(
        F.collect_set("prop_id").alias("seen"), F.collect_set("srch_destination_id").alias("destinations")
    )
    asked = cold.join(searches, "srch_id", "left")
    wanted = asked.where("seen is not null").groupBy("srch_id").agg(F.max("k").alias("most"), F.first("seen").alias("seen"), F.first("destinations").alias("destinations"))
    near = wanted.withColumn("srch_destination_id", F.explode("destinations")).join(ranked, "srch_destination_id")
    unseen = F.filter(F.slice("hotels", F.lit(1), F.col("most") + F.size("seen")), lambda h: ~F.array_contains("seen", h["prop_id"]))
    best = near.select("srch_id", unseen.alias("hotels")).groupBy("srch_id").agg(F.sort_array(F.array_distinct(F.flatten(F.collect_list("hotels")))).alias("hotels"))
    answers = asked.where("seen is not null").select("request_id", "srch_id", "k").join(best, "srch_id")

    # Searches that are not in the log may get any hotel: one list, as long as the longest request.
    unlogged = asked.where("seen is null").select("request_id", "srch_id", "k")
    most = unlogged.agg(F.max("k")).first()[0] or 0
    top = hotels.orderBy(F.desc("booking_bool"), F.desc("click_bool"), "prop_id").limit(most).agg(F.sort_array(F.collect_list(hotel)).alias("hotels"))
    answers = answers.select("request_id", "srch_id", "k", "hotels").unionByName(unlogged.join(F.broadcast(top)))
    listed = answers.select("request_id", "srch_id", F.posexplode(F.slice("hotels", F.lit(1), F.col("k"))).alias("place", "hotel"))
    return listed.select(
        "request_id", "srch_id", (F.col("place") + 1).alias("rank"), "hotel.prop_id", (-F.col("hotel.booked")).alias("booked"), (-F.col("hotel.clicked")).alias("clicked")
    )
