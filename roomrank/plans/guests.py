"""What guests think of hotels: recommendations, and predictions for guests who came later.

Of a guest's ratings of one hotel only the latest counts. Factor models have
guests in the place of searches.
"""

from __future__ import annotations

import logging

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roomrank import schema as S
from roomrank.catalogue import Catalogue, default_catalogue
from roomrank.operators import factors as FX
from roomrank.operators.sampling import assign_row_ids
from roomrank.session import TableStore, read_table

log = logging.getLogger(__name__)

#: Sweeps of a fit, and shares of ratings held out and of guests that count as new.
SWEEPS, HELD_OUT, NEW_GUESTS = 15, 5, 5
#: How strongly a new guest's bias and factors are drawn to 0, in ratings.
BIAS_PENALTY, FACTOR_PENALTY = 1.0, 1.0


def counted_ratings(ratings: DataFrame) -> DataFrame:
    """(guest_id, prop_id, rating, rated_at, rating_id): each guest's latest rating of each hotel."""
    last = F.max(F.struct("rated_at", "rating_id", "rating")).alias("last")
    known = ratings.where("prop_id is not null and rating is not null")
    return known.groupBy("guest_id", "prop_id").agg(last).select("guest_id", "prop_id", "last.rating", "last.rated_at", "last.rating_id")


def split_latest(ratings: DataFrame, one_in: int) -> DataFrame:
    """Add ``held_out``: true for the latest floor(n / one_in) of a guest's n ratings."""
    guest = Window.partitionBy("guest_id")
    place = F.row_number().over(guest.orderBy(F.desc("rated_at"), F.desc("rating_id")))
    return ratings.withColumn("held_out", place <= F.floor(F.count("*").over(guest) / one_in))


def _fit(ratings: DataFrame, store: TableStore) -> FX.FactorModel:
    """Fit a model on (guest_id, prop_id, rating) and store its guest and hotel rows and its mean."""
    model = FX.train_factors(ratings.select(F.col("guest_id").alias("srch_id"), "prop_id", "rating"), iterations=SWEEPS)
    store.save(model.users.withColumnRenamed("srch_id", "guest_id"), "guests")
    store.save(model.items, "hotels")
    store.save(ratings.sparkSession.createDataFrame([(model.mu, model.rank)], "mu double, rank int"), "model")
    return load_guest_model(store)


def load_guest_model(store: TableStore) -> FX.FactorModel:
    mu, rank = store.load("model").first()
    return FX.FactorModel(store.load("guests").withColumnRenamed("guest_id", "srch_id"), store.load("hotels"), mu, rank)


def guest_recommender(spark: SparkSession, data_dir: str, k: int = S.DEFAULT_TOP_K, catalogue: Catalogue | None = None) -> DataFrame:
    """The k best hotels that each guest has not rated in training: (guest_id, rank, prop_id, predicted).

    The latest fifth of every guest's ratings is held out; the errors on it, of
    the factors and of the biases alone, are stored beside the model. All
    tables are published together as ``guest_recommender``.
    """
    catalogue = catalogue or default_catalogue(spark)
    store = catalogue.begin()
    split = store.save(split_latest(counted_ratings(read_table(spark, data_dir, "guest_ratings")), HELD_OUT), "ratings")
    train = split.where("not held_out")
    model = _fit(train, store)
    scored = FX.predict_ratings(split.where("held_out").select(F.col("guest_id").alias("srch_id"), "prop_id", "rating"), model)
    biases = F.lit(model.mu) + F.coalesce("Bu", F.lit(0.0)) + F.coalesce("Bi", F.lit(0.0))
    off = scored.select(F.explode(F.create_map(F.lit("factors"), F.col("predicted") - F.col("rating"), F.lit("biases"), biases - F.col("rating"))).alias("model", "off"))
    errors = store.save(off.groupBy("model").agg(F.count("*").alias("n"), F.avg(F.abs("off")).alias("mae"), F.sqrt(F.avg(F.col("off") ** 2)).alias("rmse")), "errors")
    log.info("held-out errors: %s", [row.asDict() for row in errors.collect()])
    seen = train.groupBy(F.col("guest_id").alias("srch_id")).agg(F.collect_set("prop_id").alias("seen"))
    guests = model.users.select("srch_id", F.col("factors").alias("Pu"), F.col("bias").alias("Bu")).join(seen, "srch_id", "left")
    best = FX.best_unseen(guests.withColumn("k", F.lit(k)), model, "k").withColumnRenamed("srch_id", "guest_id")
    best = store.save(best, "recommendations")
    catalogue.publish("guest_recommender", store)
    return best


def _solve_guests(rank: int):
    """A ridge solution for the bias and factors of each guest from their known ratings."""

    def run(frame: pd.DataFrame) -> pd.DataFrame:
        known = np.zeros((len(frame), rank + 1))
        known[:, 0] = 1
        for row, factors in enumerate(frame["factors"]):
            if factors is not None:
                known[row, 1 : len(factors) + 1] = factors
        ridge = np.diag([BIAS_PENALTY] + [FACTOR_PENALTY] * rank)
        found = np.linalg.solve(known.T @ known + ridge, known.T @ frame["rest"].to_numpy())
        return pd.DataFrame({"guest_id": frame["guest_id"].iloc[:1], "factors": [found[1:].tolist()], "bias": found[:1]})

    return run


def fold_in(known: DataFrame, model: FX.FactorModel) -> DataFrame:
    """(guest_id, factors, bias) of guests the model has not seen, from (guest_id, prop_id, rating).

    The model stays as it is. Hotels that it lacks count with the mean rating.
    """
    hotels = model.items.select("prop_id", "factors", F.coalesce("bias", F.lit(0.0)).alias("Bi"))
    hotels = F.broadcast(hotels) if FX.catalogue_size(model) <= FX.FACTOR_BROADCAST_ROWS else hotels
    rest = F.col("rating") - F.lit(model.mu) - F.coalesce("Bi", F.lit(0.0))
    rows = known.join(hotels, "prop_id", "left").select("guest_id", "factors", rest.alias("rest"))
    return rows.groupBy("guest_id").applyInPandas(_solve_guests(model.rank), "guest_id long, factors array<double>, bias double")


def predict_new_guests(spark: SparkSession, data_dir: str, catalogue: Catalogue | None = None) -> DataFrame:
    """Predicted beside actual ratings of the guests who came last: (guest_id, prop_id, rating, predicted).

    The model is fitted on the first four fifths of the guests, published as
    ``guest_model`` and loaded by name. A new guest's earlier half of ratings
    gives their factors, which are published as ``new_guests``.
    """
    catalogue = catalogue or default_catalogue(spark)
    store = catalogue.begin()
    ratings = store.save(counted_ratings(read_table(spark, data_dir, "guest_ratings")), "ratings")
    first = ratings.groupBy("guest_id").agg(F.min(F.struct("rated_at", "rating_id")).alias("first")).select("guest_id", "first.*")
    order = store.save(assign_row_ids(first, [F.col("rated_at").asc(), F.col("rating_id").asc()], col="place", tiebreak=False), "order")
    guests = order.count()
    new = order.where(F.col("place") > guests - guests // NEW_GUESTS).select("guest_id")
    _fit(ratings.join(new, "guest_id", "left_anti"), store)
    catalogue.publish("guest_model", store)
    model = load_guest_model(catalogue.find("guest_model"))
    theirs = split_latest(ratings.join(new, "guest_id", "left_semi"), 2)
    found = catalogue.begin()
    known = found.save(fold_in(theirs.where("not held_out"), model), "guests")
    folded = FX.FactorModel(known.withColumnRenamed("guest_id", "srch_id"), model.items, model.mu, model.rank, model.item_count)
    pairs = theirs.where("held_out").select(F.col("guest_id").alias("srch_id"), "prop_id", "rating")
    out = found.save(FX.predict_ratings(pairs, folded).select(F.col("srch_id").alias("guest_id"), "prop_id", "rating", "predicted"), "predictions")
    catalogue.publish("new_guests", found)
    return out
