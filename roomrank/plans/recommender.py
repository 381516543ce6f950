"""The hotel recommender: ratings, splits, factor models, evaluation, top-k.

A search plays the user and a shown hotel the item. The rating is a
weighted sum of four standardised hotel attributes. Models come either from
the per-trainer partial tables (averaged) or from ``train_factors``.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roomrank import schema as S
from roomrank.operators import factors as FX
from roomrank.operators import metrics as M
from roomrank.operators import prepare as P
from roomrank.operators import sampling as SA
from roomrank.plans.common import impressions, rating_rows, trainer_factor_model
from roomrank.session import TableStore, default_store, read_table, split_by

log = logging.getLogger(__name__)


# --------------------------------------------------------------------------
# Ratings
# --------------------------------------------------------------------------


def filter_known_hotels(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.filter_known_hotels(impressions(spark, data_dir))


def impute_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.impute_scores(impressions(spark, data_dir))


def zscore_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.zscore_attributes(P.impute_scores(impressions(spark, data_dir)))


def weighted_rating(spark: SparkSession, data_dir: str, star_weight: float = 1.0) -> DataFrame:
    return rating_rows(spark, data_dir, star_weight)


def build_ratings(spark: SparkSession, data_dir: str, seed: int = S.SEED, star_weight: float = 1.0) -> DataFrame:
    """Rating rows with a seeded shuffle key; the table is stored."""
    store = default_store(spark)
    keyed = SA.shuffle_key(rating_rows(spark, data_dir, star_weight), seed)
    return store.save(keyed.select("srch_id", "prop_id", "rating", "rnd"), "ratings")


def rating_range(spark: SparkSession, data_dir: str) -> DataFrame:
    r = rating_rows(spark, data_dir)
    return r.agg(
        F.count(F.lit(1)).alias("n"),
        F.min("rating").alias("min_rating"),
        F.max("rating").alias("max_rating"),
        F.avg("rating").alias("mean_rating"),
    )


def global_mean_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    r = rating_rows(spark, data_dir)
    return r.agg(F.count(F.lit(1)).alias("n"), F.avg("rating").alias("mu"))


def split_ratings(
    ratings: DataFrame, seed: int = S.SEED, train_share: float = S.TRAIN_SHARE, sizes: tuple[int, int] | None = None
) -> DataFrame:
    """Training = the a rows of highest seeded key, test = the b lowest."""
    keyed = ratings if "rnd" in ratings.columns else SA.shuffle_key(ratings, seed)
    n = keyed.count()
    a, b = sizes if sizes is not None else SA.train_test_sizes(n, train_share)
    if a + b > n:
        raise ValueError(f"split sizes {a} + {b} exceed {n} rating rows")
    # Rows between the two sets (a + b < n) are left out.
    return SA.split_by_rank(keyed, "rnd", [a, n - a - b, b], ["train", "_gap", "test"]).where(
        F.col("split") != "_gap"
    )


def split_ordered(spark: SparkSession, data_dir: str, seed: int = S.SEED, sizes: tuple[int, int] | None = None) -> DataFrame:
    """Exact-size training and test sets of the rating rows; both tables stored."""
    store = default_store(spark)
    split = store.save(split_ratings(rating_rows(spark, data_dir), seed, sizes=sizes), "rating_split")
    store.save(split.where(F.col("split") == "train").drop("split"), "training")
    store.save(split.where(F.col("split") == "test").drop("split"), "testing")
    return split.select("srch_id", "prop_id", "rating", "split")


def bias_baseline_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Errors of predicting mu and of mu + user and item biases, over all ratings."""
    ratings = rating_rows(spark, data_dir)
    mu, items, users, _ = FX.bias_model(ratings)
    scored = ratings.join(FX.maybe_broadcast(items), "prop_id", "left").join(users, "srch_id", "left")
    pred = F.lit(mu) + F.coalesce(F.col("bu"), F.lit(0.0)) + F.coalesce(F.col("bi"), F.lit(0.0))
    diff_b = pred - F.col("rating")
    diff_m = F.lit(mu) - F.col("rating")
    return scored.agg(
        F.count(F.lit(1)).alias("n"),
        F.sqrt(F.avg(diff_m * diff_m)).alias("rmse_mean"),
        F.avg(F.abs(diff_b)).alias("mae_bias"),
        F.sqrt(F.avg(diff_b * diff_b)).alias("rmse_bias"),
    )


# --------------------------------------------------------------------------
# Averaged partial factor models
# --------------------------------------------------------------------------


def average_trainer_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """One user row per search and one item row per hotel; both tables stored."""
    store = default_store(spark)
    model = trainer_factor_model(spark, data_dir)
    users = store.save(model.users, "user_model")
    items = store.save(model.items, "item_model")
    return users.select(
        F.lit("user").alias("kind"), F.col("srch_id").cast("bigint").alias("id"), "factors", "bias", "parts"
    ).unionByName(
        items.select(F.lit("item").alias("kind"), F.col("prop_id").cast("bigint").alias("id"), "factors", "bias", "parts")
    )


def export_factor_model(spark: SparkSession, data_dir: str) -> DataFrame:
    return FX.export_shared_index(trainer_factor_model(spark, data_dir))


def predict_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    ratings = rating_rows(spark, data_dir)
    scored = FX.predict_ratings(ratings, trainer_factor_model(spark, data_dir))
    return scored.select("srch_id", "prop_id", F.col("rating").alias("actual"), "predicted")


def rating_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.rating_errors(predict_ratings(spark, data_dir))


def evaluate_factor_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Errors of the averaged model over all ratings, beside the cold-start counts."""
    ratings = rating_rows(spark, data_dir)
    model = trainer_factor_model(spark, data_dir)
    users = model.users.select("srch_id", F.lit(True).alias("_has_user"))
    items = FX.maybe_broadcast(model.items.select("prop_id", F.lit(True).alias("_has_item")))
    scored = FX.predict_ratings(ratings, model).join(users, "srch_id", "left").join(items, "prop_id", "left")
    mean = ratings.agg(F.avg("rating")).first()[0]
    diff = F.col("predicted") - F.col("rating")
    diff_m = F.lit(mean if mean is not None else 0.0) - F.col("rating")
    return scored.agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(F.abs(diff)).alias("mae"),
        F.sqrt(F.avg(diff * diff)).alias("rmse"),
        F.sqrt(F.avg(diff_m * diff_m)).alias("rmse_mean"),
        F.count_if(F.col("_has_user").isNull()).alias("unknown_user"),
        F.count_if(F.col("_has_item").isNull()).alias("unknown_item"),
    )


def _requested_users(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "rec_requests").select("srch_id").distinct()


def exclude_seen_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model hotels each requested search has not seen, with SQL NOT IN semantics."""
    users = _requested_users(spark, data_dir)
    items = read_table(spark, data_dir, "trainer_item_factors").select("prop_id").distinct()
    seen = FX.seen_sets(impressions(spark, data_dir), users, with_null=True)
    with_seen = users.join(seen, "srch_id", "left")
    pairs = FX.blocked_pairs(with_seen, items, limit=FX.BROADCAST_ROWS)
    keep = ~F.coalesce(F.array_contains(F.col("seen"), F.col("prop_id")), F.lit(False)) & ~F.coalesce(
        F.col("seen_null"), F.lit(False)
    )
    return pairs.where(keep).select("srch_id", "prop_id")


def candidate_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    users = _requested_users(spark, data_dir)
    return FX.candidate_pairs(users, impressions(spark, data_dir), trainer_factor_model(spark, data_dir))


def top_k_scores(spark: SparkSession, data_dir: str, k: int = S.DEFAULT_TOP_K) -> DataFrame:
    """The k best distinct predictions per search among its rating rows."""
    ratings = rating_rows(spark, data_dir).select("srch_id", "prop_id")
    ratings = split_by(ratings, "srch_id", rows=impressions(spark, data_dir).count())
    scored = FX.predict_ratings(ratings, trainer_factor_model(spark, data_dir)).select("srch_id", "prop_id", "predicted").distinct()
    return FX.top_k(scored, k).select("srch_id", "rank", "prop_id", "predicted")


def recommend_top_k(spark: SparkSession, data_dir: str, k: int = S.DEFAULT_TOP_K) -> DataFrame:
    users = _requested_users(spark, data_dir)
    return FX.recommend(users, impressions(spark, data_dir), trainer_factor_model(spark, data_dir), k)


def recommend_for_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each request's k best unseen hotels from the averaged partial model."""
    requests = read_table(spark, data_dir, "rec_requests")
    model = trainer_factor_model(spark, data_dir)
    cold = requests.join(model.users.select("srch_id"), "srch_id", "left_anti").count()
    log.info("requests without a user model: %d", cold)
    return FX.recommend_requests(requests, impressions(spark, data_dir), model)


# --------------------------------------------------------------------------
# Training a factor model and the end-to-end recommender
# --------------------------------------------------------------------------


def model_rows(model: FX.FactorModel) -> DataFrame:
    """A factor model as ``(kind, id, factors, bias)`` with a 'mean' row for mu."""
    spark = model.users.sparkSession
    users = model.users.select(F.lit("user").alias("kind"), F.col("srch_id").cast("bigint").alias("id"), "factors", "bias")
    items = model.items.select(F.lit("item").alias("kind"), F.col("prop_id").cast("bigint").alias("id"), "factors", "bias")
    mean = spark.range(1).select(
        F.lit("mean").alias("kind"), F.lit(0).cast("bigint").alias("id"),
        F.lit(None).cast("array<double>").alias("factors"), F.lit(float(model.mu)).alias("bias"),
    )
    return users.unionByName(items).unionByName(mean)


def store_model(store: TableStore, model: FX.FactorModel, prefix: str = "") -> FX.FactorModel:
    users = store.save(model.users, f"{prefix}user_factors")
    items = store.save(model.items, f"{prefix}item_factors")
    store.save(model.users.sparkSession.createDataFrame([(float(model.mu),)], "mu double"), f"{prefix}mu")
    return FX.FactorModel(users, items, model.mu, model.rank)


def train_factors(
    spark: SparkSession,
    data_dir: str,
    rank: int = S.FACTOR_RANK,
    iterations: int = S.FACTOR_ITERATIONS,
    reg: float | None = None,
) -> DataFrame:
    """Biased factor model of all rating rows: mu, biases and rank-10 factors."""
    store = default_store(spark)
    ratings = store.save(rating_rows(spark, data_dir), "ratings")
    model = store_model(store, FX.train_factors(ratings, rank, iterations, reg))
    return model_rows(model)


def hotel_recommender(
    spark: SparkSession,
    data_dir: str,
    star_weight: float = 1.0,
    default_k: int = S.DEFAULT_TOP_K,
    seed: int = S.SEED,
    rank: int = S.FACTOR_RANK,
    iterations: int = S.FACTOR_ITERATIONS,
    reg: float | None = None,
) -> DataFrame:
    """From the raw log to a trained factor model, hold-out errors and recommendations.

    Ratings are split 80/20 by seeded key; the model is fitted on training
    rows, evaluated on test rows (MAE, RMSE, and the training-mean RMSE as
    baseline) and asked for each request's k best hotels not rated by the
    search in training.
    """
    store = default_store(spark)
    ratings = store.save(SA.shuffle_key(rating_rows(spark, data_dir, star_weight), seed), "ratings")
    split = store.save(split_ratings(ratings, seed), "rating_split")
    train = store.save(split.where(F.col("split") == "train").select("srch_id", "prop_id", "rating"), "training")
    test = store.save(split.where(F.col("split") == "test").select("srch_id", "prop_id", "rating"), "testing")
    model = store_model(store, FX.train_factors(train, rank, iterations, reg))
    scored = FX.predict_ratings(test, model)
    errors = M.rating_errors(scored.select("predicted", F.col("rating").alias("actual")))
    train_mean = train.agg(F.avg("rating")).first()[0] or 0.0
    base = test.agg(F.sqrt(F.avg((F.lit(train_mean) - F.col("rating")) ** 2))).first()[0]
    report = store.save(errors.withColumn("rmse_train_mean", F.lit(base).cast("double")), "test_errors")
    log.info("test errors: %s", report.first().asDict())
    requests = read_table(spark, data_dir, "rec_requests")
    cold = store.save(requests.join(model.users.select("srch_id"), "srch_id", "left_anti"), "cold_requests")
    log.info("requests without factors: %d", cold.count())
    answers = FX.recommend_requests(requests, train, model, default_k)
    return answers.select("request_id", "srch_id", "prop_id", "predicted", "rank")


def hotel_recommender_variant(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-copy run: star weight 0.5 in the rating, ten hotels per request."""
    return hotel_recommender(spark, data_dir, star_weight=S.VARIANT_STAR_WEIGHT, default_k=S.VARIANT_TOP_K)


def factor_holdout_errors(
    spark: SparkSession,
    data_dir: str,
    seed: int = S.SEED,
    rank: int = S.FACTOR_RANK,
    iterations: int = S.FACTOR_ITERATIONS,
    reg: float | None = None,
) -> DataFrame:
    """Test errors of three models fitted on the same training split.

    'mean' predicts the training mean, 'biases' adds search and hotel
    biases, 'factors' adds the latent factors: the baselines a factor model
    must beat, side by side. One row per model: n, mae, rmse.
    """
    store = default_store(spark)
    ratings = store.save(SA.shuffle_key(rating_rows(spark, data_dir), seed), "ratings")
    split = store.save(split_ratings(ratings, seed), "rating_split")
    train = split.where(F.col("split") == "train").select("srch_id", "prop_id", "rating")
    test = split.where(F.col("split") == "test").select("srch_id", "prop_id", "rating")
    model = store_model(store, FX.train_factors(train, rank, iterations, reg))
    mu = model.mu
    scored = FX.predict_ratings(test, model)
    no_factors = F.lit(mu) + F.coalesce(F.col("Bu"), F.lit(0.0)) + F.coalesce(F.col("Bi"), F.lit(0.0))
    predictions = scored.select(
        F.col("rating").alias("actual"),
        F.lit(mu).alias("mean"),
        no_factors.alias("biases"),
        F.col("predicted").alias("factors"),
    )
    errors = []
    for name in ("mean", "biases", "factors"):
        diff = F.col(name) - F.col("actual")
        errors.append(
            F.struct(
                F.lit(name).alias("model"),
                F.count(F.lit(1)).alias("n"),
                F.avg(F.abs(diff)).alias("mae"),
                F.sqrt(F.avg(diff * diff)).alias("rmse"),
            )
        )
    return predictions.agg(F.array(*errors).alias("errors")).select(F.inline("errors"))


def rating_split_balance(spark: SparkSession, data_dir: str, seed: int = S.SEED) -> DataFrame:
    """Per split: rows, distinct searches and hotels, and for the test split
    the share of rows whose search or hotel never appears in training."""
    ratings = SA.shuffle_key(rating_rows(spark, data_dir), seed)
    split = default_store(spark).save(split_ratings(ratings, seed), "rating_split")
    train = split.where(F.col("split") == "train")
    test = split.where(F.col("split") == "test")
    seen_users = train.select("srch_id").distinct().withColumn("_user_known", F.lit(True))
    seen_items = train.select("prop_id").distinct().withColumn("_item_known", F.lit(True))
    flagged = test.join(seen_users, "srch_id", "left").join(seen_items, "prop_id", "left")
    cold = flagged.agg(
        F.lit("test").alias("split"),
        F.try_divide(F.count_if(F.col("_user_known").isNull()).cast("double"), F.count(F.lit(1))).alias("unseen_search_share"),
        F.try_divide(F.count_if(F.col("_item_known").isNull()).cast("double"), F.count(F.lit(1))).alias("unseen_hotel_share"),
    )
    sizes = split.groupBy("split").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("srch_id").alias("searches"),
        F.count_distinct("prop_id").alias("hotels"),
    )
    return sizes.join(cold, "split", "left").select(
        "split", "rows", "searches", "hotels", "unseen_search_share", "unseen_hotel_share"
    )
