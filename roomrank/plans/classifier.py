"""The booking classifier: screen, feature view, sparse encoding, split, train, score.

Each job reads the search log and returns one DataFrame. Intermediate
tables the workflow keeps (screen, view, splits, model, report) are stored, so
that later steps read them instead of recomputing, and published by name, so
that later jobs find them.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roomrank import schema as S
from roomrank.catalogue import Catalogue, default_catalogue
from roomrank.functions.columns import classify, sigmoid
from roomrank.operators import linear as L
from roomrank.operators import metrics as M
from roomrank.operators import prepare as P
from roomrank.operators import sampling as SA
from roomrank.operators import sparse as SP
from roomrank.operators import stats as ST
from roomrank.plans.common import impressions
from roomrank.session import TableStore, scratch_path
from roomrank.sources import text as TX

log = logging.getLogger(__name__)

FEATURE_VIEW_NAME = "trainfeatures"
ROW_KEYS = ("srch_id", "prop_id", "position")


def feature_view(spark: SparkSession, data_dir: str, name: str = FEATURE_VIEW_NAME) -> DataFrame:
    """The 19-column feature view, registered (or replaced) as a temporary view."""
    view = P.feature_view(impressions(spark, data_dir))
    view.createOrReplaceTempView(name)
    return spark.table(name)


def correlation_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlation of the 48 candidate columns with booking among non-random searches."""
    rows = impressions(spark, data_dir).where(F.col("random_bool") == 0)
    return ST.correlation_screen(rows)


def encode_sparse(spark: SparkSession, data_dir: str, label: str | None = S.LABEL) -> DataFrame:
    """Feature-view rows as sparse ``(srch_id, prop_id, position, label, features)``."""
    rows = impressions(spark, data_dir).where(F.col("random_bool") == 0)
    return SP.encode_sparse(rows, S.FEATURE_COLUMNS, label, keep=ROW_KEYS)


def shuffle_key(spark: SparkSession, data_dir: str, seed: int = S.SEED) -> DataFrame:
    """The feature view with a seeded uniform key per row (copies drawn independently)."""
    view = P.feature_view(impressions(spark, data_dir))
    return SA.shuffle_key(view, seed)


def split_feature_rows(rows: DataFrame, seed: int = S.SEED, train_share: float = S.TRAIN_SHARE, store: TableStore | None = None) -> DataFrame:
    """Seeded key, then exactly floor(share*n) rows of highest key for training, the rest for testing."""
    keyed = SA.shuffle_key(rows, seed)
    if store is not None:
        keyed = store.save(keyed, "shuffled")
    return SA.split_by_rank(keyed, "rnd", lambda n: SA.train_test_sizes(n, train_share), ["train", "test"])


def store_split_tables(spark: SparkSession, data_dir: str, seed: int = S.SEED, catalogue: Catalogue | None = None) -> DataFrame:
    """Shuffled view rows with their split; shuffled, training and test tables published together as ``booking_split``."""
    catalogue = catalogue or default_catalogue(spark)
    store = catalogue.begin()
    view = P.feature_view(impressions(spark, data_dir))
    split = store.save(split_feature_rows(view, seed, store=store), "split")
    store.save(split.where(F.col("split") == "train").drop("split"), "train")
    store.save(split.where(F.col("split") == "test").drop("split"), "test")
    sizes = split.groupBy("split").count().collect()
    log.info("split sizes: %s", {r["split"]: r["count"] for r in sizes})
    catalogue.publish("booking_split", store)
    return split


def split_sizes(spark: SparkSession, data_dir: str, seed: int = S.SEED) -> DataFrame:
    """Rows of the whole view and of each split."""
    view = P.feature_view(impressions(spark, data_dir))
    split = split_feature_rows(view, seed)
    counts = split.groupBy("split").agg(F.count(F.lit(1)).alias("rows"))
    total = counts.agg(F.lit("all").alias("split"), F.sum("rows").cast("long").alias("rows"))
    return total.unionByName(counts.select("split", F.col("rows").cast("long")))


def train_logistic(spark: SparkSession, data_dir: str, catalogue: Catalogue | None = None) -> DataFrame:
    """Logistic model of booking on the sparse feature rows, as ``(feature, weight)``; published as ``booking_model``."""
    catalogue = catalogue or default_catalogue(spark)
    store = catalogue.begin()
    model = store.save(L.train_logistic(encode_sparse(spark, data_dir)), "model")
    catalogue.publish("booking_model", store)
    return model


def _encode(rows: DataFrame) -> DataFrame:
    return SP.encode_sparse(rows, S.FEATURE_COLUMNS, S.LABEL, keep=ROW_KEYS)


def booking_classifier(spark: SparkSession, data_dir: str, seed: int = S.SEED, catalogue: Catalogue | None = None) -> DataFrame:
    """From the raw log to hold-out predictions of a logistic booking model.

    Steps: correlation screen table, feature view, sparse encoding, seeded
    80/20 split (tables stored), training on the training rows, scoring of
    the test rows, accuracy report. All tables are published together as
    ``booking_classifier``.
    """
    catalogue = catalogue or default_catalogue(spark)
    store = catalogue.begin()
    log_rows = impressions(spark, data_dir)
    store.save(ST.correlation_screen(log_rows.where(F.col("random_bool") == 0)), "correlation_screen")
    view = store.save(log_rows.where(F.col("random_bool") == 0).select(*ROW_KEYS, *S.FEATURE_VIEW_COLUMNS), "feature_view")
    # The seeded key and the split work on the dense rows (plain scalar
    # columns); each side is then encoded as sparse rows.
    split = store.save(split_feature_rows(view, seed, store=store), "split")
    train_rows = split.where(F.col("split") == "train")
    store.save(_encode(train_rows), "train")
    test = store.save(_encode(split.where(F.col("split") == "test")), "test")
    # The dense training rows hold the same values as the sparse ones
    # (absent = NULL or 0 = 0), so the fit reads them directly.
    features = list(range(1, len(S.FEATURE_COLUMNS) + 1))
    model = store.save(L.train_logistic_dense(train_rows, S.LABEL, S.FEATURE_COLUMNS, features), "model")
    weights = L.model_weights(model, len(S.FEATURE_COLUMNS))
    margin = L.sparse_margin(weights)
    out = SP.add_bias(test).select(
        *ROW_KEYS,
        F.col("label").cast("int").alias("actual"),
        classify(sigmoid(margin)).alias("predicted"),
        sigmoid(margin).alias("probability"),
    )
    report = store.save(M.accuracy(out), "accuracy")
    log.info("hold-out accuracy: %s", report.first().asDict())
    catalogue.publish("booking_classifier", store)
    return out


def export_feature_view(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Write the feature view as comma-separated text (NULL as \\N), read the lines back."""
    target = path or scratch_path(spark, "feature-export")
    view = P.feature_view(impressions(spark, data_dir))
    TX.export_delimited(view, target)
    return spark.read.option("lineSep", "\n").text(target).select(F.col("value").alias("line"))


def write_libsvm_files(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Write the feature view as ``label idx:value`` lines, read them back."""
    target = path or scratch_path(spark, "libsvm-export")
    rows = impressions(spark, data_dir).where(F.col("random_bool") == 0)
    sparse = SP.encode_sparse(rows, S.FEATURE_COLUMNS, S.LABEL)
    TX.write_text(sparse.select(SP.libsvm_text(sparse).alias("value")), target)
    return spark.read.option("lineSep", "\n").text(target).select(F.col("value").alias("line"))
