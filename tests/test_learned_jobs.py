"""Jobs that learn: against independent solutions, held-out quality, and their tables by name."""

import os

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQueryListener

from roomrank import schema as S
from roomrank.catalogue import Catalogue
from roomrank.operators import linear as L
from roomrank.operators import penalty
from roomrank.operators.metrics import roc_auc, roc_auc_by
from roomrank.operators.monthly import fit_periods
from roomrank.plans import guests, monthly, ranker
from roomrank.session import read_table
from roomrank.streaming import shown


@pytest.fixture()
def shelf(spark, tmp_path):
    return Catalogue(spark, str(tmp_path / "tables"))


@pytest.fixture(scope="module")
def medium(data_root):
    return os.path.join(data_root, "sf0.01")


def test_fits_of_all_folds_meet_the_conditions_of_a_minimum(spark):
    """Rows made up for the test; each fit is compared with one made on its own rows alone."""
    draw = np.random.default_rng(1)
    x = draw.standard_normal((600, 3)) * [1, 5, 0.1] + [0, 10, 0]
    y = (draw.random(600) < 1 / (1 + np.exp(1 - x[:, 0]))).astype(float)
    table = pd.DataFrame({"fold": np.arange(600) % 3, "y": y, "a": x[:, 0], "b": x[:, 1], "c": x[:, 2], "same": 1.0})
    found = penalty.cross_validate_lasso(spark.createDataFrame(table).cache(), "y", ["a", "b", "c", "same"], steps=8, least=1e-2)
    assert [row[0] for row in found] == list(range(1, 9)) and sum(row[4] for row in found) == sum(row[5] for row in found) == 1
    for step in (1, 5, 8):
        lam, means, total = found[step - 1][1], [], 0.0
        for fold in range(3):
            rest, out = table[table["fold"] != fold], table[table["fold"] == fold]
            problem = L.LassoProblem(spark.createDataFrame(rest).cache(), "y", ["a", "b", "c"])
            coef = problem.fit(lam).coef
            z = coef[0] + out[["a", "b", "c"]].to_numpy() @ np.asarray(coef[1:])
            deviance = 2 * (np.logaddexp(0, z) - out["y"] * z)
            means.append(deviance.mean())
            total += deviance.sum()
        assert abs(found[step - 1][2] - total / 600) < 1e-6 and abs(found[step - 1][3] - np.std(means, ddof=1) / np.sqrt(3)) < 1e-6


def test_few_passes_look_at_every_fold_apart(spark, monkeypatch):
    """Coefficients of all folds' fits lie close together, so most passes need only one point for each penalty."""
    points = []
    monkeypatch.setattr(penalty, "_pass", lambda *a, usual=penalty._pass: points.append(len(a[4])) or usual(*a))
    draw = np.random.default_rng(3)
    x = draw.standard_normal((20_000, 2))
    table = pd.DataFrame({"fold": np.arange(len(x)) % 5, "y": (draw.random(len(x)) < 1 / (1 + np.exp(2 - x[:, 0]))).astype(float), "a": x[:, 0], "b": x[:, 1]})
    assert len(penalty.cross_validate_lasso(spark.createDataFrame(table).cache(), "y", ["a", "b"], steps=10)) == 10
    assert points.count(1) >= 3 and 1 <= points.count(5) <= 3


def test_penalty_needs_both_classes(spark):
    rows = spark.createDataFrame([(0, 1.0, 2.0), (1, 1.0, 3.0)], "fold int, y double, a double")
    assert penalty.cross_validate_lasso(rows, "y", ["a"]) == []


def test_period_models_fill_and_scale_by_earlier_periods(spark):
    draw = np.random.default_rng(2)
    table = pd.DataFrame({"period": np.repeat(["p1", "p2", "p3"], 200), "y": (draw.random(600) < 0.3).astype(int), "a": draw.standard_normal(600) * 9 + 1e6, "b": 7.0, "none": np.nan})
    table.loc[::7, "a"] = np.nan
    table.loc[table["period"] == "p1", "y"] = 0  # one class only before p2
    frame = spark.createDataFrame(table).select("period", "y", *[F.nanvl(c, F.lit(None)).alias(c) for c in ("a", "b", "none")])
    second, third = fit_periods(frame.cache(), "period", "y", ["a", "b", "none"])
    assert second.coef is None and second.rows == 200 and third.rows == 400
    train = table[table["period"] < "p3"]
    filled = train["a"].fillna(train["a"].mean())
    assert abs(third.scaling.mean[0] - filled.mean()) < 1e-6 and abs(third.scaling.deviation[0] - filled.std(ddof=0)) < 1e-6
    z = np.column_stack([np.ones(400), (filled - filled.mean()) / filled.std(ddof=0)])
    w = np.zeros(2)
    for _ in range(30):
        p = 1 / (1 + np.exp(-z @ w))
        w += np.linalg.solve((z * (p * (1 - p))[:, None]).T @ z + np.diag([0, 1]), z.T @ (train["y"] - p) - [0, w[1]])
    assert np.abs(third.coef - [*w, 0, 0]).max() < 1e-6


def test_months_are_scored_by_the_newest_version(spark, small, shelf):
    report = monthly.retrain_monthly(spark, small, shelf).toPandas().set_index("month")
    assert list(shelf.versions(monthly.NAME).orderBy("version").toPandas()["version"]) == list(range(1, len(report) + 1))
    last = shelf.load(monthly.NAME, "model").first()
    assert last["month"] == report.index.max() and last["train_rows"] == report.loc[last["month"], "train_rows"]
    assert (report["log_loss"] < 0.3).all() and (abs(report["expected"] - report["booked"]) < 15).all()


def test_area_under_the_curve_by_group(spark):
    draw = np.random.default_rng(3)
    rows = [(g, float(np.round(draw.random(), 1)), int(draw.random() < 0.4)) for g in ("a", "b", "c") for _ in range(80)] + [("one class", 0.5, 1)]
    table = spark.createDataFrame(rows, "g string, probability double, actual int")
    found = {r["g"]: r["auc"] for r in roc_auc_by(table, "g").collect()}
    assert found.pop("one class") is None
    for group, auc in found.items():
        assert abs(auc - roc_auc(table.where(F.col("g") == group)).first()["auc"]) < 1e-12


def test_booked_hotels_rank_above_others(spark, medium, shelf):
    ranked = ranker.search_ranker(spark, medium, catalogue=shelf)
    quality = {r["ordering"]: r for r in shelf.load("search_ranker", "quality").collect()}
    assert quality["rank"]["searches"] >= 150 and quality["rank"]["share"] >= 0.55 and quality["rank"]["share"] > quality["shown"]["share"]
    order = ranked.toPandas().sort_values(["srch_id", "rank"])
    assert (order.groupby("srch_id")["rank"].apply(lambda r: list(r) == list(range(1, len(r) + 1)))).all()
    again = order.sort_values(["srch_id", "score", "prop_id"], ascending=[True, False, True])
    assert (again["rank"].to_numpy() == order["rank"].to_numpy()).all()


def test_guests_like_what_they_are_recommended(spark, medium, shelf):
    best = guests.guest_recommender(spark, medium, catalogue=shelf).toPandas()
    ratings = shelf.load("guest_recommender", "ratings").toPandas()
    train, held_out = ratings[~ratings["held_out"]], ratings[ratings["held_out"]]
    assert set(best["guest_id"]) == set(ratings["guest_id"]) and best.merge(train, on=["guest_id", "prop_id"]).empty
    hits = best.merge(held_out, on=["guest_id", "prop_id"])
    assert len(hits) >= 100 and (hits["rating"] - hits["guest_id"].map(train.groupby("guest_id")["rating"].mean())).mean() >= 1.5
    errors = {r["model"]: r["rmse"] for r in shelf.load("guest_recommender", "errors").collect()}
    assert errors["factors"] < 0.7 * errors["biases"]


def test_new_guests_are_predicted_without_training_again(spark, medium, shelf):
    found = guests.predict_new_guests(spark, medium, catalogue=shelf).toPandas()
    model = shelf.find("guest_model")
    assert model.load("guests").join(shelf.load("new_guests", "guests"), "guest_id").count() == 0
    fitted = model.load("ratings").join(model.load("guests"), "guest_id", "left_semi").toPandas()
    known = model.load("ratings").toPandas().merge(found[["guest_id"]].drop_duplicates()).merge(found[["guest_id", "prop_id", "predicted"]], how="left")
    mean, own = fitted["rating"].mean(), known[known["predicted"].isna()].groupby("guest_id")["rating"].mean()
    simple = found["guest_id"].map(own) + found["prop_id"].map(fitted.groupby("prop_id")["rating"].mean()).fillna(mean) - mean
    error, bound = (np.sqrt(((guess - found["rating"]) ** 2).mean()) for guess in (found["predicted"], simple))
    assert len(found) >= 500 and np.isfinite(found["predicted"]).all() and error <= 0.7 * bound


def test_shown_hotels_after_many_small_arrivals(spark, small, shelf, tmp_path):
    """More batches than a bucket keeps as parts; the last file comes a second time."""
    rows = read_table(spark, small, "impressions").select(*S.IMPRESSION_NAMES)
    landing = str(tmp_path / "landing")
    for part in range(11):
        rows.where(F.pmod(F.xxhash64("srch_id", "prop_id", "position"), F.lit(11)) == part).coalesce(1).write.mode("append").parquet(landing)
    rows.where(F.pmod(F.xxhash64("srch_id", "prop_id", "position"), F.lit(11)) == 10).coalesce(1).write.mode("append").parquet(landing)
    found = shown.keep_shown_hotels(spark, landing, shelf, files_per_batch=1).toPandas().set_index(["srch_id", "prop_id"]).sort_index()
    exact = rows.where("prop_id is not null").groupBy("srch_id", "prop_id").agg(
        F.min("date_time").alias("first_shown"), F.min("position").alias("position"), F.max("click_bool").alias("clicked"), F.max("booking_bool").alias("booked")
    ).toPandas().set_index(["srch_id", "prop_id"]).sort_index()
    assert found.equals(exact.astype(found.dtypes.to_dict()))
    assert spark.read.parquet(shelf.find(shown.NAME).path("parts")).where("whole = 1").count() > 0
    some = rows.select("srch_id").distinct().limit(3)
    few = shown.read_shown_hotels(spark, shelf, some).toPandas()
    assert set(few["srch_id"]) <= {r[0] for r in some.collect()} and len(few) == sum(found.loc[s].shape[0] for s in set(few["srch_id"]))


class RowsRead(StreamingQueryListener):
    """Counts the rows that streams read, each as often as it is read."""

    total = 0

    def onQueryStarted(self, event):
        pass

    def onQueryProgress(self, event):
        self.total += event.progress.numInputRows

    def onQueryTerminated(self, event):
        pass


def test_shown_hotels_read_arriving_rows_once(spark, small, shelf, tmp_path):
    landing, read = str(tmp_path / "landing"), RowsRead()
    rows = read_table(spark, small, "impressions").select(*S.IMPRESSION_NAMES)
    rows.repartition(3).write.parquet(landing)
    spark.streams.addListener(read)
    try:
        shown.keep_shown_hotels(spark, landing, shelf, files_per_batch=1)
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
    finally:
        spark.streams.removeListener(read)
    assert read.total == rows.count()


def test_shown_hotels_of_odd_rows(spark, shelf, tmp_path):
    """Rows made up for the test: the first arrival names no hotel, later ones lack values, repeat or have ids below 0."""
    arrivals = [
        [(None, 1, "2013-01-01 00:00:00", 1, 1, 1), (5, None, "2013-01-01 00:00:00", 1, 1, 1)],
        [(5, 1, None, None, None, None), (-5, 1, "2013-01-02 00:00:00", 3, 0, 0), (-5, 1, "2013-01-02 00:00:00", 3, 0, 0)],
        *[[(-5, 1, "2013-01-03 00:00:00", place, 1, None)] for place in range(10, 1, -1)],
        [(20_005, 2, "", 4, 0, 1)],
    ]
    names = ["srch_id", "prop_id", "date_time", "position", "click_bool", "booking_bool"]
    for rows in arrivals:
        table = spark.createDataFrame(rows, "srch_id bigint, prop_id int, date_time string, position int, click_bool int, booking_bool int")
        missing = [F.lit(None).cast(f.dataType).alias(f.name) for f in S.IMPRESSION_SCHEMA.fields if f.name not in names]
        table.select("*", *missing).select(*S.IMPRESSION_NAMES).coalesce(1).write.mode("append").parquet(str(tmp_path / "landing"))
    found = shown.keep_shown_hotels(spark, str(tmp_path / "landing"), shelf, files_per_batch=1)
    assert sorted(map(tuple, found.collect())) == [(-5, 1, "2013-01-02 00:00:00", 2, 1, 0), (5, 1, None, None, 0, 0), (20_005, 2, "", 4, 0, 1)]
    assert {row[0] for row in spark.read.parquet(shelf.find(shown.NAME).path("parts")).where("whole = 1").select("bucket").distinct().collect()} == {-1}
