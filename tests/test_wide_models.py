"""Models of many features against dense solutions, and named table versions."""

import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from roomrank.catalogue import Catalogue
from roomrank.operators import linear, wide
from roomrank.plans import appeal, classifier
from roomrank.plans.common import impressions

ROWS = "rowid long, label int, features array<struct<feature: int, value: double>>"


def made_up_rows(count, features, seed=1):
    """Rows made up for the test: a few of many features each; feature 25 alone tells the class."""
    draw = random.Random(seed)
    for k in range(count):
        label = int(draw.random() < 0.3)
        entries = {f: float(draw.choice([1, 2])) for f in draw.sample(range(26, 26 + features), 3)}
        if draw.random() < (0.8 if label else 0.1):
            entries[25] = 1.0
        yield k, label, sorted(entries.items())


def ridge_solution(rows, penalty=1.0):
    """Dense Newton fit with an unpenalised intercept in front: {feature: weight}."""
    names = sorted({f for _, _, entries in rows for f, _ in entries})
    x = np.zeros((len(rows), len(names) + 1))
    x[:, 0] = 1
    for k, (_, _, entries) in enumerate(rows):
        for f, v in entries:
            x[k, names.index(f) + 1] = v
    y, w = np.array([label for _, label, _ in rows]), np.zeros(x.shape[1])
    ridge = np.full(len(w), penalty)
    ridge[0] = 0
    for _ in range(30):
        p = 1 / (1 + np.exp(-x @ w))
        w -= np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + np.diag(ridge), x.T @ (p - y) + ridge * w)
    return dict(zip([0, *names], w))


def test_features_above_the_known_ones_get_their_weight(spark):
    rows = list(made_up_rows(600, 5))
    weights = {r["feature"]: r["weight"] for r in linear.train_logistic(spark.createDataFrame(rows, ROWS)).collect()}
    exact = ridge_solution(rows, penalty=0.0)
    assert set(weights) == set(exact) and all(abs(weights[f] - exact[f]) < 1e-6 for f in exact) and weights[25] > 2


def test_wide_fit_equals_a_dense_one(spark):
    rows = list(made_up_rows(500, 300))
    weights = {r["feature"]: r["weight"] for r in linear.train_logistic(spark.createDataFrame(rows, ROWS).repartition(3), dense_features=100).collect()}
    exact = ridge_solution(rows)
    assert set(weights) == set(exact) and max(abs(weights[f] - exact[f]) for f in exact) < 5e-3


@pytest.mark.parametrize("shared", [200, 0])
def test_rare_features_are_solved_inside_their_blocks(spark, monkeypatch, shared):
    """Weights of features that one block has need not travel, if few others are shared; both ways reach the minimum."""
    monkeypatch.setattr(wide, "TASK_ROWS", 60)
    monkeypatch.setattr(wide, "SHARED_FEATURES", shared)
    passes = []
    monkeypatch.setattr(wide.WideLogit, "sums", lambda *a, usual=wide.WideLogit.sums, **k: passes.append(1) or usual(*a, **k))
    draw, rows = random.Random(2), []
    for k in range(400):  # everyone has one of three places; one of 40 groups; and one of three parts of that group
        group = draw.randrange(40)
        entries = [(draw.choice([1, 2, 3]), 1.0), (100 + group, 2.0), (1000 + 3 * group + draw.randrange(3), 1.0)]
        rows.append((k, int(draw.random() < (0.7 if group % 4 else 0.1)), entries, group))
    table = spark.createDataFrame(rows, ROWS + ", grp int").selectExpr("array_append(features, struct(0 as feature, 1.0d as value)) as features", "1.0d as n", "double(label) as k", "grp")
    data = wide.WideLogit(table, near="grp")
    start = data.features().select("feature", F.when(F.col("feature") == 0, 0.0).otherwise(1.0).alias("penalty"), F.lit(0.0).alias("w"))
    found = {r["feature"]: r for r in wide.fit_wide(data, start).collect()}
    data.close()
    exact = ridge_solution([r[:3] for r in rows])
    assert set(found) == set(exact) and max(abs(found[f]["weight"] - exact[f]) for f in exact) < 5e-3
    assert all(abs(r["slope"] + (f > 0) * r["weight"]) < 5e-3 for f, r in found.items())
    assert bool(passes) == (shared == 0)


def test_large_models_score_like_small_ones(spark):
    rows = list(made_up_rows(300, 40)) + [(1000, 0, []), (1001, 0, None), (1002, 1, [(999, 1.0)])]
    table = spark.createDataFrame(rows, ROWS)
    for first in (0, 25):  # with and without a weight for the intercept
        model = spark.createDataFrame([(f, 0.1 * f - 3) for f in range(first, 60)] + [(60, None)], "feature int, weight double")
        small = {r["rowid"]: r for r in linear.predict_rows(table, model).collect()}
        for frequent in (10, 10**6):
            large = wide.predict_wide(linear.add_bias(table), model, frequent=frequent).collect()
            assert len(large) == len(rows)
            for row in large:
                exact = small[row["rowid"]]
                assert row["label"] == exact["label"] and (row["margin"] is None) == (exact["margin"] is None)
                assert row["margin"] is None or abs(row["margin"] - exact["margin"]) < 1e-9


def test_hotel_appeal_is_the_minimum(spark, small, tmp_path):
    shelf = Catalogue(spark, str(tmp_path / "tables"))
    found = appeal.hotel_appeal(spark, small, shelf).toPandas().set_index("feature")
    log_rows = impressions(spark, small).where("random_bool = 0 and prop_id is not null").toPandas()
    total = found.loc["intercept"]
    assert total["shown"] == len(log_rows) and total["booked"] == log_rows["booking_bool"].sum() and abs(total["booked"] - total["expected"]) < 0.01
    others = found.drop("intercept")
    assert (others["weight"] - (others["booked"] - others["expected"])).abs().max() < 0.01
    countries = log_rows.groupby(["prop_id", "visitor_location_country_id"]).ngroups
    assert len(found) == 1 + log_rows["position"].nunique() + log_rows["prop_id"].nunique() + countries
    # At the minimum the weights give back the expected bookings.
    w = found["weight"]
    hotel = "hotel:" + log_rows["prop_id"].astype(int).astype(str)
    both = hotel + ",country:" + log_rows["visitor_location_country_id"].astype(str)
    z = w["intercept"] + w.reindex("position:" + log_rows["position"].astype(str)).to_numpy() + w.reindex(hotel).to_numpy() + w.reindex(both).to_numpy()
    assert abs((1 / (1 + np.exp(-z))).sum() - total["expected"]) < 0.01
    assert Catalogue(spark, shelf.root).load("hotel_appeal", "model").count() == len(found)


def test_published_tables_belong_together(spark, tmp_path):
    shelf = Catalogue(spark, str(tmp_path / "tables"))
    with pytest.raises(LookupError):
        shelf.load("split", "train")
    for run in (1, 2):
        store = shelf.begin()
        store.save(spark.range(run), "train")
        store.save(spark.range(10 * run), "test")
        assert shelf.publish("split", store) == run
    broken = shelf.begin()  # a job that stopped after its first table
    broken.save(spark.range(99), "train")
    later = Catalogue(spark, str(tmp_path / "tables"))
    assert (later.load("split", "train").count(), later.load("split", "test").count()) == (2, 20)
    assert later.load("split", "train", version=1).count() == 1


def test_split_and_model_are_found_by_name(spark, small, tmp_path):
    shelf = Catalogue(spark, str(tmp_path / "tables"))
    split = classifier.store_split_tables(spark, small, catalogue=shelf)
    model = classifier.train_logistic(spark, small, catalogue=shelf)
    later = Catalogue(spark, shelf.root)
    assert later.load("booking_split", "train").count() == split.where("split = 'train'").count()
    assert sorted(later.load("booking_model", "model").collect()) == sorted(model.collect())


def test_numbers_do_not_end_in_a_carriage_return(spark):
    from roomrank.functions.columns import DOUBLE_PATTERN
    from roomrank.operators.sparse import parse_features

    text = spark.createDataFrame([("1 1:3\r",), ("1 1:3",)], "line string")
    assert [r[0][0]["value"] for r in text.select(parse_features(F.col("line"))).collect()] == [None, 3.0]
    assert not text.select(F.lit("5\r").rlike(DOUBLE_PATTERN)).first()[0]
