"""Scales that merge across loads, and recommendation that skips blocks of the catalogue."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from roomrank.operators import factors as FX
from roomrank.operators import scaling as SC


def test_merged_moments_equal_those_of_all_rows(spark):
    draw = np.random.default_rng(4)
    values = 1e6 + draw.normal(size=300)
    rows = [(int(k % 7 == 0), float(v), None) for k, v in enumerate(values)] + [(0, None, None), (1, float("nan"), None), (2, None, None)]
    table = spark.createDataFrame(rows, "load int, x double, y double")
    merged = {r["column"]: r for r in SC.merge_moments(SC.column_moments(table, ["x", "y"], by=["load"])).collect()}
    assert merged["x"]["n"] == 300 and merged["x"]["mean"] == pytest.approx(values.mean(), rel=1e-14)
    assert merged["x"]["squares"] == pytest.approx(((values - values.mean()) ** 2).sum(), rel=1e-8)
    assert (merged["y"]["n"], merged["y"]["mean"]) == (0, None)


def test_new_rows_take_the_training_scale(spark):
    training = spark.createDataFrame([(1.0, 5, None), (3.0, 5, None), (None, 5, None)], "x double, same int, none int")
    new = spark.createDataFrame([(4.0, 7, 1), (None, None, None), (float("nan"), 5, 2)], "x double, same int, none int")
    columns = ["x", "same", "none"]
    found = SC.standardise(new, SC.column_moments(training, columns), columns).collect()
    assert [tuple(r) for r in found] == [(2.0, None, None), (0.0, None, None), (0.0, None, None)]
    empty = SC.merge_moments(SC.column_moments(training.limit(0), columns, by=["same"]))
    assert SC.standardise(new, empty, columns).where("x is null").count() == 3


def test_skipped_blocks_change_no_answer(spark):
    draw = np.random.default_rng(6)
    size = draw.pareto(1.5, 400) + 0.01  # few hotels have long factors
    vectors = draw.normal(size=(400, 4)) * size[:, None] / 10
    biases = draw.normal(size=400) / 20
    people = draw.normal(size=(30, 4))
    items = [(k, v.tolist(), float(b)) for k, (v, b) in enumerate(zip(vectors, biases))] + [(400, None, None), (401, [float("nan")] * 4, 9.0)]
    users = [(k, v.tolist(), 0.5) for k, v in enumerate(people)] + [(30, None, None)]
    model = FX.FactorModel(spark.createDataFrame(users, "srch_id long, factors array<double>, bias double"), spark.createDataFrame(items, "prop_id int, factors array<double>, bias double"), 1.0, 4)
    asked = model.users.select("srch_id", F.col("factors").alias("Pu"), F.col("bias").alias("Bu"), F.when(F.col("srch_id") < 9, F.array(F.lit(3), F.lit(5))).alias("seen"), F.lit(5).alias("k"))
    whole, in_parts = ({(r["srch_id"], r["rank"]): (r["prop_id"], r["predicted"]) for r in FX.best_unseen(asked, model, "k", rows, 10).collect()} for rows in (1000, 20))
    assert whole == in_parts and len(whole) == 31 * 5

    blocks = FX.sorted_blocks(model.items.select("prop_id", F.col("factors").alias("Qi"), F.col("bias").alias("Bi")).where("prop_id < 400"), 2.0, 20)
    assert {r["count"] for r in blocks.groupBy("_item_block").count().collect()} == {20}
    fifth = spark.createDataFrame([(u, p) for (u, rank), (_, p) in whole.items() if rank == 5], "srch_id long, _reached double")
    left = FX.blocks_in_reach(asked.where("Pu is not null").join(fifth, "srch_id"), blocks, 1.0)
    assert left.count() < 0.5 * 30 * 19
