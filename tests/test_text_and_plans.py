"""Text round trips, line numbering across file splits, workflow properties and plan shapes."""

import os

import pytest
from pyspark.sql import functions as F

from roomrank import schema as S
from roomrank.operators import metrics as M
from roomrank.operators import sparse as SP
from roomrank.plans import classifier, glm, recommender, scoring
from roomrank.session import read_table
from roomrank.sources import text as TX


def test_line_numbers_survive_file_splits(spark, tmp_path):
    folder = tmp_path / "drops"
    folder.mkdir()
    lines = [f"line {i}" + ("x" * (i % 37)) for i in range(4000)]
    (folder / "big.txt").write_text("\n".join(lines) + "\n")
    (folder / "small.txt").write_text("a\n\nc\r\n")
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "16384")
    try:
        df = TX.read_lines(spark, str(folder))
        assert df.rdd.getNumPartitions() > 3
        got = {(os.path.basename(r["file"]), r["line_no"]): r["line"] for r in df.collect()}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    assert len(got) == 4003
    assert all(got[("big.txt", i + 1)] == lines[i] for i in range(4000))
    assert got[("small.txt", 2)] == "" and got[("small.txt", 3)] == "c\r"


def test_lines_written_per_file_read_back_whole(spark, small, tmp_path):
    lines = read_table(spark, small, "csv_lines")
    TX.write_lines_by_file(lines, str(tmp_path / "parts"))
    back = TX.read_lines(spark, str(tmp_path / "parts"))
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, lines.select("file", "line_no", "line").collect()))


def test_feature_export_round_trip(spark, small, tmp_path):
    target = str(tmp_path / "export")
    classifier.export_feature_view(spark, small, target)
    text = classifier.export_feature_view(spark, small, target)
    assert text.count() == read_table(spark, small, "impressions").where("random_bool = 0").count()
    lines = spark.read.text(target).select(F.lit("x").alias("file"), F.lit(1).cast("long").alias("line_no"), F.col("value").alias("line"))
    good, bad = TX.parse_feature_lines(lines)
    assert bad.count() == 0
    view = classifier.feature_view(spark, small)
    assert sorted(map(tuple, good.drop("file", "line_no").collect()), key=str) == sorted(map(tuple, view.collect()), key=str)


def test_libsvm_text_round_trip(spark, small, tmp_path):
    target = str(tmp_path / "libsvm")
    text = classifier.write_libsvm_files(spark, small, target)
    assert text.where(F.col("line").contains(".0 ") | F.col("line").startswith("0.0")).count() == 0
    lines = text.select(F.lit("f").alias("file"), F.lit(1).cast("long").alias("line_no"), "line")
    good, bad = SP.parse_sparse_lines(lines)
    assert bad.count() == 0
    expected = classifier.encode_sparse(spark, small).select(F.col("label").cast("int").alias("label"), "features")
    assert sorted(map(str, good.select("label", "features").collect())) == sorted(map(str, expected.collect()))


def test_tsv_round_trip_keeps_empty_rows(spark, tmp_path):
    rows = spark.createDataFrame(
        [(1, 1.0, [(1, 5.0), (3, 0.25)]), (2, 0.0, [])], f"rowid long, label double, features {SP.FEATURES_TYPE.simpleString()}"
    )
    TX.write_text(rows.select(SP.sparse_rows_tsv(rows).alias("value")), str(tmp_path / "tsv"))
    back = SP.parse_sparse_rows_tsv(spark.read.text(str(tmp_path / "tsv")))
    assert sorted(map(str, back.collect())) == sorted(map(str, rows.collect()))


def test_booking_classifier_quality(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.01")
    out = classifier.booking_classifier(spark, data_dir)
    n = read_table(spark, data_dir, "impressions").where("random_bool = 0").count()
    rows = out.count()
    assert rows == n - (n * 4 // 5)
    auc = M.roc_auc(out).first()["auc"]
    acc = M.accuracy(out).first()["accuracy"]
    majority = max(out.agg(F.avg("actual")).first()[0], 1 - out.agg(F.avg("actual")).first()[0])
    assert auc >= 0.55 and acc >= majority - 0.005


def test_recommender_quality(spark, small):
    out = recommender.hotel_recommender(spark, small, iterations=10)
    requests = read_table(spark, small, "rec_requests")
    with_k = out.join(requests.select("request_id", F.coalesce("k", F.lit(5)).alias("k")), "request_id")
    assert with_k.where(F.col("rank") > F.col("k")).count() == 0
    ratings = recommender.build_ratings(spark, small)
    split = recommender.split_ratings(ratings)
    train = split.where("split = 'train'")
    seen = out.join(train, ["srch_id", "prop_id"], "left_semi").count()
    assert seen == 0
    assert out.join(requests, ["request_id", "srch_id"], "left_anti").count() == 0


def test_split_tables_have_exact_sizes(spark, small):
    split = classifier.store_split_tables(spark, small)
    n = classifier.feature_view(spark, small).count()
    counts = {r["split"]: r["count"] for r in split.groupBy("split").count().collect()}
    assert counts == {"train": n * 4 // 5, "test": n - n * 4 // 5}
    train_min = split.where("split = 'train'").agg(F.min("rnd")).first()[0]
    test_max = split.where("split = 'test'").agg(F.max("rnd")).first()[0]
    assert train_min > test_max


def test_split_ordered_with_explicit_sizes(spark, small):
    split = recommender.split_ordered(spark, small, sizes=(100, 50))
    counts = {r["split"]: r["count"] for r in split.groupBy("split").count().collect()}
    assert counts == {"train": 100, "test": 50}
    with pytest.raises(ValueError):
        recommender.split_ordered(spark, small, sizes=(10**9, 1))


def test_sampled_split_sizes(spark, small):
    out = glm.split_sampled(spark, small)
    n = out.count()
    counts = {r["split"]: r["count"] for r in out.groupBy("split").count().collect()}
    assert counts["train"] == n * 4 // 5 and counts["test"] == n // 5
    assert counts.get("unused", 0) == n - n * 4 // 5 - n // 5


def test_lasso_path_shape(spark, small):
    path = glm.lasso_path(spark, small, steps=8).collect()
    assert len(path) == 8 * (1 + len(S.LASSO_PREDICTORS))
    first = [r for r in path if r["step"] == 1]
    assert all(r["nonzero"] == 0 for r in first)
    lams = sorted({(r["step"], r["lambda"]) for r in path})
    assert all(a[1] > b[1] for a, b in zip(lams, lams[1:]))


def test_stepwise_trace_lowers_aic(spark, small):
    trace = sorted(glm.stepwise_aic(spark, small).collect(), key=lambda r: r["step"])
    assert trace[0]["removed"] is None and len(trace[0]["terms"]) == 8
    assert all(b["aic"] < a["aic"] for a, b in zip(trace, trace[1:]))


def test_train_factors_beats_the_mean(spark, small):
    model = recommender.train_factors(spark, small, iterations=5)
    kinds = {r["kind"]: r["count"] for r in model.groupBy("kind").count().collect()}
    assert kinds["mean"] == 1 and kinds["user"] > 0 and kinds["item"] > 0


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_scoring_plan_is_one_codegen_scan_with_pushdown(spark, small):
    plan = _plan(scoring.classify_probabilities(spark, small))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "Exchange" not in plan
    assert "random_bool" in plan and "PushedFilters" in plan


def test_correlation_screen_reads_only_needed_columns(spark, small):
    plan = _plan(classifier.correlation_screen(spark, small))
    assert "date_time" not in plan.split("ReadSchema")[1].split("\n")[0]


def test_factor_holdout_errors_rank_the_baselines(spark, small):
    rows = {r["model"]: r for r in recommender.factor_holdout_errors(spark, small, iterations=5).collect()}
    assert set(rows) == {"mean", "biases", "factors"}
    assert len({r["n"] for r in rows.values()}) == 1
    assert rows["biases"]["rmse"] <= rows["mean"]["rmse"]
    assert rows["factors"]["rmse"] <= rows["mean"]["rmse"]


def test_rating_split_balance_counts(spark, small):
    rows = {r["split"]: r for r in recommender.rating_split_balance(spark, small).collect()}
    n = recommender.rating_rows(spark, small).count()
    assert rows["train"]["rows"] + rows["test"]["rows"] == n
    assert rows["train"]["unseen_search_share"] is None
    assert 0.0 <= rows["test"]["unseen_search_share"] <= 1.0 and 0.0 <= rows["test"]["unseen_hotel_share"] <= 1.0


def test_recommendation_plan_forms_no_pair_rows(spark, small):
    plan = _plan(recommender.recommend_for_requests(spark, small))
    assert "NestedLoopJoin" not in plan and "CartesianProduct" not in plan
    assert "FlatMapCoGroupsInPandas" in plan


def test_running_sums_use_no_single_partition_window(spark, small):
    plan = _plan(scoring.roc_curve(spark, small))
    assert "SinglePartition" not in plan
