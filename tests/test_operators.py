"""Small hand-built inputs with odd rows: NULLs, ties, empty rows, bad lines."""

import math
import random

import pytest
from pyspark.sql import functions as F

from roomrank import schema as S
from roomrank.functions.columns import classify, factor_score, shortest_decimal, sigmoid
from roomrank.operators import factors as FX
from roomrank.operators import linear as L
from roomrank.operators import metrics as M
from roomrank.operators import prepare as P
from roomrank.operators import sampling as SA
from roomrank.operators import sparse as SP
from roomrank.operators import stats as ST
from roomrank.sources import text as TX


def entries(row):
    return [(e["feature"], e["value"]) for e in row]


def test_typed_csv_scan(spark, tmp_path):
    (tmp_path / "a.csv").write_text("1,x,NULL\n2,\\N,\\N\n3,y\n")
    df = TX.read_csv_typed(spark, str(tmp_path), "a INT, b STRING, c DOUBLE")
    assert sorted(tuple(r) for r in df.collect()) == [(1, "x", None), (2, None, None), (3, "y", None)]


def test_encode_sparse_label_first(spark):
    df = spark.createDataFrame([(0.0, 5.0, 0.0, None, -1.0, 2.5)], "y double, a double, b double, c double, d double, e double")
    row = SP.encode_sparse(df, ["a", "b", "c", "d", "e"], "y").first()
    assert row["label"] == 0.0
    assert entries(row["features"]) == [(1, 5.0), (4, -1.0), (5, 2.5)]


def test_encode_sparse_without_label(spark):
    df = spark.createDataFrame([(3, 0, 4)], "a int, b int, c int")
    row = SP.encode_sparse(df, ["a", "b", "c"], None).first()
    assert row["label"] == 1.0 and entries(row["features"]) == [(1, 3.0), (3, 4.0)]


def test_encode_sparse_label_in_the_middle(spark):
    df = spark.createDataFrame([(7, 1, 9)], "a int, b int, c int")
    row = SP.encode_sparse(df, ["a", "c"], "b").first()
    assert row["label"] == 1.0 and entries(row["features"]) == [(1, 7.0), (2, 9.0)]


def test_empty_row_gets_only_the_intercept(spark):
    df = spark.createDataFrame([(1, 0, None)], "y int, a int, b int")
    sparse = SP.encode_sparse(df, ["a", "b"], "y").withColumn("rowid", F.lit(1))
    assert sparse.first()["features"] == []
    long_rows = SP.explode_features(SP.add_bias(sparse)).collect()
    assert [(r["feature"], r["value"]) for r in long_rows] == [(0, 1.0)]


def test_sparse_lines_quarantine_and_order(spark):
    # Made-up sparse lines, including deliberately broken ones.
    lines = spark.createDataFrame(
        [
            ("f", 1, "1 3:2 1:5"),
            ("f", 2, "0"),
            ("f", 3, "   "),
            ("f", 4, "2 1:1"),
            ("f", 5, "1 0:1"),
            ("f", 6, "1 2:1 2:3"),
            ("f", 7, "-1 6:-1\r"),
            ("f", 8, "+1 1:abc"),
        ],
        "file string, line_no bigint, line string",
    )
    good, bad = SP.parse_sparse_lines(lines)
    got = {r["line_no"]: (r["label"], entries(r["features"])) for r in good.collect()}
    assert got == {1: (1, [(1, 5.0), (3, 2.0)]), 2: (0, []), 7: (0, [(6, -1.0)])}
    reasons = {r["line_no"]: r["reason"] for r in bad.collect()}
    assert set(reasons) == {4, 5, 6, 8}
    assert reasons[6] == "repeated index"


def test_label_recoding_leaves_values(spark):
    lines = spark.createDataFrame(
        [("f", 1, "+1 2:1"), ("f", 2, "-1 2:1"), ("f", 3, "0 6:-1")], "file string, line_no bigint, line string"
    )
    got = sorted((r["line_no"], r["label"], r["rest"]) for r in SP.recode_labels(lines).collect())
    assert got == [(1, 1, "2:1"), (2, 0, "2:1"), (3, 0, "6:-1")]


def test_correlation_skips_null_pairs_and_constant_columns(spark):
    df = spark.createDataFrame(
        [(1.0, 0, 7.0), (None, 1, 7.0), (3.0, 1, 7.0), (2.0, 0, 7.0)], "x double, y int, k double"
    )
    got = {r["feature"]: (r["corr"], r["n"]) for r in ST.correlation_screen(df, ["x", "k"], "y").collect()}
    assert got["x"][0] == pytest.approx(0.8660254, abs=1e-6) and got["x"][1] == 3
    assert got["k"][0] is None


def test_rating_floor(spark):
    df = spark.createDataFrame(
        [(1, 2, 0.0, 0.0, 0, 0)],
        "srch_id long, prop_id int, prop_location_score2 double, prop_review_score double, promotional_flag int, prop_starrating int",
    )
    z = P.zscore_attributes(df)
    assert P.weighted_rating(z, 1.0).first()["rating"] == pytest.approx(-11.699, abs=5e-4)
    assert P.weighted_rating(z, 0.5).first()["rating"] == pytest.approx(-10.175, abs=5e-4)


def test_imputation_keeps_zero_reviews(spark):
    df = spark.createDataFrame(
        [(1, 5, None, None, 1, 3), (1, 6, 0.2, 0.0, 0, 4), (1, None, 0.1, 4.0, 0, 2)],
        "srch_id long, prop_id int, prop_location_score2 double, prop_review_score double, promotional_flag int, prop_starrating int",
    )
    got = sorted(tuple(r) for r in P.impute_scores(df).collect())
    assert got == [(1, 5, 0.13083132, 3.8, 1, 3), (1, 6, 0.2, 0.0, 0, 4)]


def test_vector_mean_skips_nulls(spark):
    parts = spark.createDataFrame(
        [(1, [1.0, 2.0], 1.0), (1, [3.0, 6.0], None), (1, None, 3.0), (2, None, None)],
        "srch_id long, factors array<double>, bias double",
    )
    got = {r["srch_id"]: (r["factors"], r["bias"], r["parts"]) for r in ST.average_vectors(parts, "srch_id").collect()}
    assert got[1] == ([2.0, 4.0], 2.0, 3)
    assert got[2] == (None, None, 1)


def test_vector_mean_of_unequal_lengths(spark):
    parts = spark.createDataFrame([(1, [1.0, 2.0, 3.0]), (1, [3.0])], "srch_id long, factors array<double>")
    row = ST.average_vectors(parts, "srch_id", bias=None).first()
    assert row["factors"] == [2.0, 2.0, 3.0]


def test_threshold_tie(spark):
    df = spark.createDataFrame([(0.5,), (None,)], "p double")
    got = df.select(classify(F.col("p"), 0.5, True).alias("a"), classify(F.col("p"), 0.5, False).alias("b")).collect()
    assert [(r["a"], r["b"]) for r in got] == [(1, 0), (0, 0)]


def test_sigmoid_is_safe_at_extreme_margins(spark):
    df = spark.createDataFrame([(800.0,), (-800.0,), (0.0,), (None,)], "m double")
    got = [r[0] for r in df.select(sigmoid(F.col("m"))).collect()]
    assert got[0] == 1.0 and got[1] == 0.0 and got[2] == 0.5 and got[3] is None


def test_unknown_features_add_nothing(spark):
    rows = spark.createDataFrame([(1, [(7, 2.0)]), (2, [(1, 2.0), (7, 5.0)])], f"rowid long, features {SP.FEATURES_TYPE.simpleString()}")
    got = {r["rowid"]: (r["prob"], r["label"]) for r in L.predict_sparse(rows, {1: 0.5}, with_bias=False).collect()}
    assert got[1] == (None, 0)
    assert got[2][0] == pytest.approx(1 / (1 + math.exp(-1.0)))


def test_dense_margin_skips_nulls_zeros_and_missing_weights(spark):
    df = spark.createDataFrame([(2.0, None, 0.0, 3.0)], "a double, b double, c double, d double")
    w = {0: 1.0, 1: 0.5, 2: 10.0, 3: 10.0}
    got = df.select(L.dense_margin(w, ["a", "b", "c", "d"]).alias("m")).first()["m"]
    assert got == 2.0


def test_one_predicted_class(spark):
    df = spark.createDataFrame([(0, 0)] * 24 + [(0, 1)], "predicted int, actual int")
    cells = {(r["predicted"], r["actual"]): r["n"] for r in M.confusion_matrix(df).collect()}
    assert cells == {(0, 0): 24, (0, 1): 1, (1, 0): 0, (1, 1): 0}
    assert M.accuracy(df).first()["accuracy"] == pytest.approx(0.96)
    assert M.misclassification_rate(df).first()["rate"] == pytest.approx(0.04)
    errors = {r["actual"]: r["class_error"] for r in M.class_error(df).collect()}
    assert errors == {0: 0.0, 1: 1.0}


def test_empty_input_gives_null_ratios(spark):
    df = spark.createDataFrame([], "predicted int, actual int")
    assert M.accuracy(df).first()["accuracy"] is None
    assert {r["actual"]: r["class_error"] for r in M.class_error(df).collect()} == {0: None, 1: None}


def test_roc_with_a_tie(spark):
    df = spark.createDataFrame([(0.9, 1), (0.5, 1), (0.5, 0), (0.1, 0)], "probability double, actual int")
    points = sorted((r["fpr"], r["tpr"]) for r in M.roc_curve(df).collect())
    assert points == [(0.0, 0.0), (0.0, 0.5), (0.5, 1.0), (1.0, 1.0)]
    auc = M.roc_auc(df).first()
    assert (auc["positives"], auc["negatives"], auc["auc"]) == (2, 2, 0.875)


def test_roc_of_one_class_is_null(spark):
    df = spark.createDataFrame([(0.9, 0), (0.5, 0)], "probability double, actual int")
    assert M.roc_auc(df).first()["auc"] is None
    assert {r["tpr"] for r in M.roc_curve(df).collect()} == {None}


def test_binned_auc_is_close_to_exact(spark):
    import random

    rng = random.Random(7)
    rows = [(rng.gauss(0.0, 1.0) + (0.8 if y else 0.0), y) for y in [rng.random() < 0.2 for _ in range(4000)]]
    df = spark.createDataFrame([(m, 1.0 / (1.0 + math.exp(-m)), int(y)) for m, y in rows], "margin double, probability double, actual int")
    exact = M.roc_auc(df).first()["auc"]
    approx = M.approx_roc_auc(df).first()["auc"]
    assert abs(exact - approx) < 0.005


def test_rating_errors_skip_missing(spark):
    df = spark.createDataFrame([(1.0, 2.0), (5.0, 2.0), (None, 1.0)], "predicted double, actual double")
    row = M.rating_errors(df).first()
    assert row["n"] == 2 and row["mae"] == 2.0 and row["rmse"] == pytest.approx(2.236068, abs=1e-6)


def test_factor_score_parts(spark):
    df = spark.createDataFrame(
        [([1.0, 2.0], 0.5, [3.0, 4.0], 0.25), (None, None, [3.0, 4.0], 0.25), ([1.0, 2.0], 0.5, None, None), (None, None, None, None)],
        "pu array<double>, bu double, qi array<double>, bi double",
    )
    got = [r[0] for r in df.select(factor_score(1.0, F.col("pu"), F.col("bu"), F.col("qi"), F.col("bi"))).collect()]
    assert got == [12.75, 1.25, 1.5, 1.0]


def _model(spark, users, items, mu=0.0):
    u = spark.createDataFrame(users, "srch_id long, factors array<double>, bias double")
    i = spark.createDataFrame(items, "prop_id int, factors array<double>, bias double")
    return FX.FactorModel(u, i, mu)


def test_recommendations_never_offer_seen_items_or_user_ids(spark):
    model = _model(spark, [(1, [1.0], 0.0), (99, [1.0], 0.0)], [(1, [1.0], 0.0), (2, [2.0], 0.0), (3, [3.0], 0.0)])
    log_rows = spark.createDataFrame([(1, 2)], "srch_id long, prop_id int")
    users = spark.createDataFrame([(1,)], "srch_id long")
    got = [(r["rank"], r["prop_id"]) for r in FX.recommend(users, log_rows, model, 5).orderBy("rank").collect()]
    assert got == [(1, 3), (2, 1)]


def test_not_in_semantics_with_null_seen(spark):
    model = _model(spark, [(1, [1.0], 0.0), (2, [1.0], 0.0)], [(1, [1.0], 0.0), (2, [1.0], 0.0)])
    log_rows = spark.createDataFrame([(1, 1), (1, None)], "srch_id long, prop_id int")
    users = spark.createDataFrame([(1,), (2,), (3,)], "srch_id long")
    pairs = FX.candidate_pairs(users, log_rows, model, not_in=True)
    assert sorted((r["srch_id"], r["prop_id"]) for r in pairs.collect()) == [(2, 1), (2, 2)]


def test_requests_with_their_own_k_and_ties(spark):
    model = _model(spark, [(1, [0.0], 0.0)], [(5, [0.0], 1.0), (4, [0.0], 1.0), (9, [0.0], 2.0)])
    log_rows = spark.createDataFrame([], "srch_id long, prop_id int")
    requests = spark.createDataFrame(
        [(10, 1, None), (11, 1, 2), (12, 1, 0), (13, 7, 3)], "request_id long, srch_id long, k int"
    )
    got = sorted((r["request_id"], r["rank"], r["prop_id"]) for r in FX.recommend_requests(requests, log_rows, model).collect())
    assert got == [(10, 1, 9), (10, 2, 4), (10, 3, 5), (11, 1, 9), (11, 2, 4)]


def test_shared_index_export(spark):
    model = _model(spark, [(1, [1.0], 0.5), (3, None, None)], [(1, [2.0], 0.25), (2, [3.0], None)])
    got = {r["idx"]: (r["Pu"], r["Qi"], r["Bu"], r["Bi"]) for r in FX.export_shared_index(model).collect()}
    assert got == {1: ([1.0], [2.0], 0.5, 0.25), 2: (None, [3.0], None, None), 3: (None, None, None, None)}


def test_shortest_decimal_text(spark):
    df = spark.createDataFrame([(1.0,), (0.0008,), (3.5,), (-35.7734,), (1e-7,), (None,), (12345678.5,)], "v double")
    got = [r[0] for r in df.select(shortest_decimal(F.col("v"))).collect()]
    assert got == ["1", "0.0008", "3.5", "-35.7734", "0.0000001", None, "12345678.5"]


def test_log_drop_lines(spark):
    names = ",".join(S.IMPRESSION_NAMES)
    good_line = ",".join(["7", "2026-01-01 00:00:00"] + ["1"] * 52)
    lines = spark.createDataFrame(
        [
            ("a", 1, names),
            ("a", 2, good_line + "\r"),
            ("a", 3, ""),
            ("a", 4, good_line.replace(",1,", ", 7 ,", 1)),
            ("a", 5, good_line.replace(",1,", ",abc,", 1)),
            ("a", 6, good_line + ",1"),
            ("a", 7, good_line.replace(",1,", ",\\N,", 1).replace(",1,", ",NULL,", 1).replace(",1,", ",,", 1)),
            ("a", 8, good_line.replace(",1,", ",1.5,", 1)),
            ("a", 9, good_line.replace(",1,", ",99999999999,", 1)),
            ("a", 10, good_line),
        ],
        "file string, line_no bigint, line string",
    )
    good, bad = TX.parse_impression_lines(lines)
    rows = {r["line_no"]: r for r in good.collect()}
    assert sorted(rows) == [2, 7, 10]
    assert rows[7]["site_id"] is None and rows[7]["visitor_location_country_id"] is None
    assert rows[7]["visitor_hist_starrating"] is None and rows[7]["visitor_hist_adr_usd"] == 1.0
    assert rows[2]["srch_id"] == 7 and rows[2]["booking_bool"] == 1
    assert sorted(r["line_no"] for r in bad.collect()) == [4, 5, 6, 8, 9]


def test_feature_lines_keep_first_line_and_only_backslash_n_is_null(spark):
    fields = ["0"] * 18 + ["0.5"]
    lines = spark.createDataFrame(
        [("f", 1, ",".join(fields)), ("f", 2, ",".join(["\\N"] + fields[1:])), ("f", 3, ",".join(["NULL"] + fields[1:]))],
        "file string, line_no bigint, line string",
    )
    good, bad = TX.parse_feature_lines(lines)
    assert sorted(r["line_no"] for r in good.collect()) == [1, 2]
    assert [r["line_no"] for r in bad.collect()] == [3]
    cast = {r["line_no"]: r["booking_bool"] for r in TX.cast_feature_fields(lines).collect()}
    assert cast == {1: 0, 2: None, 3: None}
    fields_rows = TX.sentinel_to_null(lines.where("line_no = 2")).where("pos = 1").first()
    assert fields_rows["field"] is None


def test_recommendation_is_the_same_for_any_block_size(spark, monkeypatch):
    # Made-up model with small integer factors, so many scores tie exactly.
    users = [(u, [float(u % 3), float(u % 2)], float(u % 2)) for u in range(1, 40)]
    items = [(i, [float(i % 2), float(i % 3)], float(i % 4) / 2) for i in range(1, 60)]
    model = _model(spark, users, items, mu=0.5)
    model.rank = 2
    log_rows = spark.createDataFrame([(u, i) for u in range(1, 40) for i in range(1, 60) if (u * i) % 7 == 0], "srch_id long, prop_id int")
    wanted = spark.createDataFrame([(u,) for u in range(1, 45)], "srch_id long")
    pairs = FX.candidate_pairs(wanted, log_rows, model).select("srch_id", "prop_id", "predicted")
    joined = sorted(tuple(r) for r in FX.top_k(pairs, 7).select("srch_id", "rank", "prop_id", "predicted").collect())
    whole = sorted(tuple(r) for r in FX.recommend(wanted, log_rows, model, 7).collect())
    monkeypatch.setattr(FX, "ITEM_BLOCK_ROWS", 9)
    monkeypatch.setattr(FX, "USER_BLOCK_ROWS", 11)
    in_tasks = sorted(tuple(r) for r in FX.recommend(wanted, log_rows, model, 7).collect())
    assert whole == in_tasks
    # Users divisible by 7 have seen every item and get no rows.
    assert in_tasks == joined and len(in_tasks) == 34 * 7


def test_rename_by_position_and_mapping(spark):
    df = spark.createDataFrame([(1, 2, 3)], "X0 int, X5 int, file int")
    assert P.rename_columns(df, ["a", "b"]).columns == ["a", "b", "file"]
    assert P.rename_columns(df, {"X5": "b"}).columns == ["X0", "b", "file"]
    with pytest.raises(ValueError):
        P.rename_columns(df, ["a", "b", "c", "d"])


def test_a_bias_that_is_no_number_counts_as_missing(spark, monkeypatch):
    model = _model(spark, [(1, [1.0], 0.0)], [(i, [1.0], float("nan") if i == 3 else float(i)) for i in range(1, 8)], mu=0.0)
    model.rank = 1
    nothing_seen = spark.createDataFrame([], "srch_id long, prop_id int")
    wanted = spark.createDataFrame([(1,)], "srch_id long")
    for rows in (50_000, 2):
        monkeypatch.setattr(FX, "ITEM_BLOCK_ROWS", rows)
        best = FX.recommend(wanted, nothing_seen, model, 7).orderBy("rank").collect()
        assert [r["prop_id"] for r in best] == [7, 6, 5, 4, 2, 1, 3]


def test_pairs_spread_over_blocks(spark):
    users = spark.range(40).withColumnRenamed("id", "srch_id")
    items = spark.range(30).select(F.col("id").cast("int").alias("prop_id"))
    assert FX.blocked_pairs(users, items, item_rows=7, user_rows=9).distinct().count() == 1200
    u, i = FX.in_blocks(users, items, 7, 9)
    assert i.select("_user_block", "_item_block").distinct().count() == 25


def test_pairs_with_few_items_are_formed_by_many_tasks_and_move_each_user_once(spark, monkeypatch):
    monkeypatch.setattr(FX, "PAIRS_PER_TASK", 100)
    users = spark.range(40).withColumnRenamed("id", "srch_id")
    items = spark.range(30).select(F.col("id").cast("int").alias("prop_id"))
    pairs = FX.blocked_pairs(users, items)
    assert pairs.distinct().count() == 1200 and pairs.rdd.getNumPartitions() == 12


def test_number_text_keeps_every_digit(spark):
    rng = random.Random(5)
    values = [1.2345678901234567e-4, 1e-20, -2.5e-7, 1.2345678901e7, 12345678.5, 1e22, 1.5e300, 5e-324, 0.1, -3.0]
    values += [rng.uniform(-1, 1) * 10 ** rng.randint(-30, 30) for _ in range(300)]
    rows = spark.createDataFrame([(v,) for v in values], "v double").select("v", shortest_decimal(F.col("v")).alias("t")).collect()
    assert all(float(r["t"]) == r["v"] and "E" not in r["t"] for r in rows)
    assert {r["v"]: r["t"] for r in rows}[1.2345678901234567e-4] == "0.00012345678901234567"


def test_sparse_text_rules(spark):
    lines = spark.createDataFrame([("f", 1, "+1 1:3d 2:0x1p3 3:2.5"), ("f", 2, "-1 1:-1  2:4 ")], "file string, line_no long, line string")
    parsed = lines.where("line_no = 1").select(SP.parse_features(F.col("line")).alias("x")).first()["x"]
    assert [e["value"] for e in parsed] == [None, None, 2.5]
    recoded = SP.recode_labels(lines).where("line_no = 2").first()
    assert (recoded["label"], recoded["rest"]) == (0, "1:-1  2:4 ")
    ends = spark.createDataFrame([("a\r",), ("a\r\r",)], "line string").select(TX.strip_cr(F.col("line"))).collect()
    assert [r[0] for r in ends] == ["a", "a\r"]


def test_rows_that_differ_only_in_nulls_get_own_keys(spark):
    rows = spark.createDataFrame([(1, None), (None, 1), (None, None)], "a int, b int")
    assert SA.shuffle_key(rows).select("rnd").distinct().count() == 3


def test_row_ids_keep_large_numbers_beside_nulls(spark):
    rows = spark.createDataFrame([(2**60 + 1, 1), (None, 2), (5, 3)], "big long, k int")
    numbered = SA.assign_row_ids(rows, [F.col("k").asc()])
    assert [tuple(r) for r in numbered.orderBy("rowid").collect()] == [(2**60 + 1, 1, 1), (None, 2, 2), (5, 3, 3)]
