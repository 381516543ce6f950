"""Jobs that must survive stops and reruns: streams, atomic overwrite, incremental drops."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roomrank import schema as S
from roomrank.plans import loading as LD
from roomrank.sources import text as TX
from roomrank.streaming import jobs as ST


def _log_rows(spark, start, count):
    # Made-up log rows: only the ids and a few fields vary.
    rows = []
    for i in range(start, start + count):
        values = {n: None for n in S.IMPRESSION_NAMES}
        values.update(srch_id=i, date_time="2026-01-01 00:00:00", prop_id=i % 5, random_bool=0,
                      booking_bool=i % 2, prop_starrating=3, promotional_flag=1, position=1)
        rows.append(tuple(values[n] for n in S.IMPRESSION_NAMES))
    return spark.createDataFrame(rows, S.IMPRESSION_SCHEMA)


def test_stream_copy_is_exactly_once_across_restarts(spark, tmp_path):
    landing, target, ckpt = (str(tmp_path / p) for p in ("landing", "target", "ckpt"))
    _log_rows(spark, 0, 30).union(_log_rows(spark, 0, 5)).write.parquet(landing)
    assert ST.copy_rows(spark, landing, target, ckpt).count() == 35
    _log_rows(spark, 100, 20).write.mode("append").parquet(landing)
    assert ST.copy_rows(spark, landing, target, ckpt).count() == 55
    again = ST.copy_rows(spark, landing, target, ckpt)
    assert again.count() == 55
    assert again.groupBy("srch_id").count().where("count > 1").count() == 5


def test_running_mean_keeps_state_across_restarts(spark, tmp_path):
    landing, target, ckpt = (str(tmp_path / p) for p in ("landing", "target", "ckpt"))
    first, second = _log_rows(spark, 0, 40), _log_rows(spark, 40, 25)
    first.write.parquet(landing)
    ST.running_mean_rating(spark, landing, target, ckpt)
    second.write.mode("append").parquet(landing)
    row = ST.running_mean_rating(spark, landing, target, ckpt).first()
    from roomrank.operators.prepare import ratings

    expected = ratings(first.union(second)).agg(F.count(F.lit(1)), F.avg("rating")).first()
    assert row["n"] == expected[0] and row["mu"] == pytest.approx(expected[1])


def test_daily_counts_ignore_rows_that_arrive_again(spark, tmp_path):
    landing, target, ckpt = (str(tmp_path / p) for p in ("landing", "target", "ckpt"))
    _log_rows(spark, 0, 10).write.parquet(landing)
    assert ST.destination_days(spark, landing, target, ckpt).first()["searches"] == 10
    _log_rows(spark, 5, 10).write.mode("append").parquet(landing)
    for _ in range(2):
        rows = ST.destination_days(spark, landing, target, ckpt).collect()
        assert [(r["day"], r["searches"], r["clicked"], r["booked"], r["gross_usd"]) for r in rows] == [("2026-01-01", 15, 0, 7, 0.0)]


def test_overwrite_is_all_or_nothing(spark, tmp_path):
    root = str(tmp_path / "tables")
    old = spark.createDataFrame([(1,), (2,)], "v int")
    LD.overwrite_table(spark, old, "swap_target", root)
    bad = spark.range(3).select((F.lit(1) / F.lit(0)).cast("int").alias("v"))
    with pytest.raises(Exception):
        LD.overwrite_table(spark, bad, "swap_target", root)
    assert sorted(r["v"] for r in spark.table("swap_target").collect()) == [1, 2]
    new = spark.createDataFrame([(7,)], "v int")
    LD.overwrite_table(spark, new, "swap_target", root)
    LD.overwrite_table(spark, new, "swap_target", root)
    assert [r["v"] for r in spark.table("swap_target").collect()] == [7]


def test_drops_load_each_file_once(spark, tmp_path):
    landing, target, ckpt, bad = (str(tmp_path / p) for p in ("landing", "target", "ckpt", "bad"))
    good_line = ",".join(["7", "2026-01-01 00:00:00"] + ["1"] * 52)
    # Made-up drop files; the second carries one broken line.
    first = [("drop_a.csv", 1, good_line), ("drop_a.csv", 2, good_line)]
    second = [("drop_b.csv", 1, good_line), ("drop_b.csv", 2, "not,a,row")]
    schema = T.StructType([T.StructField("file", T.StringType()), T.StructField("line_no", T.LongType()), T.StructField("line", T.StringType())])
    TX.write_lines_by_file(spark.createDataFrame(first, schema), landing)
    assert LD.append_new_drops(spark, landing, target, ckpt, bad).count() == 2
    TX.write_lines_by_file(spark.createDataFrame(second, schema), landing, mode="append")
    loaded = LD.append_new_drops(spark, landing, target, ckpt, bad)
    assert sorted((r["file"], r["line_no"]) for r in loaded.collect()) == [("drop_a.csv", 1), ("drop_a.csv", 2), ("drop_b.csv", 1)]
    assert LD.append_new_drops(spark, landing, target, ckpt, bad).count() == 3
    assert spark.read.parquet(bad).count() == 1
