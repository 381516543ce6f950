"""Splits are exact and disjoint, keys and row ids do not depend on partitioning."""

from pyspark.sql import functions as F

from roomrank.operators import sampling as SA


def test_split_sizes_for_eleven_rows(spark):
    df = spark.range(11).withColumnRenamed("id", "k")
    keyed = SA.shuffle_key(df, 31, key=["k"])
    a, b = SA.train_test_sizes(11)
    ordered = SA.split_by_rank(keyed, "rnd", [a, b], ["train", "test"])
    counts = {r["split"]: r["count"] for r in ordered.groupBy("split").count().collect()}
    assert counts == {"train": 8, "test": 3}
    a, b = SA.sampled_sizes(11)
    sampled = SA.split_by_rank(keyed, "rnd", [a, b], ["train", "test"], rest_label="unused")
    counts = {r["split"]: r["count"] for r in sampled.groupBy("split").count().collect()}
    assert counts == {"train": 8, "test": 2, "unused": 1}


def test_split_membership_survives_repartitioning(spark):
    df = spark.range(5000).select((F.col("id") % 97).alias("a"), (F.col("id") % 13).alias("b"))
    one = SA.shuffle_key(df.coalesce(1), 31)
    many = SA.shuffle_key(df.repartition(17), 31)
    def split(keyed):
        out = SA.split_by_rank(keyed, "rnd", [4000, 1000], ["train", "test"], buckets=64)
        return sorted((r["a"], r["b"], r["rnd"], r["split"]) for r in out.collect())
    s1, s2 = split(one), split(many)
    assert s1 == s2
    assert sum(1 for r in s1 if r[3] == "train") == 4000
    train = [r[2] for r in s1 if r[3] == "train"]
    test = [r[2] for r in s1 if r[3] == "test"]
    assert min(train) > max(test)


def test_copies_get_their_own_draws(spark):
    df = spark.createDataFrame([(1, "x")] * 7 + [(2, "y")], "a int, b string")
    keyed = SA.shuffle_key(df, 31).collect()
    assert len(keyed) == 8
    assert len({r["rnd"] for r in keyed}) == 8
    assert all(0.0 <= r["rnd"] < 1.0 for r in keyed)


def test_hot_group_is_numbered_in_chunks(spark):
    df = spark.createDataFrame([(5,)] * 25 + [(6,)] * 2, "v int")
    numbered = SA.number_copies(df, chunk=4).collect()
    fives = sorted(r["copy_no"] for r in numbered if r["v"] == 5)
    assert fives == list(range(1, 26))
    assert sorted(r["copy_no"] for r in numbered if r["v"] == 6) == [1, 2]


def test_split_rejects_sizes_above_the_row_count(spark):
    import pytest

    keyed = SA.shuffle_key(spark.range(5).withColumnRenamed("id", "k"), 31, key=["k"])
    with pytest.raises(ValueError):
        SA.split_by_rank(keyed, "rnd", [4, 2], ["train", "test"])


def test_row_ids_are_gapless_and_ordered_with_a_hot_key(spark):
    # A third of the rows share one order key.
    df = spark.range(3000).select(
        F.when(F.col("id") % 3 == 0, F.lit(42)).otherwise(F.col("id")).alias("k"), F.col("id").alias("payload")
    )
    ids = SA.assign_row_ids(df.repartition(5), [F.col("k").asc()], partitions=6).collect()
    assert sorted(r["rowid"] for r in ids) == list(range(1, 3001))
    by_id = sorted(ids, key=lambda r: r["rowid"])
    keys = [r["k"] for r in by_id]
    assert keys == sorted(keys)


def test_row_ids_put_nulls_first(spark):
    df = spark.createDataFrame([(2,), (None,), (1,), (None,)], "k int")
    got = sorted((r["rowid"], r["k"]) for r in SA.assign_row_ids(df, [F.col("k").asc_nulls_first()]).collect())
    assert [k for _, k in got] == [None, None, 1, 2]


def test_prefix_sums_match_a_running_total(spark):
    df = spark.range(1, 501).select(F.col("id").alias("t"), (F.col("id") % 7).alias("v"))
    out = sorted((r["t"], r["v_cum"]) for r in SA.prefix_sums(df, [F.col("t").asc()], ["v"], partitions=9).collect())
    running, expected = 0, []
    for t in range(1, 501):
        running += t % 7
        expected.append((t, running))
    assert out == expected
