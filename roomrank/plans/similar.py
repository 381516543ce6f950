"""Hotels that the same guests like."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roomrank.plans.guests import counted_ratings
from roomrank.session import read_table


def similar_hotels(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """For every rated hotel the k others most like it: (prop_id, rank, similar_prop_id, similarity, guests).

    Hotels are alike if guests rate both above or both below their own mean.
    Each pair of hotels is summed up once, in the tasks that form it, before
    anything but the sums is shuffled.
    """
    ratings = counted_ratings(read_table(spark, data_dir, "guest_ratings"))
    means = ratings.groupBy("guest_id").agg(F.avg("rating").alias("mean"))
    off = ratings.join(means, "guest_id").select("guest_id", "prop_id", F.round(F.col("rating") - F.col("mean"), 9).alias("off"))
    other = off.select("guest_id", F.col("prop_id").alias("similar_prop_id"), F.col("off").alias("other"))
    pairs = off.join(other, "guest_id").where("prop_id < similar_prop_id").groupBy("prop_id", "similar_prop_id").agg(
        F.sum(F.col("off") * F.col("other")).alias("both"), F.count("*").alias("guests")
    )
    size = off.groupBy("prop_id").agg(F.sum(F.col("off") ** 2).alias("size"))
    sized = pairs.where("both > 0").join(size, "prop_id").join(size.select(F.col("prop_id").alias("similar_prop_id"), F.col("size").alias("other")), "similar_prop_id")
    alike = F.round(F.coalesce(F.try_divide("both", F.sqrt(F.col("size") * F.col("other"))), F.lit(0.0)), 9)
    found = sized.select("prop_id", "similar_prop_id", alike.alias("similarity"), "guests").where("similarity > 0")
    ways = F.array(F.struct("prop_id", "similar_prop_id"), F.struct(F.col("similar_prop_id").alias("prop_id"), F.col("prop_id").alias("similar_prop_id")))
    both_ways = found.select(F.inline(ways), "similarity", "guests")
    best = Window.partitionBy("prop_id").orderBy(F.desc("similarity"), "similar_prop_id")
    return both_ways.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("prop_id", "rank", "similar_prop_id", "similarity", "guests")
