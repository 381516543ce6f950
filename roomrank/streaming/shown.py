"""A stored table of the hotels that each search was shown, kept up to date by a stream.

Each batch adds one part for every bucket of searches that it touches. Parts of
a bucket merge by their earliest and highest values, so rows may arrive late,
repeatedly or corrected, and a repeated batch changes nothing. Once a bucket
has several parts, the next batch writes it whole, and readers skip what came
before. Readers of a few searches open only the buckets of these.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roomrank import schema as S
from roomrank.catalogue import Catalogue
from roomrank.session import FILES_PER_BATCH, TableStore, read_if_there

#: The name under which the catalogue lists the table.
NAME = "shown_hotels"
#: Successive search ids that share a bucket, parts before a bucket is written whole, buckets that a reader names one by one.
SEARCHES_PER_BUCKET, PARTS, NAMED_BUCKETS = 10_000, 8, 1000

_PART = "srch_id bigint, prop_id int, first_shown string, position int, clicked int, booked int, batch bigint, bucket bigint, whole int"


def _bucket() -> Column:
    return F.floor(F.col("srch_id") / SEARCHES_PER_BUCKET)


def _merge(rows: DataFrame) -> DataFrame:
    return rows.groupBy("srch_id", "prop_id").agg(
        F.min("first_shown").alias("first_shown"), F.min("position").alias("position"), F.max("clicked").alias("clicked"), F.max("booked").alias("booked")
    )


def _files(spark: SparkSession, store: TableStore) -> DataFrame:
    """(batch, bucket, whole) of every stored file, from the names of its folders: a row a file, and none is opened."""
    files = read_if_there(spark, store.path("parts"), "path string, modificationTime timestamp, length bigint, content binary", "binaryFile")
    folders = r"/batch=(\d+)/bucket=(-?\d+)/whole=(\d)/[^/]*$"
    return files.select(*[F.regexp_extract("path", folders, i).cast("bigint").alias(c) for i, c in enumerate(["batch", "bucket", "whole"], 1)])


def _that_count(parts: DataFrame, files: DataFrame) -> DataFrame:
    """Of each bucket the last whole part and those behind it."""
    last = files.where("whole = 1").groupBy("bucket").agg(F.max("batch").alias("since"))
    return parts.join(F.broadcast(last), "bucket", "left").where("since is null or batch >= since").drop("since")  # a row a bucket


def keep_shown_hotels(spark: SparkSession, landing: str, catalogue: Catalogue, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Take in all log rows that arrived in ``landing`` since the last run; returns the whole table.

    The first run publishes the table, with its checkpoint beside it; later
    runs find both by name. Rows without a search or hotel are left out.
    """
    try:
        store = catalogue.find(NAME)
    except LookupError:
        store = catalogue.begin()
        catalogue.publish(NAME, store)

    def update(batch: DataFrame, batch_id: int) -> None:
        def happened(flag: str) -> Column:
            return F.coalesce((F.col(flag) == 1).cast("int"), F.lit(0))

        new = batch.where("srch_id is not null and prop_id is not null").select(
            "srch_id", "prop_id", F.col("date_time").alias("first_shown"), "position", happened("click_bool").alias("clicked"), happened("booking_bool").alias("booked")
        )
        files = _files(batch.sparkSession, store).where(F.col("batch") < batch_id)
        many = _that_count(files, files).select("bucket", "batch").distinct().groupBy("bucket").count().where(F.col("count") >= PARTS)
        full = F.broadcast(many.select("bucket", F.lit(1).alias("whole")))
        stored = read_if_there(batch.sparkSession, store.path("parts"), _PART).where(F.col("batch") < batch_id)
        old = _that_count(stored.drop("whole").join(full, "bucket"), files).select(*new.columns)
        rows = _merge(new.unionByName(old)).withColumn("bucket", _bucket()).join(full, "bucket", "left")
        rows.fillna(0, ["whole"]).repartition("bucket").write.mode("overwrite").partitionBy("bucket", "whole").parquet(store.path(f"parts/batch={batch_id}"))

    source = spark.readStream.schema(S.IMPRESSION_SCHEMA).option("maxFilesPerTrigger", files_per_batch).parquet(landing)
    source.writeStream.foreachBatch(update).option("checkpointLocation", store.path("checkpoint")).trigger(availableNow=True).start().awaitTermination()
    return read_shown_hotels(spark, catalogue)


def read_shown_hotels(spark: SparkSession, catalogue: Catalogue, searches: DataFrame | None = None) -> DataFrame:
    """(srch_id, prop_id, first_shown, position, clicked, booked), of all searches or those of ``searches`` (srch_id)."""
    store = catalogue.find(NAME)
    parts = _that_count(read_if_there(spark, store.path("parts"), _PART), _files(spark, store))
    if searches is not None:
        buckets = [row[0] for row in searches.where("srch_id is not null").select(_bucket()).distinct().limit(NAMED_BUCKETS + 1).collect()]
        if len(buckets) <= NAMED_BUCKETS:
            parts = parts.where(F.col("bucket").isin(buckets))
        parts = parts.join(searches.select("srch_id").distinct(), "srch_id", "left_semi")
    return _merge(parts)
