"""Structured Streaming jobs over arriving log rows and recommendation requests.

Every job reads a file source (new files in a landing folder), keeps its
progress in a checkpoint folder and writes to an exactly-once sink: Spark's
file sink, or ``foreachBatch`` writes into a folder per batch id that a
replayed batch rewrites with the same rows. Stopping a job at any point and
starting it again with the same checkpoint neither loses nor repeats rows.
Jobs run with ``availableNow``: they take everything that has arrived, stop,
and pick up only newer files on the next run.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roomrank import schema as S
from roomrank.catalogue import Catalogue
from roomrank.operators import factors as FX
from roomrank.operators import linear as L
from roomrank.operators import prepare as P
from roomrank.session import FILES_PER_BATCH, read_if_there
from roomrank.streaming.shown import read_shown_hotels


def _source(spark: SparkSession, landing: str, schema: T.StructType, files_per_batch: int) -> DataFrame:
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch).parquet(landing)


def _run(writer) -> None:
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()


def copy_rows(
    spark: SparkSession, landing: str, target: str, checkpoint: str,
    schema: T.StructType = S.IMPRESSION_SCHEMA, files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Append every arriving row to a Parquet table, exactly once; returns the table."""
    rows = _source(spark, landing, schema, files_per_batch)
    _run(rows.writeStream.format("parquet").option("path", target).option("checkpointLocation", checkpoint))
    return spark.read.schema(schema).parquet(target)


def score_rows(
    spark: SparkSession, landing: str, weights: Mapping[int, float], target: str, checkpoint: str,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Score arriving non-random log rows with a linear booking model (static weights)."""
    rows = _source(spark, landing, S.IMPRESSION_SCHEMA, files_per_batch).where(F.col("random_bool") == 0)
    scored = L.score_dense(rows, weights).select(
        "srch_id", "prop_id", "position", "date_time", "probability", "predicted"
    )
    _run(scored.writeStream.format("parquet").option("path", target).option("checkpointLocation", checkpoint))
    return spark.read.parquet(target)


def running_mean_rating(
    spark: SparkSession, landing: str, target: str, checkpoint: str,
    star_weight: float = 1.0, files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Keep ``(n, mu)`` of the ratings seen so far in checkpointed streaming state.

    A global streaming aggregation keeps the count and sum as state; each
    batch overwrites the one-row result table with the current totals.
    """
    rows = _source(spark, landing, S.IMPRESSION_SCHEMA, files_per_batch)
    totals = P.ratings(rows, star_weight).agg(
        F.count(F.lit(1)).alias("n"), F.sum("rating").alias("total")
    )

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.select("n", F.try_divide(F.col("total"), F.col("n")).alias("mu")).write.mode("overwrite").parquet(target)

    _run(
        totals.writeStream.outputMode("complete")
        .foreachBatch(publish)
        .option("checkpointLocation", checkpoint)
    )
    return spark.read.parquet(target)


def destination_days(
    spark: SparkSession, landing: str, target: str, checkpoint: str, files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Keep searches, clicks, bookings and revenue per destination and day up to date.

    A batch stores one row per destination, day and search under
    ``target/searches``; these rows merge by their highest values, so late and
    repeated log rows can't count twice. The daily table then goes to
    ``target/days`` as a new version, which :func:`read_destination_days` finds.
    """
    rows = _source(spark, landing, S.IMPRESSION_SCHEMA, files_per_batch)
    root, keys, outcomes = target.rstrip("/"), ["srch_destination_id", "day", "srch_id"], ["clicked", "booked", "gross_usd"]

    def update(batch: DataFrame, batch_id: int) -> None:
        found = batch.where("srch_id is not null").select(
            "srch_destination_id", F.substring("date_time", 1, 10).alias("day"), "srch_id",
            F.coalesce((F.col("click_bool") == 1).cast("int"), F.lit(0)).alias("clicked"),
            F.coalesce((F.col("booking_bool") == 1).cast("int"), F.lit(0)).alias("booked"),
            F.coalesce("gross_booking_usd", F.lit(0.0)).alias("gross_usd"),
        )
        merged = found.groupBy(*keys).agg(*[F.max(c).alias(c) for c in outcomes])
        merged.write.mode("overwrite").parquet(f"{root}/searches/batch={batch_id}")
        stored = batch.sparkSession.read.schema(merged.schema).parquet(f"{root}/searches")
        searches = stored.groupBy(*keys).agg(*[F.max(c).alias(c) for c in outcomes])
        days = searches.groupBy("srch_destination_id", "day").agg(F.count("*").alias("searches"), *[F.sum(c).alias(c) for c in outcomes])
        days.write.mode("overwrite").parquet(f"{root}/days/version={batch_id}")

    _run(rows.writeStream.foreachBatch(update).option("checkpointLocation", checkpoint))
    return read_destination_days(spark, target)


def read_destination_days(spark: SparkSession, target: str) -> DataFrame:
    """The newest version of a ``destination_days`` table (empty before the first batch)."""
    schema = "srch_destination_id int, day string, searches bigint, clicked bigint, booked bigint, gross_usd double, version bigint"
    versions = read_if_there(spark, f"{target.rstrip('/')}/days", schema)
    newest = versions.agg(F.max("version")).first()[0]
    return versions.where(F.col("version") == F.lit(newest).cast("long")).drop("version")


REQUEST_SCHEMA = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("srch_id", T.LongType()),
        T.StructField("k", T.IntegerType()),
        T.StructField("requested_at", T.TimestampType()),
    ]
)


def answer_requests(
    spark: SparkSession, landing: str, catalogue: Catalogue, model: FX.FactorModel,
    target: str, checkpoint: str, default_k: int = S.DEFAULT_TOP_K, files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Answer recommendation requests as they arrive, each exactly once.

    What a search was shown comes from the stored table that
    ``keep_shown_hotels`` publishes; a batch reads only the buckets of its searches.

    Requests are not windowed or watermarked, so late ones are answered like
    any other. Each batch writes its answers into ``batch=<id>``; a replayed
    batch rewrites that folder, so no request is answered twice.
    """
    requests = _source(spark, landing, REQUEST_SCHEMA, files_per_batch)

    def answer(batch: DataFrame, batch_id: int) -> None:
        shown = read_shown_hotels(batch.sparkSession, catalogue, batch.select("srch_id"))
        out = FX.recommend_requests(batch, shown, model, default_k)
        out.write.mode("overwrite").parquet(f"{target.rstrip('/')}/batch={batch_id}")

    _run(requests.writeStream.foreachBatch(answer).option("checkpointLocation", checkpoint))
    schema = "request_id bigint, srch_id bigint, rank int, prop_id int, predicted double, batch bigint"
    return read_if_there(spark, target, schema).drop("batch")
