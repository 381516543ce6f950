"""Loading the log's text drops into tables.

* ``load_impressions_csv``: parse the 54-column drops under the declared
  schema, store good rows and the quarantine, report the counts.
* ``overwrite_table``: replace a catalog table's content in one step by
  writing a new version folder and then pointing the table at it.
* ``append_new_drops``: a Structured Streaming job over a landing folder
  that loads each new drop file exactly once; its checkpoint records the
  files already loaded, so a restart resumes where the last run stopped.
"""

from __future__ import annotations

import logging
import uuid
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roomrank.operators.sampling import assign_row_ids as assign_ids
from roomrank.session import FILES_PER_BATCH, default_store, read_if_there, read_table
from roomrank.sources import text as TX

log = logging.getLogger(__name__)

TRAIN_PREFIX = "landing/train/"


def train_drop_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    lines = read_table(spark, data_dir, "csv_lines")
    return lines.where(F.col("file").startswith(TRAIN_PREFIX))


def load_impressions_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed log rows of the train drops with file and line number; bad lines quarantined."""
    store = default_store(spark)
    good, bad = TX.parse_impression_lines(train_drop_lines(spark, data_dir))
    bad = store.save(bad, "impressions_quarantine")
    good = store.save(good, "impressions_loaded")
    log.info("loaded %d lines, rejected %d", good.count(), bad.count())
    return good


def _quote(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def overwrite_table(spark: SparkSession, df: DataFrame, table: str, root: str) -> DataFrame:
    """Replace the table's rows with ``df`` atomically.

    The rows are written to a fresh version folder under ``root``; only when
    that write has finished is the table pointed at the new folder, a single
    catalog change. Readers see the old rows or the new ones, never a mix,
    and a failed write leaves the table as it was. Earlier version folders
    are left in place for the operator to expire.
    """
    version = f"{root.rstrip('/')}/{table}/v-{uuid.uuid4().hex}"
    df.write.mode("errorifexists").parquet(version)
    name = _quote(table)
    if spark.catalog.tableExists(table):
        spark.sql(f"ALTER TABLE {name} SET LOCATION '{version}'")
        spark.sql(f"REFRESH TABLE {name}")
    else:
        spark.sql(f"CREATE TABLE {name} USING parquet LOCATION '{version}'")
    return spark.table(table)


def assign_row_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number the log's rows 1..n by search, place in the list, hotel, price and click."""
    columns = ["srch_id", "position", "prop_id", "price_usd", "click_bool"]
    rows = read_table(spark, data_dir, "impressions").select(*columns)
    return assign_ids(rows, [F.col(c).asc_nulls_first() for c in columns]).select("rowid", *columns)


def load_drop_into_table(spark: SparkSession, lines: DataFrame, table: str, root: str) -> DataFrame:
    """Parse one drop (good lines only; bad ones quarantined) and make it the table's content."""
    good, bad = TX.parse_impression_lines(lines)
    store = default_store(spark)
    store.save(bad, f"{table}_quarantine")
    return overwrite_table(spark, good.drop("file", "line_no"), table, root)


def append_new_drops(
    spark: SparkSession,
    landing: str,
    target: str,
    checkpoint: str,
    quarantine: str,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Load every drop file of ``landing`` not loaded before, then stop.

    A file-source stream lists the landing folder; its checkpoint records
    the files already taken, so each file is handed out once across
    restarts. Each micro-batch reads its files as numbered lines, parses
    them and writes good rows and the quarantine into a folder named after
    the batch id. A batch that is replayed after a failure rewrites the same
    folder with the same rows, so the target stays exactly-once and is only
    ever appended to. Returns the target's rows.
    """
    stream = (
        spark.readStream.format("text")
        .option("maxFilesPerTrigger", files_per_batch)
        .option("lineSep", "\n")
        .load(landing)
        .select(F.col("_metadata.file_path").alias("_path"))
    )

    def load_batch(batch: DataFrame, batch_id: int) -> None:
        # One name per file of the batch (bounded by files_per_batch); the
        # metadata path is a URI, so escapes are decoded back to the name on disk.
        paths = [unquote(r["_path"]) for r in batch.select("_path").distinct().collect()]
        if not paths:
            return
        lines = TX.read_lines(batch.sparkSession, paths, base=landing)
        good, bad = TX.parse_impression_lines(lines)
        good.write.mode("overwrite").parquet(f"{target.rstrip('/')}/batch={batch_id}")
        bad.write.mode("overwrite").parquet(f"{quarantine.rstrip('/')}/batch={batch_id}")

    query = (
        stream.writeStream.foreachBatch(load_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return read_loaded(spark, target)


def read_loaded(spark: SparkSession, target: str) -> DataFrame:
    """The loaded rows of an ``append_new_drops`` target (empty before the first load)."""
    from roomrank.schema import IMPRESSION_COLUMNS
    from pyspark.sql import types as T

    schema = T.StructType(
        [T.StructField("file", T.StringType()), T.StructField("line_no", T.LongType())]
        + [T.StructField(n, t) for n, t in IMPRESSION_COLUMNS]
        + [T.StructField("batch", T.LongType())]
    )
    return read_if_there(spark, target, schema).drop("batch")
