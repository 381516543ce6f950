"""Batches of texts that fit into a worker's memory."""

from __future__ import annotations

from pyspark.sql import DataFrame

ROWS_KEY = "spark.sql.execution.arrow.maxRecordsPerBatch"
#: Texts are long and uneven, so a batch of Spark's usual size can take gigabytes.
BATCH_ROWS = 1000


def bound_batches(df: DataFrame) -> DataFrame:
    """Let the session pass at most ``BATCH_ROWS`` rows at a time to Python; smaller settings stay."""
    conf = df.sparkSession.conf
    if not 0 < int(conf.get(ROWS_KEY, "10000")) <= BATCH_ROWS:
        conf.set(ROWS_KEY, str(BATCH_ROWS))
    return df
