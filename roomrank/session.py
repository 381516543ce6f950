"""Session helpers: the shared work folder, stored tables and table reads.

Jobs that store intermediate tables (models, splits, quarantines) write them
as Parquet under a table root. By default the root lives inside the folder
the cluster names in ``spark.checkpoint.dir``, which must be shared storage
on a cluster. Only a local-mode session without that setting gets a fresh
folder of its own.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one Parquet table ``{data_dir}/{name}.parquet``."""
    return spark.read.parquet(os.path.join(data_dir, f"{name}.parquet"))


#: Files that a stream takes in one batch, so that a backlog is read by many tasks.
FILES_PER_BATCH = 1000


def read_if_there(spark: SparkSession, path: str, schema: T.StructType | str, source: str = "parquet") -> DataFrame:
    """Read a table, or no rows if its folder does not exist yet; other errors are raised."""
    try:
        return spark.read.format(source).schema(schema).load(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def work_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and stored tables of this session.

    Uses the session's checkpoint folder. When none is set and the master is
    local, a fresh folder is made and registered; a cluster session without
    ``spark.checkpoint.dir`` is an error, since a machine-local folder would
    not be visible to executors.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if not sc.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
    folder = tempfile.mkdtemp(prefix="roomrank-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir() or folder


class TableStore:
    """Named Parquet tables under one root folder.

    ``save`` overwrites the table's folder and returns a DataFrame that reads
    the stored rows, so later steps start from the stored table instead of
    recomputing its lineage.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def path(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/{name}"

    def save(self, df: DataFrame, name: str) -> DataFrame:
        df.write.mode("overwrite").parquet(self.path(name))
        return self.spark.read.parquet(self.path(name))

    def load(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path(name))


def default_store(spark: SparkSession) -> TableStore:
    """A table store in a new subfolder of the session's work folder."""
    return TableStore(spark, f"{work_dir(spark).rstrip('/')}/tables-{uuid.uuid4().hex[:12]}")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, unused path in the session's work folder."""
    return f"{work_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"


#: Rows that one task sorts or groups, so that its memory doesn't grow with the table.
ROWS_PER_TASK = 1_000_000


def split_by(df: DataFrame, *keys: str, rows: int, per_task: int | None = None) -> DataFrame:
    """Deal a frame of about ``rows`` rows by ``keys`` to tasks of about ``per_task`` rows.

    Spark sizes the tasks after a shuffle by compressed bytes, and rows that
    compress well can be many times larger in memory. A frame that fits one
    task is returned as it is.
    """
    per_task = per_task or ROWS_PER_TASK
    if rows <= per_task:
        return df
    usual = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(max(usual, -(-rows // per_task)), *keys)


def spread(df: DataFrame) -> DataFrame:
    """Spread a frame over the cluster's cores when it has fewer partitions.

    Iterative fits scan the same cached frame many times; a frame read from
    a few large files would leave most cores idle on every pass. Frames that
    already have at least as many partitions as cores are returned as they
    are, so a large input is never shuffled just for this.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df
