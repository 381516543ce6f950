"""Named sets of stored tables that later jobs find, always whole.

A set (such as a split with the model trained on it) is written into a folder
of its own. Publishing it adds one row, in one file, to the list of versions;
until then readers see the version before, so they never meet a mix of two
runs, not even if a job stops halfway. Old versions stay readable.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roomrank.session import TableStore, read_if_there

_VERSIONS = "version long, folder string, published_at timestamp"


class Catalogue:
    """Versions of named table sets under one root folder, which all jobs share."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def begin(self) -> TableStore:
        """A new, empty folder for the tables of one version."""
        return TableStore(self.spark, f"{self.root}/tables/{uuid.uuid4().hex}")

    def publish(self, name: str, store: TableStore) -> int:
        """Make the tables in ``store`` the current version of ``name``; returns its number."""
        newest = self.versions(name).agg(F.max("version")).first()[0]
        version = (newest or 0) + 1
        row = self.spark.range(1).select(F.lit(version).cast("long").alias("version"), F.lit(store.root).alias("folder"), F.current_timestamp().alias("published_at"))
        row.write.mode("append").parquet(f"{self.root}/versions/{name}")
        return version

    def versions(self, name: str) -> DataFrame:
        """(version, folder, published_at) of every published version; no rows for an unknown name."""
        return read_if_there(self.spark, f"{self.root}/versions/{name}", _VERSIONS)

    def find(self, name: str, version: int | None = None) -> TableStore:
        """The tables of the newest version, or of the given one.

        Of versions that two jobs published under one number, the later counts.
        """
        known = self.versions(name)
        if version is not None:
            known = known.where(F.col("version") == version)
        row = known.orderBy(F.desc("version"), F.desc("published_at"), "folder").first()
        if row is None:
            raise LookupError(f"no published version {version or ''} of {name}")
        return TableStore(self.spark, row["folder"])

    def load(self, name: str, table: str, version: int | None = None) -> DataFrame:
        return self.find(name, version).load(table)


def default_catalogue(spark: SparkSession) -> Catalogue:
    """The catalogue in the session's warehouse folder, where sessions with the same warehouse find it."""
    return Catalogue(spark, f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/roomrank")
