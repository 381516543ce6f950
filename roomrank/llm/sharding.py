"""Deal rows to numbered shards by jump consistent hashing.

A row's key and the number of shards decide its shard. Seen over a growing
number of shards, a key jumps ever further, and only ever into a new shard, so
adding a shard moves just the share of rows that fills it. No table of shards
or ranges is kept. Only DataFrame operations are used.

Null keys count as one key of their own, null texts as empty. Repeated rows
each get a place. Keys of different types with the same text count as equal.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roomrank.session import work_dir

#: Rows that are numbered together; a power of two, so that no group spans two input partitions.
ROWS_NUMBERED_TOGETHER = 2**17


def jump_shard(key: Column, shards: int) -> Column:
    """The shard, from 0, that holds ``key`` among ``shards`` of them.

    From shard b the next jump goes to (b + 1) / r with r drawn evenly from
    (0, 1] by key and b; the last jump below ``shards`` counts.
    """
    key = F.coalesce(key.cast("string"), F.lit("\0"))

    def jump(at: Column) -> Column:
        drawn = (F.shiftrightunsigned(F.xxhash64(key, at), 33) + 1) / F.lit(float(2**31))
        return F.floor((at + 1) / drawn)

    def follow(state: Column, _: Column) -> Column:
        return F.when(state["next"] < shards, F.struct(state["next"].alias("at"), jump(state["next"]).alias("next"))).otherwise(state)

    first = F.lit(0).cast("long")
    start = F.struct(first.alias("at"), jump(first).alias("next"))
    # Every jump goes at least one shard further, so there are fewer jumps than shards.
    return F.aggregate(F.sequence(F.lit(1), F.lit(shards)), start, follow, lambda s: s["at"].cast("int"))


def place_documents(docs: DataFrame, shards: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, size, text_crc32, shard, slot, grown_shard) of every row.

    ``size`` is the text's UTF-8 bytes plus 1 and ``slot`` numbers the rows of
    a shard from 0 without gaps. ``grown_shard`` is the row's place once there
    is one more shard.
    """
    work_dir(docs.sparkSession)
    text, key = F.coalesce(F.col(text_col), F.lit("")), F.col(id_col)
    placed = docs.select(
        key.alias("doc_id"),
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        jump_shard(key, shards).alias("shard"),
        jump_shard(key, shards + 1).alias("grown_shard"),
        F.monotonically_increasing_id().alias("row"),
    ).checkpoint()  # row numbers must not change between the two reads below
    placed = placed.withColumn("block", F.floor(F.col("row") / ROWS_NUMBERED_TOGETHER))
    blocks = placed.groupBy("shard", "block").agg(F.count("*").alias("rows"))
    before = Window.partitionBy("shard").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.select("shard", "block", F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("first"))
    inside = F.row_number().over(Window.partitionBy("shard", "block").orderBy("row")) - 1
    return placed.withColumn("inside", inside).join(blocks, ["shard", "block"]).select(
        "doc_id", "size", "text_crc32", "shard", (F.col("first") + F.col("inside")).alias("slot"), "grown_shard"
    )


def write_shards(docs: DataFrame, path: str, shards: int, id_col: str = "doc_id", shard_col: str = "shard") -> None:
    """Write whole rows as Parquet, one folder a shard; rows go straight from input tasks to files."""
    docs.withColumn(shard_col, jump_shard(F.col(id_col), shards)).write.partitionBy(shard_col).parquet(path)
