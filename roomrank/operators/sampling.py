"""Seeded shuffle keys, exact-size splits and gapless row numbers.

Nothing here sends all rows through one task:

* ``number_copies`` numbers identical rows 1..c after a map-side combined
  count, then fans hot groups out in chunks, so a row repeated a billion
  times is spread over many tasks.
* ``shuffle_key`` hashes (seed, row values, copy number) into a uniform
  double, so the key is the same on every rerun and any partitioning.
* ``split_by_rank`` finds the exact cut between the a highest keys and the
  rest with a histogram of the (uniform) key and ranks only the rows of the
  one boundary bucket, instead of sorting everything.
* ``assign_row_ids`` numbers rows 1..n in any order by range-partitioning,
  counting each partition and adding the counts of earlier partitions.
"""

from __future__ import annotations

import math
from fractions import Fraction
from collections.abc import Callable, Sequence

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from roomrank import schema as S
from roomrank.functions.columns import seeded_uniform

COPY_CHUNK = 100_000


def number_copies(df: DataFrame, col: str = "copy_no", chunk: int = COPY_CHUNK) -> DataFrame:
    """Each row once per occurrence with ``copy_no`` 1..c among identical rows.

    Identical rows are counted with a partial (map-side) aggregation. A
    distinct row with at most ``chunk`` copies is expanded where it lands.
    A hot row is first cut into chunks of ``chunk`` copies that are spread
    over partitions and expanded there, so no task expands a hot group
    alone; only those few chunk rows take the extra shuffle.
    """
    cols = df.columns
    counted = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("_copies"))
    small = counted.where(F.col("_copies") <= F.lit(chunk)).select(
        *cols, F.explode(F.sequence(F.lit(1).cast("long"), F.col("_copies"))).alias(col)
    )
    hot = counted.where(F.col("_copies") > F.lit(chunk)).select(
        *cols,
        "_copies",
        F.explode(F.sequence(F.lit(0), F.floor((F.col("_copies") - 1) / F.lit(chunk)).cast("int"))).alias("_chunk"),
    )
    hot = hot.repartition(F.col("_chunk"), *[F.col(c) for c in cols])
    first = F.col("_chunk") * F.lit(chunk) + F.lit(1)
    last = F.least(F.col("_copies"), (F.col("_chunk") + F.lit(1)) * F.lit(chunk))
    spread_hot = hot.select(*cols, F.explode(F.sequence(first.cast("long"), last.cast("long"))).alias(col))
    return small.unionByName(spread_hot)


def shuffle_key(df: DataFrame, seed: int = S.SEED, col: str = "rnd", key: Sequence[str] | None = None) -> DataFrame:
    """Add a seeded uniform key in [0, 1) to every row.

    With ``key`` naming a unique key, the draw hashes (seed, key). Without
    one, identical rows are first numbered (``number_copies``) so that every
    occurrence gets its own independent draw.
    """
    if key:
        return df.withColumn(col, seeded_uniform(seed, list(key)))
    numbered = number_copies(df, "_copy_no")
    return numbered.withColumn(col, seeded_uniform(seed, [*df.columns, "_copy_no"])).drop("_copy_no")


def split_by_rank(
    df: DataFrame,
    key: str,
    sizes: Sequence[int] | Callable[[int], Sequence[int]],
    labels: Sequence[str],
    rest_label: str | None = None,
    tiebreak: Sequence[str] = (),
    buckets: int = 1 << 16,
) -> DataFrame:
    """Label rows by their rank in descending ``key`` order.

    The first ``sizes[0]`` ranks get ``labels[0]``, the next ``sizes[1]``
    ``labels[1]`` and so on; later ranks get ``rest_label`` or are dropped
    when it is None. ``sizes`` may be a function of the row count, which
    then comes from the same aggregation as the bucket sizes. ``key`` must be roughly uniform on [0, 1) (a seeded
    hash), so equal-width buckets are balanced. One aggregation gives the
    bucket sizes, a few hundred kilobytes at most; only the rows in the
    buckets that hold a cut are ranked exactly, by (key desc, tiebreak...).
    """
    bucket = F.least(F.floor(F.col(key) * F.lit(buckets)), F.lit(buckets - 1)).cast("int")
    with_bucket = df.withColumn("_bucket", bucket)
    hist = with_bucket.groupBy("_bucket").count().collect()
    counts = sorted(((int(r["_bucket"]), int(r["count"])) for r in hist), reverse=True)
    total = sum(n for _, n in counts)
    if callable(sizes):
        sizes = sizes(total)
    if len(sizes) != len(labels):
        raise ValueError("one label per size")
    cuts: list[int] = []
    running = 0
    for size in sizes:
        if size < 0:
            raise ValueError("sizes must not be negative")
        running += int(size)
        cuts.append(running)
    if running > total:
        raise ValueError(f"split sizes {list(sizes)} exceed the {total} input rows")

    def label_of(rank: int) -> str | None:
        lower = 0
        for cut, label in zip(cuts, labels):
            if lower < rank <= cut:
                return label
            lower = cut
        return rest_label

    # Walk buckets from high keys to low. A bucket whose ranks all fall under
    # one label is labelled whole; a bucket that holds a cut is ranked exactly.
    # Labels follow rank order, so each label covers one run of buckets (empty
    # buckets in between hold no rows).
    whole_ranges: list[tuple[int, int, str | None]] = []
    boundary_starts: dict[int, int] = {}
    before = 0
    for b, n in counts:
        first, last = before + 1, before + n
        if label_of(first) == label_of(last):
            lab = label_of(first)
            if whole_ranges and whole_ranges[-1][2] == lab:
                whole_ranges[-1] = (b, whole_ranges[-1][1], lab)
            else:
                whole_ranges.append((b, b, lab))
        else:
            boundary_starts[b] = before
        before += n

    def rank_label(rank: Column) -> Column:
        expr = F.lit(rest_label) if rest_label is not None else F.lit(None).cast("string")
        lower = 0
        conds = []
        for cut, label in zip(cuts, labels):
            conds.append(((rank > F.lit(lower)) & (rank <= F.lit(cut)), label))
            lower = cut
        for cond, label in reversed(conds):
            expr = F.when(cond, F.lit(label)).otherwise(expr)
        return expr

    whole_label = F.lit(None).cast("string")
    for lo, hi, lab in whole_ranges:
        if lab is not None:
            whole_label = F.when(F.col("_bucket").between(lo, hi), F.lit(lab)).otherwise(whole_label)
    in_boundary = F.col("_bucket").isin(sorted(boundary_starts)) if boundary_starts else F.lit(False)
    whole = with_bucket.where(~in_boundary).withColumn("split", whole_label)
    out = whole
    if boundary_starts:
        start_map = F.create_map(*[x for b, s0 in boundary_starts.items() for x in (F.lit(b), F.lit(s0))])
        ties = [F.col(c).asc_nulls_first() for c in tiebreak or df.columns]
        w = Window.partitionBy("_bucket").orderBy(F.col(key).desc(), *ties)
        edge = (
            with_bucket.where(in_boundary)
            .withColumn("_rank", start_map[F.col("_bucket")] + F.row_number().over(w))
            .withColumn("split", rank_label(F.col("_rank")))
            .drop("_rank")
        )
        out = whole.unionByName(edge)
    out = out.drop("_bucket")
    return out if rest_label is not None else out.where(F.col("split").isNotNull())


def train_test_sizes(n: int, train_share: float = S.TRAIN_SHARE) -> tuple[int, int]:
    """``floor(share * n)`` training rows and the remainder for testing."""
    train = math.floor(Fraction(str(train_share)) * n)
    return train, n - train


def sampled_sizes(n: int, train_share: float = S.TRAIN_SHARE) -> tuple[int, int]:
    """``floor(0.8n)`` training and ``floor(0.2n)`` test rows, as drawn by sampling."""
    share = Fraction(str(train_share))
    train = math.floor(share * n)
    test = math.floor((1 - share) * n)
    return train, test


def assign_row_ids(
    df: DataFrame,
    order: Sequence[Column],
    col: str = "rowid",
    partitions: int | None = None,
    tiebreak: bool = True,
) -> DataFrame:
    """Number rows 1..n without gaps or repeats in the given order.

    Rows are range-partitioned on the order (plus a hash of the whole row,
    so a hot key is split across partitions) and sorted within partitions.
    The partition sizes, one number per partition, give each partition's
    first id, to which each row's position in its partition is added.
    The partitioned rows are checkpointed to the shared checkpoint folder,
    so both passes read the same stored rows and a lost executor cannot
    move a row to another partition between them.
    """
    spark = df.sparkSession
    from roomrank.session import work_dir

    work_dir(spark)
    parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = list(order)
    if tiebreak:
        keys.append(F.xxhash64(*[F.col(c) for c in df.columns]).asc())
    ranged = df.repartitionByRange(parts, *keys).sortWithinPartitions(*keys).checkpoint(eager=True)
    sizes = ranged.groupBy(F.spark_partition_id().alias("pid")).count().collect()
    offsets: dict[int, int] = {}
    running = 0
    for row in sorted(sizes, key=lambda r: r["pid"]):
        offsets[int(row["pid"])] = running
        running += int(row["count"])
    first = F.lit([offsets.get(pid, 0) for pid in range(max(offsets, default=0) + 1)])
    position = F.monotonically_increasing_id().bitwiseAND((1 << 33) - 1)  # the lower bits count within a partition
    return ranged.withColumn(col, F.get(first, F.spark_partition_id()) + position + F.lit(1).cast("long"))


def prefix_sums(
    df: DataFrame,
    order: Sequence[Column],
    values: Sequence[str],
    suffix: str = "_cum",
    partitions: int | None = None,
) -> DataFrame:
    """Running sums of ``values`` in the given order, inclusive of each row.

    Same plan as ``assign_row_ids``: range partitions, per-partition totals
    (one row per partition), then a per-partition cumulative sum plus the
    totals of earlier partitions. Meant for aggregated inputs (one row per
    distinct score or bin); the partitions are persisted rather than
    checkpointed, which keeps both passes on one physical plan whose range
    bounds are fixed once it runs, including when a lost block is recomputed.
    """
    spark = df.sparkSession
    parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(parts, *order).sortWithinPartitions(*order).persist(StorageLevel.MEMORY_AND_DISK)
    totals = ranged.groupBy(F.spark_partition_id().alias("pid")).agg(
        *[F.sum(F.col(v)).alias(v) for v in values]
    ).collect()
    offsets: dict[int, list[float]] = {}
    running = [0] * len(values)
    for row in sorted(totals, key=lambda r: r["pid"]):
        offsets[int(row["pid"])] = list(running)
        running = [a + (row[v] or 0) for a, v in zip(running, values)]
    fields = list(ranged.schema.fields)
    value_types = {f.name: f.dataType for f in fields}
    out_fields = fields + [T.StructField(v + suffix, value_types[v], True) for v in values]

    def run(batches):
        from pyspark import TaskContext

        pid = TaskContext.get().partitionId()
        carry = list(offsets.get(pid, [0] * len(values)))
        for pdf in batches:
            for i, v in enumerate(values):
                cum = pdf[v].fillna(0).cumsum() + carry[i]
                if len(pdf):
                    carry[i] = cum.iloc[-1]
                pdf[v + suffix] = cum
            yield pdf

    return ranged.mapInPandas(run, T.StructType(out_fields))
