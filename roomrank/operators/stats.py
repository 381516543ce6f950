"""Aggregations: correlation screen, model averaging, global means.

Every function is one grouped or global aggregation, so Spark runs it as a
partial (map-side) aggregate followed by a small final merge; a hot key is
combined before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roomrank import schema as S


def correlation_screen(df: DataFrame, columns: Sequence[str] = tuple(S.SCREEN_COLUMNS), label: str = S.LABEL) -> DataFrame:
    """Pearson correlation of each column with the label, in one scan.

    Each row is unpivoted into one ``(feature, x, y)`` row per column inside
    the scan stage and grouped by feature; the partial aggregation leaves one
    row per column and task before the shuffle, and four aggregates per
    group stay inside generated code (one aggregate per column and
    statistic in a single wide row does not). Pairs with a NULL on either
    side are skipped column by column. The correlation is NULL when either
    side has zero variance or fewer than two pairs remain (``try_divide``
    instead of ``corr``, which fails on a constant column under ANSI mode).
    """
    y = F.col(label).cast("double")
    pairs = F.inline(
        F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).cast("double").alias("x")) for c in columns])
    )
    long_rows = df.select(y.alias("_y"), pairs)
    return long_rows.groupBy("feature").agg(
        F.try_divide(F.regr_sxy("_y", "x"), F.sqrt(F.regr_sxx("_y", "x") * F.regr_syy("_y", "x"))).alias("corr"),
        F.regr_count("_y", "x").cast("long").alias("n"),
    )


def average_weights(parts: DataFrame, key: str = "feature", value: str = "weight") -> DataFrame:
    """Merge partial models: mean weight per feature over the trainers that have it."""
    return parts.groupBy(key).agg(
        F.avg(value).alias(value), F.count(value).alias("trainers")
    )


def max_array_length(parts: DataFrame, col: str = "factors") -> int:
    """Longest array in the column (0 when all are NULL)."""
    value = parts.agg(F.max(F.size(col))).first()[0]
    return max(int(value or 0), 0)


def average_vectors(parts: DataFrame, key: str, col: str = "factors", bias: str | None = "bias", length: int | None = None) -> DataFrame:
    """Element-wise mean of arrays per key, plus the mean bias and part count.

    Position p averages the arrays that have a position p; the result is as
    long as the key's longest array, or NULL when the key has no array. The
    array length bound (the model rank) comes from one cheap aggregation
    when not given, so the merge is a single grouped aggregation with a
    fixed number of columns.
    """
    n = length if length is not None else max_array_length(parts, col)
    aggs = [F.avg(F.get(F.col(col), F.lit(p))).alias(f"_p{p}") for p in range(n)]
    aggs.append(F.max(F.size(col)).alias("_len"))
    if bias:
        aggs.append(F.avg(bias).alias("bias"))
    aggs.append(F.count(F.lit(1)).alias("parts"))
    grouped = parts.groupBy(key).agg(*aggs)
    vector = F.array(*[F.col(f"_p{p}") for p in range(n)]) if n else F.array().cast("array<double>")
    factors = F.when(F.col("_len") > 0, F.slice(vector, 1, F.col("_len"))).cast("array<double>")
    out = [F.col(key), factors.alias(col)]
    if bias:
        out.append(F.col("bias"))
    out.append(F.col("parts"))
    return grouped.select(*out)


def global_mean(df: DataFrame, col: str = "rating") -> DataFrame:
    """Row count and mean of a column: ``(n, mu)``."""
    return df.agg(F.count(F.lit(1)).alias("n"), F.avg(col).alias("mu"))
