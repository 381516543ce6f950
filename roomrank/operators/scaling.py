"""Means and deviations taken from training rows and reused on later rows.

Moments are a small table, one row a column, so they can be stored with a model
and merged with those of later loads without reading the old rows again.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roomrank.operators.prepare import impute, zscore


def column_moments(rows: DataFrame, columns: Sequence[str], by: Sequence[str] = ()) -> DataFrame:
    """(column, n, mean, squares): the values of each column, and the sum of their squared distances from the mean.

    NULL and NaN are no values. ``by`` names columns of loads that get moments
    of their own.
    """
    stats = []
    for name in columns:
        value = F.nanvl(F.col(name).cast("double"), F.lit(None).cast("double"))
        stats.append(F.struct(F.lit(name).alias("column"), F.count(value).alias("n"), F.avg(value).alias("mean"), (F.var_pop(value) * F.count(value)).alias("squares")))
    return rows.groupBy(*by).agg(F.array(*stats).alias("stats")).select(*by, F.inline("stats"))


def merge_moments(loads: DataFrame) -> DataFrame:
    """The moments of all loads together, as if their rows had been read at once."""
    column = Window.partitionBy("column")
    centre = F.try_divide(F.sum(F.col("n") * F.col("mean")).over(column), F.sum("n").over(column))
    off = F.col("mean") - F.col("centre")
    return loads.withColumn("centre", centre).groupBy("column").agg(
        F.sum("n").alias("n"), F.max("centre").alias("mean"), F.sum(F.col("squares") + F.col("n") * off * off).alias("squares")
    )


def standardise(rows: DataFrame, moments: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Replace the columns by their distance from the training mean, in training deviations.

    Missing values take the mean and so become 0. Columns that had no training
    values, or only equal ones, become NULL.
    """
    known = {r["column"]: r for r in moments.where(F.col("column").isin(*columns) & (F.col("n") > 0)).collect()}
    filled = impute(rows.withColumns({c: F.nanvl(F.col(c).cast("double"), F.lit(None).cast("double")) for c in known}), {c: r["mean"] for c, r in known.items()})
    scaled = {c: zscore(c, known[c]["mean"], (known[c]["squares"] / known[c]["n"]) ** 0.5) if c in known else F.lit(None).cast("double") for c in columns}
    return filled.withColumns(scaled)
