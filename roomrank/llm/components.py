"""Connected components of a graph that is given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roomrank.session import work_dir


def _point_to_lowest(edges: DataFrame, keep_lower: bool) -> DataFrame:
    """Join neighbours of each node to the lowest of them: the higher ones, or the lower ones and the node."""
    sides = edges if keep_lower else edges.unionByName(edges.select(F.col("low").alias("node"), F.col("node").alias("low")))
    lowest = sides.groupBy("node").agg(F.least(F.min("low"), F.col("node")).alias("to"))
    joined = sides.join(lowest, "node")
    if keep_lower:
        moved = joined.select(F.col("low").alias("node"), F.col("to").alias("low")).union(lowest.select("node", "to"))
    else:
        moved = joined.where("low > node").select(F.col("low").alias("node"), F.col("to").alias("low"))
    return moved.where("node > low").distinct()


def connected_components(edges: DataFrame, a: str, b: str) -> DataFrame:
    """(node, component) of every node with a neighbour; a component is named after its lowest node.

    Nodes are joined to ever lower neighbours until the edges form stars. No
    node's neighbours are gathered in one place. Loops and edges with a null
    end are left out. Each turn is checkpointed.
    """
    work_dir(edges.sparkSession)
    ends = edges.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("low"), F.col(a).isNull() | F.col(b).isNull())
    stars = ends.where("node > low").where(~F.col(ends.columns[2])).select("node", "low").distinct().checkpoint()
    seen = None
    while True:
        now = stars.agg(F.count("*"), F.sum(F.xxhash64("node", "low").cast("decimal(38,0)"))).first()
        if now == seen:
            break
        seen = now
        stars = _point_to_lowest(_point_to_lowest(stars, keep_lower=False), keep_lower=True).checkpoint()
    return stars.select("node", F.col("low").alias("component")).union(stars.select("low", "low").distinct())
