"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobsight.session import written_table


def connected_components(links: DataFrame, a: str, b: str) -> DataFrame:
    """The smallest node that each linked node can reach, as (node, component).

    Alternates large-star and small-star steps: each hangs a node's neighbours
    onto the smallest of them, until every component is one star. Nodes that
    stand in no link, or only in one with themselves or a null, are left out.
    The number of steps grows with the logarithm of the longest path, and each
    step's links are written to the shared checkpoint folder. Links that form stars
    already take no step.
    """
    stars = links.dropna(subset=[a, b]).select(F.greatest(a, b).alias("node"), F.least(a, b).alias("to"))
    # Links are short, so a file for each core is enough.
    files = links.sparkSession.sparkContext.defaultParallelism
    stars = written_table(stars.where("node <> to").distinct().coalesce(files))
    while not _are_stars(stars):
        both = stars.selectExpr("inline(array(struct(node, to), struct(to AS node, node AS to)))")
        lowest = both.groupBy("node").agg(F.min("to").alias("low")).select("node", F.least("node", "low").alias("low"))
        larger = both.join(lowest, "node").where("to > node").select(F.col("to").alias("node"), F.col("low").alias("to"))
        lowest = larger.groupBy("node").agg(F.min("to").alias("low"))
        hung = F.when(F.col("to") == F.col("low"), F.col("node")).otherwise(F.col("to"))
        stars = larger.join(lowest, "node").select(hung.alias("node"), F.col("low").alias("to")).distinct()
        stars = written_table(stars.coalesce(files))
    return stars.withColumnRenamed("to", "component").union(stars.select("to", "to").distinct())


def _are_stars(links: DataFrame) -> bool:
    """Whether every node hangs onto one other, which hangs onto none."""
    ends = links.selectExpr("inline(array(struct(node, 1 AS hangs), struct(to AS node, 0 AS hangs)))")
    ends = ends.groupBy("node").agg(F.sum("hangs").alias("hangs"), F.min("hangs").alias("least"))
    return ends.where("hangs > least").isEmpty()
