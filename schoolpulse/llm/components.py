"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from schoolpulse.llm.rows import written


def _to_smallest_neighbour(spark: SparkSession, links: DataFrame) -> DataFrame:
    """Tie every larger neighbour of a node to the node's smallest neighbour (or itself)."""
    both = links.select("node", "link").union(links.select(F.col("link"), F.col("node")))
    # Stored minima let Spark split the many links of a hot node in the join.
    smallest = written(spark, both.groupBy("node").agg(F.least(F.min("link"), F.col("node")).alias("least")), "smallest")
    larger = both.where("link > node").join(smallest, "node")
    return larger.select(F.col("link").alias("node"), F.col("least").alias("link")).distinct()


def _to_smallest_parent(spark: SparkSession, links: DataFrame) -> DataFrame:
    """Tie each node and its other smaller neighbours to the smallest of them."""
    smallest = written(spark, links.groupBy("node").agg(F.min("link").alias("least")), "smallest")
    others = links.join(smallest, "node").where("link > least").select(F.col("link").alias("node"), F.col("least").alias("link"))
    return others.union(smallest.select("node", F.col("least").alias("link"))).distinct()


def smallest_reachable(spark: SparkSession, links: DataFrame) -> DataFrame:
    """For every node with links, the smallest node that it can reach: (node, component).

    ``links`` has two columns of comparable ids, in any direction and with repeats. Each
    pass replaces links by links to smaller nodes (large-star and small-star steps) until
    every component is one star around its smallest node; the number of passes grows with
    the logarithm of a component's size. Only two totals of each pass reach the driver.
    A link of a node to itself is ignored; no links give no rows.
    """
    a, b = links.columns
    now = written(
        spark,
        links.where(F.col(a) != F.col(b)).select(F.greatest(a, b).alias("node"), F.least(a, b).alias("link")).distinct(),
        "links",
    )
    totals = None
    while True:
        seen = now.agg(F.count("*"), F.sum(F.xxhash64("node", "link").cast("decimal(38,0)"))).first()
        if seen == totals or not seen[0]:
            return now.select("node", F.col("link").alias("component"))
        totals = seen
        to_neighbour = written(spark, _to_smallest_neighbour(spark, now), "links")
        now = written(spark, _to_smallest_parent(spark, to_neighbour), "links")
