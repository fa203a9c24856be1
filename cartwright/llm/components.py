"""Connected components of a large graph by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwright.llm.common import cut


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the smallest node around it."""
    both = edges.unionByName(edges.select(F.col("low").alias("high"), F.col("high").alias("low")))
    least = both.groupBy("high").agg(F.min("low").alias("least"))
    least = least.select("high", F.least("high", "least").alias("least"))
    moved = both.join(least, "high").where("low > high")
    return moved.select(F.col("low").alias("high"), F.col("least").alias("low")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them."""
    least = edges.groupBy("high").agg(F.min("low").alias("least"))
    moved = edges.join(least, "high").where("low > least").select(F.col("low").alias("high"), F.col("least").alias("low"))
    return moved.unionByName(least.select("high", F.col("least").alias("low"))).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component``, its smallest reachable node, for all nodes but those smallest ones.

    ``edges`` has two columns of node ids; loops and repeated edges do no harm.
    Ends when every component is a star around its smallest node, after a number
    of rounds that grows with the logarithm of the graph's size. Only edges
    travel; a node with very many edges is aggregated before the shuffle and its
    join can be split.
    """
    a, b = edges.columns
    links = edges.select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low")).where("high > low").distinct()
    links, seen = cut(links), None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if state == seen or not state[0]:
            return links.select(F.col("high").alias("node"), F.col("low").alias("component"))
        seen = state
        links = cut(_small_star(_large_star(links)))
