"""Connected components of a link table too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crawlrank.llm.storage import stored


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``links`` (``a, b``): the smallest node that links reach.

    In turn, each node's greater and smaller neighbours are linked to the least
    node known around it, until all links point at their component's least node.
    The number of links never grows, and a node with very many of them is only
    ever grouped by a minimum.
    """
    edges = stored(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    while True:
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("m"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        lower = large.where("a > b").distinct()
        small = lower.groupBy("a").agg(F.min("b").alias("m"))
        joined = lower.join(small, "a")
        pairs = joined.select(F.col("b").alias("a"), F.col("m").alias("b")).union(small)
        changed = stored(pairs.where("a > b").distinct(), "links")
        stars = changed.join(changed.select(F.col("a").alias("b")), "b", "left_semi").isEmpty()
        edges = changed
        if stars and changed.groupBy("a").count().where("count > 1").isEmpty():
            break
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(edges.select("b", "b").distinct())
