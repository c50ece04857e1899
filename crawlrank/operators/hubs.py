"""Hub and authority scores: two rank vectors that feed each other along the edges.

An authority is linked from good hubs, and a hub links to good authorities. Each
iteration carries hub scores along the edges and authority scores back against
them. Both directions have a table of their own, bucketed by the node that the
scores come from, so only the scores are shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crawlrank.operators.rank import (
    DEFAULT_ITERATIONS,
    DEFAULT_SPLIT,
    RankGraph,
    active_sources,
    id_pairs,
    join_method,
    partitions_for,
    salted_weights,
    weight_table,
)
from crawlrank.session import scratch_path


def _direction(pairs: DataFrame, names: DataFrame, split: int) -> RankGraph:
    spark = pairs.sparkSession
    weights, seeds = salted_weights(pairs, split)
    buckets = partitions_for(pairs, names, None)
    table, name = weight_table(spark, scratch_path(spark, "score-weights"), buckets, weights)
    return RankGraph(table, seeds, name, names, join_method(spark, buckets))


def _carried(scores: DataFrame, along: RankGraph, back: RankGraph) -> DataFrame:
    """``node, score, n_salt``: scores summed over the edges of ``along``, ready to be carried ``back``."""
    active = active_sources(scores, F.col("score"), "share").hint(along.join)
    votes = along.weights.join(active, ["src", "salt"]).select(
        F.col("dst").alias("node"), (F.col("share") * F.col("mult")).alias("score"), F.lit(None).cast("int").alias("n_salt")
    )
    targets = back.seeds.select("node", F.lit(0.0).alias("score"), "n_salt")
    return votes.unionByName(targets).groupBy("node").agg(F.sum("score").alias("score"), F.max("n_salt").alias("n_salt"))


def _to_unit_length(scores: DataFrame) -> DataFrame:
    """Stored scores divided by the square root of the sum of their squares, one number on the driver."""
    scores = scores.checkpoint(eager=True)
    length = scores.agg(F.sqrt(F.sum(F.col("score") * F.col("score")))).first()[0] or 1.0
    return scores.withColumn("score", F.col("score") / length)


def hub_authority_scores(edges: DataFrame, iterations: int = DEFAULT_ITERATIONS, *, split: int = DEFAULT_SPLIT) -> DataFrame:
    """``node, hub, authority`` of every node of the ``(src, dst)`` edges, self-loops dropped and repeats counted.

    All hubs start at 1. The squares of each column add up to 1; a node that no
    edge leaves is no hub, and one that no edge leads to no authority.
    """
    if iterations < 1:
        raise ValueError("there must be at least one iteration")
    pairs, names = id_pairs(edges)
    try:
        out = _direction(pairs, names, split)
        into = _direction(pairs.select(F.col("dst").alias("src"), F.col("src").alias("dst"), "mult"), names, split)
    finally:
        pairs.unpersist()
    try:
        hubs = out.seeds.select("node", F.lit(1.0).alias("score"), "n_salt")
        for _ in range(iterations):
            authorities = _carried(hubs, out, into)
            last = hubs
            hubs = _to_unit_length(_carried(authorities, into, out))
        authorities = _to_unit_length(_carried(last, out, into))
    finally:
        out.release()
        into.release()
    none = F.lit(0.0)
    both = hubs.select("node", F.col("score").alias("hub"), none.alias("authority")).union(
        authorities.select("node", none, F.col("score"))
    )
    scores = both.groupBy("node").agg(F.sum("hub").alias("hub"), F.sum("authority").alias("authority"))
    return scores.join(names, F.col("node") == F.col("id")).select(F.col("name").alias("node"), "hub", "authority")
