"""Page ranks kept up to date from the changes of the graph.

Ranks here are the solution of ``rank(v) = 1 - alpha + alpha * (votes for v)`` for
all nodes at once. When some pages change their links, the stored ranks no longer
solve it, but what is missing starts at the targets of these pages alone. The
update passes on only this rest: a node whose rest matters adds it to its rank
and sends it along its links, weakened by ``alpha``, until no rest matters.

A first run is an update of an empty graph. As in the rank loop, the links are a
table bucketed by source, so only the rests are shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crawlrank.operators.edges import drop_self_loops
from crawlrank.operators.numbering import in_order
from crawlrank.operators.rank import (
    DEFAULT_ALPHA,
    DEFAULT_SPLIT,
    RankGraph,
    active_sources,
    check_alpha,
    join_method,
    partitions_for,
    salted_weights,
    weight_table,
)
from crawlrank.session import scratch_path, stored

#: A node's rest matters above this share of its rank. Rests left behind add up to at
#: most some hundred times as much, as each step passes on 85 % of them.
TOLERANCE = 5e-7


def _both(old: DataFrame, new: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``src, dst, old, new``: how often each pair of node ids is linked in either graph, and the names behind the ids."""
    side = lambda edges, is_new: drop_self_loops(edges).select("src", "dst", F.lit(int(not is_new)).alias("old"), F.lit(int(is_new)).alias("new"))
    pairs = side(old, False).union(side(new, True)).groupBy("src", "dst").agg(F.sum("old").alias("old"), F.sum("new").alias("new")).transform(stored)
    names = in_order(pairs.select(F.col("src").alias("name")).union(pairs.select("dst")).distinct(), "name").transform(stored)
    end = lambda name: names.select(F.col("name").alias(name), F.col("id").alias(f"{name}_id"))
    ids = pairs.join(end("src"), "src").join(end("dst"), "dst")
    return ids.select(F.col("src_id").alias("src"), F.col("dst_id").alias("dst"), "old", "new").transform(stored), names


def _first_rests(pairs: DataFrame, ranks: DataFrame, alpha: float) -> DataFrame:
    """``node, rest``: votes that changed pages cast now less those they cast before."""
    out = pairs.groupBy("src").agg(F.sum("old").alias("out_old"), F.sum("new").alias("out_new"), F.bool_or(F.col("old") != F.col("new")).alias("changed"))
    sources = out.where("changed").join(ranks.withColumnRenamed("node", "src"), "src")
    share = lambda graph: F.coalesce(F.try_divide(F.col(graph), F.col(f"out_{graph}")), F.lit(0.0))
    return pairs.join(sources, "src").groupBy(F.col("dst").alias("node")).agg(F.sum(alpha * F.col("rank") * (share("new") - share("old"))).alias("rest"))


def _settle(state: DataFrame, graph: RankGraph, alpha: float, tolerance: float) -> DataFrame:
    """``node, rank`` once no ``rest`` in ``state`` matters any more."""
    matters = F.abs("rest") > tolerance * F.col("rank")
    while not state.where(matters).isEmpty():
        active = active_sources(state.where(matters), alpha * F.col("rest") / F.col("out_degree"), "share").hint(graph.join)
        sent = graph.weights.join(active, ["src", "salt"]).select(
            F.col("dst").alias("node"), F.lit(0.0).alias("rank"), (F.col("share") * F.col("mult")).alias("rest"),
            F.lit(None).cast("int").alias("n_salt"), F.lit(None).cast("bigint").alias("out_degree"),
        )
        zero = F.lit(0.0)
        kept = state.select(
            "node", (F.col("rank") + F.when(matters, F.col("rest")).otherwise(zero)).alias("rank"),
            F.when(matters, zero).otherwise(F.col("rest")).alias("rest"), "n_salt", "out_degree",
        )
        state = kept.union(sent).groupBy("node").agg(
            F.sum("rank").alias("rank"), F.sum("rest").alias("rest"), F.max("n_salt").alias("n_salt"), F.max("out_degree").alias("out_degree")
        ).transform(stored)
    return state.select("node", (F.col("rank") + F.col("rest")).alias("rank"))


def update_ranks(
    ranks: DataFrame, old: DataFrame, new: DataFrame, alpha: float = DEFAULT_ALPHA, *, tolerance: float = TOLERANCE, split: int = DEFAULT_SPLIT
) -> DataFrame:
    """``node, rank`` of every node of the ``new`` edges, from the ``ranks`` of the ``old`` ones.

    Both graphs are ``(src, dst)`` edges; self-links are dropped and repeats count. The result is stored, as the
    start of the next update.
    """
    alpha = check_alpha(alpha)
    spark = new.sparkSession
    pairs, names = _both(old, new)
    own = F.lit(1.0 - alpha)
    known = names.join(ranks.select(F.col("node").alias("name"), "rank"), "name", "left")
    start = known.select(F.col("id").alias("node"), F.coalesce("rank", own).alias("rank")).transform(stored)
    now = pairs.where("new > 0").select("src", "dst", F.col("new").alias("mult"))
    weights, seeds = salted_weights(now, split)
    buckets = partitions_for(now, names, None)
    table, name = weight_table(spark, scratch_path(spark, "update-weights"), buckets, weights)
    graph = RankGraph(table, seeds, name, names.select("id", "name"), join_method(spark, buckets))
    try:
        nodes = now.select(F.col("src").alias("node")).union(now.select("dst")).distinct()
        state = nodes.join(start, "node").join(_first_rests(pairs, start, alpha), "node", "left").join(seeds, "node", "left")
        state = state.select("node", "rank", F.coalesce("rest", F.lit(0.0)).alias("rest"), "n_salt", "out_degree").transform(stored)
        return graph.decode(_settle(state, graph, alpha, tolerance)).transform(stored)
    finally:
        graph.release()


def first_ranks(edges: DataFrame, alpha: float = DEFAULT_ALPHA, **options) -> DataFrame:
    """``node, rank`` of every node of the ``(src, dst)`` edges, stored as the start of later updates."""
    none = edges.sparkSession.createDataFrame([], "node string, rank double")
    return update_ranks(none, edges.limit(0), edges, alpha, **options)
