"""Operators on page edges: ``(src, dst)`` rows, a bag of string pairs.

The edge bag is a directed multigraph: a node exists only because an edge
names it, and repeating an edge is its only weight. Names compare as exact
strings; ``""`` is a node. Operators that look at a node's two roles (as a
source and as a target) union the two roles and group once, rather than
joining the edge table with itself, so a hub target or a huge sitemap source
is folded by map-side partial aggregation before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crawlrank.functions import strict_edge
from crawlrank.sources.textio import parse_edge_text


def parse_edge_lines(lines: DataFrame, *, strict: bool = False) -> DataFrame:
    """Parse the ``value`` column of edge lines into ``src, dst``; other columns kept."""
    return parse_edge_text(lines, strict=strict)


def malformed_edge_lines(lines: DataFrame) -> DataFrame:
    """Lines that strict parsing rejects, unchanged: the complement of strict parsing."""
    _, _, ok = strict_edge(F.col("value"))
    return lines.where(~ok)


def drop_self_loops(edges: DataFrame) -> DataFrame:
    """Edges whose endpoints differ as exact strings; repeats kept."""
    return edges.where(F.col("src") != F.col("dst"))


def out_degrees(edges: DataFrame) -> DataFrame:
    """``src, out_degree``: edges leaving each source, parallel edges counted."""
    return edges.groupBy("src").agg(F.count(F.lit(1)).alias("out_degree"))


def pair_counts(edges: DataFrame, name: str = "n") -> DataFrame:
    """``src, dst, n``: each distinct pair with its multiplicity."""
    return edges.groupBy("src", "dst").agg(F.count(F.lit(1)).alias(name))


def adjacency_lists(edges: DataFrame) -> DataFrame:
    """``src, n, dsts``: each source's targets with repeats, sorted in binary order.

    Parallel edges are folded into counts before the shuffle and expanded again
    inside the final row, so a source's many repeats of one target travel once.
    """
    per_pair = pair_counts(edges)
    return (
        per_pair.groupBy("src")
        .agg(
            F.sum("n").alias("n"),
            F.sort_array(F.collect_list(F.struct("dst", "n"))).alias("pairs"),
        )
        .select(
            "src",
            "n",
            F.flatten(F.transform("pairs", lambda p: F.array_repeat(p["dst"], p["n"].cast("int"))))
            .alias("dsts"),
        )
    )


def in_degrees(edges: DataFrame) -> DataFrame:
    """``node, in_degree, in_links_from``: incoming edges and distinct linking sources.

    Two aggregations, pair level then node level; each combines map-side, so a
    hub target receiving a tenth of all links never gathers its raw rows in one task.
    """
    return (
        pair_counts(edges)
        .groupBy("dst")
        .agg(F.sum("n").alias("in_degree"), F.count(F.lit(1)).alias("in_links_from"))
        .withColumnRenamed("dst", "node")
    )


def parallel_edges(edges: DataFrame) -> DataFrame:
    """``src, dst, n`` for pairs that occur at least twice."""
    return pair_counts(edges).where(F.col("n") >= 2)


def node_roles(edges: DataFrame) -> DataFrame:
    """``node, in_degree, out_degree`` for every node named by an edge.

    Built from one union of the two endpoint roles and one grouping.
    """
    roles = edges.select(F.col("dst").alias("node"), F.lit(1).alias("i"), F.lit(0).alias("o")).unionByName(
        edges.select(F.col("src").alias("node"), F.lit(0).alias("i"), F.lit(1).alias("o"))
    )
    return roles.groupBy("node").agg(
        F.sum("i").cast("long").alias("in_degree"), F.sum("o").cast("long").alias("out_degree")
    )


def sink_nodes(edges: DataFrame) -> DataFrame:
    """``node, in_degree`` for targets that are never a source."""
    return (
        node_roles(edges)
        .where((F.col("out_degree") == 0) & (F.col("in_degree") > 0))
        .select("node", "in_degree")
    )


def reciprocal_links(edges: DataFrame) -> DataFrame:
    """``u, v, n_uv, n_vu`` for unordered pairs ``u < v`` linked both ways.

    Each edge is keyed by its ordered pair of names and grouped once, instead of
    joining the edge table with its reverse.
    """
    u = F.least("src", "dst")
    v = F.greatest("src", "dst")
    forward = F.col("src") < F.col("dst")
    return (
        edges.where(F.col("src") != F.col("dst"))
        .select(u.alias("u"), v.alias("v"), forward.alias("fwd"))
        .groupBy("u", "v")
        .agg(
            F.count_if(F.col("fwd")).alias("n_uv"),
            F.count_if(~F.col("fwd")).alias("n_vu"),
        )
        .where((F.col("n_uv") > 0) & (F.col("n_vu") > 0))
    )


def graph_summary(edges: DataFrame) -> DataFrame:
    """One row describing a parsed edge bag, self-loops included in the input.

    ``n_lines``, ``n_self_loops``, ``n_edges`` (the rest), ``n_pairs`` (distinct
    pairs), ``n_sources``, ``n_sinks`` (targets never a source),
    ``n_source_only`` (sources never a target) and ``n_nodes``.
    """
    columns = ["n_lines", "n_self_loops", "n_edges", "n_pairs", "n_sources", "n_sinks",
               "n_source_only", "n_nodes"]

    def one_row(df: DataFrame, **aggs) -> DataFrame:
        exprs = [aggs[c].cast("long").alias(c) if c in aggs else F.lit(None).cast("long").alias(c)
                 for c in columns]
        return df.agg(*exprs)

    pairs = pair_counts(drop_self_loops(edges))
    parts = [
        one_row(edges, n_lines=F.count(F.lit(1)),
                n_self_loops=F.count_if(F.col("src") == F.col("dst"))),
        one_row(pairs, n_edges=F.sum("n"), n_pairs=F.count(F.lit(1))),
        one_row(
            node_roles(pairs.select("src", "dst")),
            n_sources=F.count_if(F.col("out_degree") > 0),
            n_sinks=F.count_if((F.col("out_degree") == 0) & (F.col("in_degree") > 0)),
            n_source_only=F.count_if((F.col("in_degree") == 0) & (F.col("out_degree") > 0)),
            n_nodes=F.count(F.lit(1)),
        ),
    ]
    stacked = parts[0].unionByName(parts[1]).unionByName(parts[2])
    return stacked.agg(*[F.coalesce(F.sum(c), F.lit(0)).cast("long").alias(c) for c in columns])


def top_by(df: DataFrame, value: str, key: str, k: int) -> DataFrame:
    """The ``k`` rows with the largest ``value`` (ties by ``key`` ascending), numbered.

    ``orderBy().limit()`` plans a per-partition top-k and a merge of at most
    ``k`` rows per partition; the numbering then runs over those ``k`` rows only.
    """
    top = df.orderBy(F.col(value).desc(), F.col(key).asc()).limit(k)
    order = Window.orderBy(F.col(value).desc(), F.col(key).asc())
    return top.select(F.row_number().over(order).cast("int").alias("position"), key, value)


def top_linked_targets(edges: DataFrame, k: int = 100) -> DataFrame:
    """``position, node, in_degree`` for the ``k`` most-linked nodes."""
    return top_by(in_degrees(edges).select("node", "in_degree"), "in_degree", "node", k)
