"""Host-level operators: page edges reduced to links between hosts.

The host graph replaces each endpoint by its URL host (``functions.host_pair``,
with a one-sided fallback for malformed URLs) and drops links that stay on one
host. Host edges are not deduplicated, so a host pair weighs as many page
links as join the two hosts. The projection is a narrow ``select`` + ``where``
with no shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crawlrank.functions import host_kind, host_of, host_pair


def to_hosts(edges: DataFrame) -> DataFrame:
    """Both endpoints replaced by their hosts; other columns kept."""
    keep = [c for c in edges.columns if c not in ("src", "dst")]
    new_src, new_dst = host_pair(F.col("src"), F.col("dst"))
    return edges.select(*keep, new_src.alias("src"), new_dst.alias("dst"))


def host_graph(edges: DataFrame) -> DataFrame:
    """Cross-host edges ``(src, dst)``: hosts of page edges, intra-site links dropped."""
    hosts = to_hosts(edges)
    return hosts.where(F.col("src") != F.col("dst")).select("src", "dst")


def host_edge_weights(host_edges: DataFrame) -> DataFrame:
    """``src, dst, n_links``: distinct host pairs weighted by their page links."""
    return host_edges.groupBy("src", "dst").agg(F.count(F.lit(1)).alias("n_links"))


def host_in_links(host_edges: DataFrame) -> DataFrame:
    """``host, n_in_links, n_linking_hosts`` for each target of the host graph."""
    return (
        host_edge_weights(host_edges)
        .groupBy("dst")
        .agg(F.sum("n_links").alias("n_in_links"), F.count(F.lit(1)).alias("n_linking_hosts"))
        .withColumnRenamed("dst", "host")
    )


def malformed_host_endpoints(edges: DataFrame) -> DataFrame:
    """Edges whose endpoint stays raw in the host graph: ``side`` and ``raw`` added.

    A malformed source is reported as ``src`` (the target is then not examined);
    otherwise a malformed target is reported as ``dst``.
    """
    keep = [c for c in edges.columns if c not in ("src", "dst")]
    hs = host_of(F.col("src"))
    hd = host_of(F.col("dst"))
    side = F.when(hs.isNull(), F.lit("src")).when(hd.isNull(), F.lit("dst"))
    raw = F.when(hs.isNull(), F.col("src")).otherwise(F.col("dst"))
    return (
        edges.select(*keep, side.alias("side"), raw.alias("raw"))
        .where(F.col("side").isNotNull())
    )


def intra_site_link_share(edges: DataFrame) -> DataFrame:
    """``host, n_links, n_intra, intra_share`` per well-formed source host."""
    hs = host_of(F.col("src"))
    new_dst = F.coalesce(host_of(F.col("dst")), F.col("dst"))
    per_host = (
        edges.select(hs.alias("host"), new_dst.alias("dst"))
        .where(F.col("host").isNotNull())
        .groupBy("host")
        .agg(
            F.count(F.lit(1)).alias("n_links"),
            F.count_if(F.col("dst") == F.col("host")).alias("n_intra"),
        )
    )
    return per_host.withColumn("intra_share", F.col("n_intra") / F.col("n_links"))


def host_or_self(node: F.Column) -> F.Column:
    """The host of a URL, or the value itself when it is not a well-formed URL."""
    return F.coalesce(host_of(node), node)


def rank_by_host(ranks: DataFrame) -> DataFrame:
    """``host, n_pages, total_rank, max_rank``: page ranks rolled up to hosts."""
    return (
        ranks.select(host_or_self(F.col("node")).alias("host"), "rank")
        .groupBy("host")
        .agg(
            F.count(F.lit(1)).alias("n_pages"),
            F.sum("rank").alias("total_rank"),
            F.max("rank").alias("max_rank"),
        )
    )


def target_kinds(edges: DataFrame) -> DataFrame:
    """``shard, kind, n``: targets counted as ``host``, ``empty_host`` or ``malformed``."""
    return edges.groupBy("shard", host_kind(F.col("dst")).alias("kind")).agg(
        F.count(F.lit(1)).alias("n")
    )
