"""Host-graph queries over the edge exports (the ``link_lines`` table)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from crawlrank.functions.urls import EMPTY_HOST_URL, HOST_URL
from crawlrank.operators import hosts as H
from crawlrank.operators import sketches
from crawlrank.plans.graph import LENIENT_EDGES_SQL, page_edges


def host_sql(x: str) -> str:
    """The host rule as a DuckDB expression over column ``x``; NULL when malformed."""
    return (
        f"CASE WHEN regexp_matches({x}, '{HOST_URL}') THEN regexp_extract({x}, '{HOST_URL}', 1) "
        f"WHEN regexp_matches({x}, '{EMPTY_HOST_URL}') THEN '' END"
    )


# Every parsed edge line projected to hosts, with the one-sided fallback.
TO_HOSTS_SQL = f"""
SELECT file_name, line_no,
       coalesce(hs, src) AS src,
       CASE WHEN hs IS NULL THEN dst ELSE coalesce(hd, dst) END AS dst
FROM (SELECT *, {host_sql('src')} AS hs, {host_sql('dst')} AS hd FROM ({LENIENT_EDGES_SQL}))
"""

# The host graph: projected rows whose endpoints differ.
HOST_GRAPH_SQL = f"SELECT src, dst FROM ({TO_HOSTS_SQL}) WHERE src <> dst"


def host_edges(spark: SparkSession, base: str) -> DataFrame:
    """``src, dst``: the cross-host graph of the edge exports, repeats kept."""
    return H.host_graph(page_edges(spark, base))


def to_hosts(spark: SparkSession, base: str) -> DataFrame:
    """Every edge line with both endpoints reduced to hosts (one-sided fallback)."""
    return H.to_hosts(page_edges(spark, base))


def host_edge_weights(spark: SparkSession, base: str) -> DataFrame:
    """``src, dst, n_links``: distinct host pairs weighted by their page links."""
    return H.host_edge_weights(host_edges(spark, base))


HOST_EDGE_WEIGHTS_SQL = f"SELECT src, dst, count(*) AS n_links FROM ({HOST_GRAPH_SQL}) GROUP BY src, dst"


def malformed_host_endpoints(spark: SparkSession, base: str) -> DataFrame:
    """Edge lines whose source or target stays a raw URL in the host graph."""
    return H.malformed_host_endpoints(page_edges(spark, base)).select(
        "file_name", "line_no", "side", "raw"
    )


MALFORMED_HOST_ENDPOINTS_SQL = f"""
SELECT file_name, line_no,
       CASE WHEN hs IS NULL THEN 'src' ELSE 'dst' END AS side,
       CASE WHEN hs IS NULL THEN src ELSE dst END AS raw
FROM (SELECT *, {host_sql('src')} AS hs, {host_sql('dst')} AS hd FROM ({LENIENT_EDGES_SQL}))
WHERE hs IS NULL OR hd IS NULL
"""


def host_in_links(spark: SparkSession, base: str) -> DataFrame:
    """``host, n_in_links, n_linking_hosts`` for every host receiving cross-host links."""
    return H.host_in_links(host_edges(spark, base))


HOST_IN_LINKS_SQL = f"""
SELECT dst AS host, count(*) AS n_in_links, count(DISTINCT src) AS n_linking_hosts
FROM ({HOST_GRAPH_SQL}) GROUP BY dst
"""


def intra_site_link_share(spark: SparkSession, base: str) -> DataFrame:
    """Per well-formed source host: links, links staying on the host, and their share."""
    return H.intra_site_link_share(page_edges(spark, base))


INTRA_SITE_LINK_SHARE_SQL = f"""
SELECT hs AS host, count(*) AS n_links, count(*) FILTER (WHERE coalesce(hd, dst) = hs) AS n_intra,
       (count(*) FILTER (WHERE coalesce(hd, dst) = hs)) / count(*) AS intra_share
FROM (SELECT *, {host_sql('src')} AS hs, {host_sql('dst')} AS hd FROM ({LENIENT_EDGES_SQL}))
WHERE hs IS NOT NULL GROUP BY hs
"""


def approx_distinct_hosts(spark: SparkSession, base: str) -> DataFrame:
    """Estimated distinct names in the host graph (HyperLogLog++, 1% relative error)."""
    return sketches.approx_distinct_nodes(host_edges(spark, base))
