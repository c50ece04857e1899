"""Page-graph queries over the edge exports (the ``link_lines`` table).

Each function takes the session and the dataset folder and returns a lazy
DataFrame. The ``*_SQL`` constants state the same results in DuckDB SQL over
the tables as views; the tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crawlrank.operators import edges as E
from crawlrank.operators import closeness, cores, related, sketches
from crawlrank.operators.bowtie import bow_tie
from crawlrank.operators.numbering import numbered_graph
from crawlrank.session import scratch_path
from crawlrank.sources import tables
from crawlrank.sources.quarantine import quarantine

# --------------------------------------------------------------------------
# Shared building blocks


def page_edges(spark: SparkSession, base: str) -> DataFrame:
    """``file_name, line_no, src, dst``: every edge line parsed leniently."""
    return E.parse_edge_lines(tables.link_lines(spark, base))


def loop_free_edges(spark: SparkSession, base: str) -> DataFrame:
    """Leniently parsed edges without self-loops."""
    return E.drop_self_loops(page_edges(spark, base))


# Lenient parse of every edge line, and the same without self-loops.
LENIENT_EDGES_SQL = (
    "SELECT file_name, line_no, split_part(value || ' a b', ' ', 1) AS src, "
    "split_part(value || ' a b', ' ', 2) AS dst FROM link_lines"
)
LOOP_FREE_EDGES_SQL = f"SELECT * FROM ({LENIENT_EDGES_SQL}) WHERE src <> dst"
STRICT_OK_SQL = (
    "strpos(value, ' ') > 0 AND split_part(value, ' ', 1) <> '' AND split_part(value, ' ', 2) <> ''"
)

# --------------------------------------------------------------------------
# Parsing


def parse_edge_lines(spark: SparkSession, base: str) -> DataFrame:
    """``file_name, line_no, src, dst``: every edge line parsed leniently."""
    return page_edges(spark, base)


PARSE_EDGE_LINES_SQL = LENIENT_EDGES_SQL


def parse_edge_lines_strict(spark: SparkSession, base: str) -> DataFrame:
    """Edge lines whose first two space-separated tokens both exist and are non-empty."""
    return E.parse_edge_lines(tables.link_lines(spark, base), strict=True)


PARSE_EDGE_LINES_STRICT_SQL = (
    "SELECT file_name, line_no, split_part(value, ' ', 1) AS src, split_part(value, ' ', 2) AS dst "
    f"FROM link_lines WHERE {STRICT_OK_SQL}"
)


def malformed_edge_lines(spark: SparkSession, base: str) -> DataFrame:
    """Edge lines strict parsing rejects, written to a quarantine folder and read back."""
    bad = E.malformed_edge_lines(tables.link_lines(spark, base)).select("file_name", "line_no", "value")
    return quarantine(bad, scratch_path(spark, "quarantine-edge-lines"))


MALFORMED_EDGE_LINES_SQL = f"SELECT file_name, line_no, value FROM link_lines WHERE NOT ({STRICT_OK_SQL})"


def drop_self_loops(spark: SparkSession, base: str) -> DataFrame:
    """Leniently parsed edges whose endpoints differ; repeats kept."""
    return loop_free_edges(spark, base)


DROP_SELF_LOOPS_SQL = LOOP_FREE_EDGES_SQL

# --------------------------------------------------------------------------
# Degrees and structure


def adjacency_lists(spark: SparkSession, base: str) -> DataFrame:
    """``src, n, dsts``: each source's targets with repeats, sorted in binary order."""
    return E.adjacency_lists(loop_free_edges(spark, base))


ADJACENCY_LISTS_SQL = (
    f"SELECT src, count(*) AS n, list_sort(list(dst)) AS dsts FROM ({LOOP_FREE_EDGES_SQL}) GROUP BY src"
)


def out_degrees(spark: SparkSession, base: str) -> DataFrame:
    """``src, out_degree``: edges leaving each source, self-loops removed."""
    return E.out_degrees(loop_free_edges(spark, base))


OUT_DEGREES_SQL = f"SELECT src, count(*) AS out_degree FROM ({LOOP_FREE_EDGES_SQL}) GROUP BY src"


def in_degrees(spark: SparkSession, base: str) -> DataFrame:
    """``node, in_degree, in_links_from``: links into each node and its distinct linking sources."""
    return E.in_degrees(loop_free_edges(spark, base))


IN_DEGREES_SQL = (
    "SELECT dst AS node, count(*) AS in_degree, count(DISTINCT src) AS in_links_from "
    f"FROM ({LOOP_FREE_EDGES_SQL}) GROUP BY dst"
)


def parallel_edges(spark: SparkSession, base: str) -> DataFrame:
    """``src, dst, n`` for page edges occurring at least twice."""
    return E.parallel_edges(loop_free_edges(spark, base))


PARALLEL_EDGES_SQL = (
    f"SELECT src, dst, count(*) AS n FROM ({LOOP_FREE_EDGES_SQL}) GROUP BY src, dst HAVING count(*) >= 2"
)


def graph_summary(spark: SparkSession, base: str) -> DataFrame:
    """One row of counts describing the page graph of the edge exports."""
    return E.graph_summary(page_edges(spark, base).select("src", "dst"))


GRAPH_SUMMARY_SQL = f"""
WITH p AS ({LENIENT_EDGES_SQL}), e AS (SELECT * FROM p WHERE src <> dst),
s AS (SELECT DISTINCT src FROM e), t AS (SELECT DISTINCT dst FROM e)
SELECT (SELECT count(*) FROM p) AS n_lines,
       (SELECT count(*) FROM p WHERE src = dst) AS n_self_loops,
       (SELECT count(*) FROM e) AS n_edges,
       (SELECT count(*) FROM (SELECT DISTINCT src, dst FROM e)) AS n_pairs,
       (SELECT count(*) FROM s) AS n_sources,
       (SELECT count(*) FROM t WHERE dst NOT IN (SELECT src FROM s)) AS n_sinks,
       (SELECT count(*) FROM s WHERE src NOT IN (SELECT dst FROM t)) AS n_source_only,
       (SELECT count(*) FROM (SELECT src AS x FROM s UNION SELECT dst FROM t)) AS n_nodes
"""


def sink_nodes(spark: SparkSession, base: str) -> DataFrame:
    """``node, in_degree`` for nodes that receive links but link nowhere."""
    return E.sink_nodes(loop_free_edges(spark, base))


SINK_NODES_SQL = f"""
WITH e AS ({LOOP_FREE_EDGES_SQL})
SELECT dst AS node, count(*) AS in_degree FROM e
WHERE dst NOT IN (SELECT src FROM e) GROUP BY dst
"""


def reciprocal_links(spark: SparkSession, base: str) -> DataFrame:
    """``u, v, n_uv, n_vu`` for page pairs linking to each other."""
    return E.reciprocal_links(loop_free_edges(spark, base))


RECIPROCAL_LINKS_SQL = f"""
WITH c AS (SELECT src, dst, count(*) AS n FROM ({LOOP_FREE_EDGES_SQL}) GROUP BY src, dst)
SELECT a.src AS u, a.dst AS v, a.n AS n_uv, b.n AS n_vu
FROM c a JOIN c b ON a.src = b.dst AND a.dst = b.src
WHERE a.src < a.dst
"""


def top_linked_targets(spark: SparkSession, base: str) -> DataFrame:
    """``position, node, in_degree`` for the 100 most-linked pages."""
    return E.top_linked_targets(loop_free_edges(spark, base), 100)


TOP_LINKED_TARGETS_SQL = f"""
WITH d AS (SELECT dst AS node, count(*) AS in_degree FROM ({LOOP_FREE_EDGES_SQL}) GROUP BY dst)
SELECT CAST(row_number() OVER (ORDER BY in_degree DESC, node) AS INTEGER) AS position, node, in_degree
FROM d ORDER BY in_degree DESC, node LIMIT 100
"""


def approx_top_linked_targets(spark: SparkSession, base: str) -> DataFrame:
    """Nodes with at least 0.1% of all page links, by a mergeable heavy-hitter sketch."""
    targets = loop_free_edges(spark, base).select(F.col("dst").alias("node"))
    return sketches.heavy_targets(targets, min_share=0.0005, k=4000)


def page_bow_tie(spark: SparkSession, base: str) -> DataFrame:
    """``node, region``: whether each page lies in the core of the web graph, leads there, is reached from it or neither."""
    return bow_tie(loop_free_edges(spark, base))


def harmonic_centrality(spark: SparkSession, base: str) -> DataFrame:
    """``node, harmonic``: how close each page is to all pages that lead to it, estimated to a few percent."""
    return closeness.harmonic_centrality(loop_free_edges(spark, base))


def related_pages(spark: SparkSession, base: str) -> DataFrame:
    """``page, related, n_common, similarity``: for every page the ten pages that share the most linking pages with it."""
    return related.related_pages(loop_free_edges(spark, base))


def page_core_numbers(spark: SparkSession, base: str) -> DataFrame:
    """``node, n_neighbours, core_number``: how deep each page lies in the densely interlinked parts of the graph."""
    return cores.core_numbers(loop_free_edges(spark, base))


def numbered_graph_export(spark: SparkSession, base: str) -> DataFrame:
    """``src_id, dst_id, n_links``: the links between numbered pages, written beside the list of pages and read back."""
    return numbered_graph(loop_free_edges(spark, base), scratch_path(spark, "graph-export"))[1]


NUMBERED_GRAPH_EXPORT_SQL = f"""
WITH e AS ({LOOP_FREE_EDGES_SQL}),
nodes AS (SELECT name, row_number() OVER (ORDER BY name) - 1 AS id FROM (SELECT src AS name FROM e UNION SELECT dst FROM e))
SELECT s.id AS src_id, d.id AS dst_id, count(*) AS n_links
FROM e JOIN nodes s ON s.name = e.src JOIN nodes d ON d.name = e.dst GROUP BY ALL
"""
