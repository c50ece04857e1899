"""Rank queries: page ranks of the edge exports, host ranks, crawl ranks, traces."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crawlrank.operators import edges as E
from crawlrank.operators import hosts as H
from crawlrank.operators import rank as R
from crawlrank.operators.walks import sampled_rank
from crawlrank.plans.crawl import EXTRACT_EDGES_SQL, CRAWL_HOST_GRAPH_SQL, crawl_edges, crawl_host_edges
from crawlrank.plans.graph import LENIENT_EDGES_SQL, LOOP_FREE_EDGES_SQL, loop_free_edges, page_edges
from crawlrank.plans.hosts import HOST_GRAPH_SQL, host_edges, host_sql
from crawlrank.session import path_exists, publish, scratch_path
from crawlrank.sources import textio


def rank_sql(edges_sql: str, iterations: int, alpha: float) -> str:
    """The damped rank as a DuckDB recursive query over an ``src, dst`` edge query.

    Zero-weight rows from each source to itself keep source-only nodes ranked.
    """
    return f"""
WITH RECURSIVE
e AS (SELECT src, dst FROM ({edges_sql}) WHERE src <> dst),
deg AS (SELECT src, count(*) AS n FROM e GROUP BY src),
t AS (SELECT src, dst, CAST(1 AS DOUBLE) / n AS w FROM e JOIN deg USING (src)
      UNION ALL SELECT src, src, CAST(0 AS DOUBLE) FROM deg),
r(i, node, rank) AS (
  SELECT 0, src, CAST(1 AS DOUBLE) FROM deg
  UNION ALL
  SELECT i + 1, dst, sum(rank * w) * CAST({alpha!r} AS DOUBLE) + CAST({1.0 - alpha!r} AS DOUBLE)
  FROM r JOIN t ON node = src WHERE i < {iterations} GROUP BY i, dst)
"""


def page_ranks(spark: SparkSession, base: str, iterations: int = R.DEFAULT_ITERATIONS,
               alpha: float = R.DEFAULT_ALPHA) -> DataFrame:
    """``node, rank`` of every page in the edge exports (lenient parse)."""
    return R.damped_rank(page_edges(spark, base).select("src", "dst"), iterations, alpha)


def host_ranks(spark: SparkSession, base: str) -> DataFrame:
    """``node, rank`` of every host of the host graph, default parameters."""
    return R.damped_rank(host_edges(spark, base), R.DEFAULT_ITERATIONS, R.DEFAULT_ALPHA)


PAGE_RANK_SQL = rank_sql(LENIENT_EDGES_SQL, 15, 0.85) + "SELECT node, rank FROM r WHERE i = 15"
PAGE_RANK_CUSTOM_SQL = rank_sql(LENIENT_EDGES_SQL, 5, 0.5) + "SELECT node, rank FROM r WHERE i = 5"
HOST_RANK_SQL = rank_sql(HOST_GRAPH_SQL, 15, 0.85) + "SELECT node, rank FROM r WHERE i = 15"
RANK_STEP_SQL = rank_sql(LENIENT_EDGES_SQL, 1, 0.85) + "SELECT node, rank FROM r WHERE i = 1"
CRAWL_PAGE_RANK_SQL = rank_sql(EXTRACT_EDGES_SQL, 15, 0.85) + "SELECT node, rank FROM r WHERE i = 15"
CRAWL_HOST_RANK_SQL = rank_sql(CRAWL_HOST_GRAPH_SQL, 15, 0.85) + "SELECT node, rank FROM r WHERE i = 15"
# Extracted edges through text: each edge becomes 'src dst' and is parsed leniently again.
CRAWL_TEXT_EDGES_SQL = (
    "SELECT split_part(src || ' ' || dst || ' a b', ' ', 1) AS src, "
    f"split_part(src || ' ' || dst || ' a b', ' ', 2) AS dst FROM ({EXTRACT_EDGES_SQL})"
)
CRAWL_TEXT_PAGE_RANK_SQL = rank_sql(CRAWL_TEXT_EDGES_SQL, 15, 0.85) + "SELECT node, rank FROM r WHERE i = 15"


def rank_init(spark: SparkSession, base: str) -> DataFrame:
    """``node, rank``: every source of a non-self-loop edge at rank 1.0."""
    return E.out_degrees(loop_free_edges(spark, base)).select(
        F.col("src").alias("node"), F.lit(1.0).alias("rank")
    )


RANK_INIT_SQL = f"SELECT DISTINCT src AS node, CAST(1 AS DOUBLE) AS rank FROM ({LOOP_FREE_EDGES_SQL})"


def rank_votes(spark: SparkSession, base: str) -> DataFrame:
    """``file_name, line_no, node, vote``: each edge's vote in the first iteration."""
    return R.edge_votes(page_edges(spark, base)).select("file_name", "line_no", "node", "vote")


RANK_VOTES_SQL = (
    "SELECT file_name, line_no, dst AS node, CAST(1 AS DOUBLE) / count(*) OVER (PARTITION BY src) AS vote "
    f"FROM ({LOOP_FREE_EDGES_SQL})"
)


def rank_step(spark: SparkSession, base: str) -> DataFrame:
    """Page ranks after a single damped iteration."""
    return page_ranks(spark, base, iterations=1)


def page_rank(spark: SparkSession, base: str) -> DataFrame:
    """Default page ranks of the edge exports (15 iterations, alpha 0.85)."""
    return page_ranks(spark, base)


def page_rank_report(spark: SparkSession, base: str) -> DataFrame:
    """``node, rank, in_degree, out_degree`` for every ranked page."""
    roles = E.node_roles(loop_free_edges(spark, base).select("src", "dst"))
    return page_ranks(spark, base).join(roles, "node", "left").select(
        "node",
        "rank",
        F.coalesce("in_degree", F.lit(0)).cast("long").alias("in_degree"),
        F.coalesce("out_degree", F.lit(0)).cast("long").alias("out_degree"),
    )


PAGE_RANK_REPORT_SQL = PAGE_RANK_SQL.replace(
    "SELECT node, rank FROM r WHERE i = 15",
    "SELECT r.node, r.rank, "
    "(SELECT count(*) FROM e WHERE e.dst = r.node) AS in_degree, "
    "(SELECT count(*) FROM e WHERE e.src = r.node) AS out_degree FROM r WHERE i = 15",
)


def rank_by_host(spark: SparkSession, base: str) -> DataFrame:
    """``host, n_pages, total_rank, max_rank``: page ranks rolled up to hosts."""
    return H.rank_by_host(page_ranks(spark, base))


RANK_BY_HOST_SQL = PAGE_RANK_SQL.replace(
    "SELECT node, rank FROM r WHERE i = 15",
    f"SELECT coalesce({host_sql('node')}, node) AS host, count(*) AS n_pages, sum(rank) AS total_rank, "
    "max(rank) AS max_rank FROM r WHERE i = 15 GROUP BY 1",
)


def top_pages_by_rank(spark: SparkSession, base: str) -> DataFrame:
    """``position, node, rank`` for the 100 highest-ranked pages."""
    return E.top_by(page_ranks(spark, base), "rank", "node", 100)


TOP_PAGES_BY_RANK_SQL = PAGE_RANK_SQL.replace(
    "SELECT node, rank FROM r WHERE i = 15",
    "SELECT CAST(row_number() OVER (ORDER BY rank DESC, node) AS INTEGER) AS position, node, rank "
    "FROM r WHERE i = 15 ORDER BY rank DESC, node LIMIT 100",
)


def top_hosts_by_rank(spark: SparkSession, base: str) -> DataFrame:
    """``position, node, rank`` for the 100 highest-ranked hosts."""
    return E.top_by(host_ranks(spark, base), "rank", "node", 100)


TOP_HOSTS_BY_RANK_SQL = HOST_RANK_SQL.replace(
    "SELECT node, rank FROM r WHERE i = 15",
    "SELECT CAST(row_number() OVER (ORDER BY rank DESC, node) AS INTEGER) AS position, node, rank "
    "FROM r WHERE i = 15 ORDER BY rank DESC, node LIMIT 100",
)


def rank_mass_trace(spark: SparkSession, base: str) -> DataFrame:
    """Per iteration: ranked nodes, their total rank and the rank lost at sinks."""
    return R.mass_trace(page_edges(spark, base).select("src", "dst"))


RANK_MASS_TRACE_SQL = PAGE_RANK_SQL.replace(
    "SELECT node, rank FROM r WHERE i = 15",
    "SELECT CAST(i AS INTEGER) AS iteration, count(*) AS n_nodes, sum(rank) AS total_rank, "
    "0.85 * coalesce((SELECT sum(p.rank) FROM r p WHERE p.i = r.i - 1 "
    "AND p.node NOT IN (SELECT src FROM deg)), 0) AS lost_rank "
    "FROM r WHERE i >= 1 GROUP BY i",
)


def rank_convergence_trace(spark: SparkSession, base: str) -> DataFrame:
    """Per iteration: L1 and largest change of the rank vector."""
    return R.convergence_trace(page_edges(spark, base).select("src", "dst"))


RANK_CONVERGENCE_TRACE_SQL = PAGE_RANK_SQL.replace(
    "SELECT node, rank FROM r WHERE i = 15",
    "SELECT CAST(k AS INTEGER) AS iteration, sum(delta) AS l1_change, max(delta) AS max_change FROM ("
    "SELECT coalesce(a.i, b.i + 1) AS k, abs(coalesce(a.rank, 0) - coalesce(b.rank, 0)) AS delta "
    "FROM r a FULL OUTER JOIN r b ON a.node = b.node AND a.i = b.i + 1) "
    "WHERE k BETWEEN 1 AND 15 GROUP BY k",
)


def rank_until_converged(spark: SparkSession, base: str) -> DataFrame:
    """Page ranks iterated until the largest change is below 1e-6 (at most 200 iterations)."""
    return R.damped_rank_until_converged(page_edges(spark, base).select("src", "dst"))


def rank_quantiles_approx(spark: SparkSession, base: str) -> DataFrame:
    """Approximate 0.5, 0.9, 0.99 and 0.999 quantiles of the default page ranks."""
    return R.rank_quantiles(page_ranks(spark, base))


def crawl_to_page_ranks(spark: SparkSession, base: str) -> DataFrame:
    """Ranks of pages in the current crawl's link files, endpoints kept whole.

    The ranks are also written as one folder of ``node rank`` lines.
    """
    ranks = R.damped_rank(crawl_edges(spark, base).select("src", "dst"))
    textio.write_ranks(ranks, scratch_path(spark, "crawl-page-ranks"))
    return ranks


def crawl_text_to_page_ranks(spark: SparkSession, base: str) -> DataFrame:
    """The chain through text: export extracted edges as lines, then rank those lines.

    An endpoint holding a space changes the edge when the rank job reads the
    text back; that is the text format's behaviour and is kept.
    """
    from crawlrank.plans.jobs import page_rank_job

    edges_path = scratch_path(spark, "crawl-edge-text")
    textio.write_edges(crawl_edges(spark, base).select("src", "dst"), edges_path)
    return page_rank_job(spark, edges_path, scratch_path(spark, "crawl-text-ranks"))


def crawl_to_host_ranks(spark: SparkSession, base: str) -> DataFrame:
    """Ranks of hosts of the current crawl's cross-host graph."""
    return R.damped_rank(crawl_host_edges(spark, base))



def resumable_page_rank_job(spark: SparkSession, edges: DataFrame, state: str, output: str,
                            iterations: int = R.DEFAULT_ITERATIONS, alpha: float = R.DEFAULT_ALPHA,
                            *, max_new_iterations: int | None = None) -> DataFrame | None:
    """The page rank job with its state saved under ``state`` after every iteration.

    Run it again with the same arguments after a stop and it resumes after the
    last finished iteration. The ``node rank`` lines are written beside
    ``output`` and get its name once they are complete, so a stop never leaves a
    part of them there. A folder that this job did not write is not touched:
    finding one raises. Returns the final ranks, or None while unfinished.
    """
    ranks, _ = R.resumable_rank(edges, state, iterations, alpha,
                                    max_new_iterations=max_new_iterations)
    if ranks is None:
        return None
    started = f"{state}/output-started"
    if path_exists(spark, output):
        if not path_exists(spark, started):
            raise FileExistsError(output)
        return ranks
    unfinished = f"{output.rstrip('/')}-unfinished-{uuid.uuid4().hex}"
    textio.write_ranks(ranks, unfinished)
    spark.createDataFrame([(output,)], "path STRING").write.mode("append").parquet(started)
    publish(spark, unfinished, output)
    return ranks


def rank_restartable(spark: SparkSession, base: str) -> DataFrame:
    """Default page ranks computed in three time-boxed runs that resume from saved state."""
    edges = page_edges(spark, base).select("src", "dst")
    state = scratch_path(spark, "rank-state")
    output = scratch_path(spark, "rank-restartable")
    for budget in (4, 6, None):
        ranks = resumable_page_rank_job(spark, edges, state, output, max_new_iterations=budget)
    return textio.read_ranks(spark, output) if ranks is not None else ranks


RANK_RESTARTABLE_SQL = PAGE_RANK_SQL


def approx_page_ranks(spark: SparkSession, base: str) -> DataFrame:
    """Page ranks estimated from 16 random walks per page (see ``operators.walks``)."""
    return sampled_rank(page_edges(spark, base).select("src", "dst"), walkers=16)


def host_rank_report(spark: SparkSession, base: str) -> DataFrame:
    """Per ranked host: its rank, cross-host links out and in, and distinct linking hosts."""
    links = host_edges(spark, base)
    roles = E.node_roles(links)
    linking = H.host_in_links(links).select(F.col("host").alias("node"), "n_linking_hosts")
    return (
        host_ranks(spark, base)
        .join(roles, "node", "left")
        .join(linking, "node", "left")
        .select(
            F.col("node").alias("host"),
            "rank",
            F.coalesce("out_degree", F.lit(0)).cast("long").alias("n_out_links"),
            F.coalesce("in_degree", F.lit(0)).cast("long").alias("n_in_links"),
            F.coalesce("n_linking_hosts", F.lit(0)).cast("long").alias("n_linking_hosts"),
        )
    )


HOST_RANK_REPORT_SQL = HOST_RANK_SQL.replace(
    "SELECT node, rank FROM r WHERE i = 15",
    "SELECT r.node AS host, r.rank, "
    "(SELECT count(*) FROM e WHERE e.src = r.node) AS n_out_links, "
    "(SELECT count(*) FROM e WHERE e.dst = r.node) AS n_in_links, "
    "(SELECT count(DISTINCT e.src) FROM e WHERE e.dst = r.node) AS n_linking_hosts FROM r WHERE i = 15",
)
