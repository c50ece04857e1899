"""Other ways to weigh pages than their default rank, and what page ranks say about hosts and documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crawlrank.functions import host_of
from crawlrank.operators import crawl as C
from crawlrank.operators import fetching, hubs
from crawlrank.operators import rank as R
from crawlrank.operators.published import latest_published
from crawlrank.operators.rank_updates import first_ranks, update_ranks
from crawlrank.operators.resolve import page_urls
from crawlrank.plans.crawl import objects, resolved_page_links
from crawlrank.plans.graph import LENIENT_EDGES_SQL, LOOP_FREE_EDGES_SQL, loop_free_edges, page_edges
from crawlrank.plans.hosts import host_sql
from crawlrank.plans.published import PARSE_RANK_LINES_SQL
from crawlrank.plans.ranks import rank_sql
from crawlrank.session import stored
from crawlrank.sources import tables


def seeded_page_ranks(spark: SparkSession, base: str) -> DataFrame:
    """``node, established, rank``: page ranks that only pages of the latest published run bring in."""
    published = latest_published(tables.rank_lines(spark, base))
    return R.seeded_rank(page_edges(spark, base).select("src", "dst"), published)


SEEDED_PAGE_RANKS_SQL = f"""
WITH RECURSIVE
e AS ({LOOP_FREE_EDGES_SQL}),
deg AS (SELECT src, count(*) AS n FROM e GROUP BY src),
known AS (SELECT DISTINCT node FROM ({PARSE_RANK_LINES_SQL}) WHERE run_date = (SELECT max(run_date) FROM rank_lines)),
nodes AS (SELECT node, node IN (SELECT node FROM known) AS established FROM (SELECT src AS node FROM e UNION SELECT dst FROM e)),
t AS (SELECT src, dst, CAST(0.85 AS DOUBLE) / n AS w, 0 AS own FROM e JOIN deg USING (src)
      UNION ALL SELECT node, node, 0, CASE WHEN established THEN 1 ELSE 0 END FROM nodes),
r(i, node, rank) AS (
  SELECT 0, node, CASE WHEN established THEN CAST(1 AS DOUBLE) ELSE 0 END FROM nodes
  UNION ALL SELECT i + 1, dst, sum(rank * w) + 0.15 * max(own) FROM r JOIN t ON node = src WHERE i < 15 GROUP BY i, dst)
SELECT node, established, rank FROM r JOIN nodes USING (node) WHERE i = 15
"""


def hub_authority_scores(spark: SparkSession, base: str) -> DataFrame:
    """``node, hub, authority``: how good each page's links are, and how good the pages that link to it."""
    return hubs.hub_authority_scores(loop_free_edges(spark, base).select("src", "dst"))


HUB_AUTHORITY_SCORES_SQL = f"""
WITH RECURSIVE
e AS (SELECT src, dst, count(*) AS m FROM ({LOOP_FREE_EDGES_SQL}) GROUP BY ALL),
h(i, node, hub) AS (
  SELECT 0, node, CAST(1 AS DOUBLE) FROM (SELECT src AS node FROM e UNION SELECT dst FROM e)
  UNION ALL
  SELECT i + 1, b.src, sum(s * b.m) FROM (
    SELECT i, a.dst AS v, sum(hub * a.m) AS s FROM h JOIN e a ON node = a.src WHERE i < 15 GROUP BY i, a.dst)
  JOIN e b ON v = b.dst GROUP BY i, b.src),
authorities AS (SELECT dst AS node, sum(hub * m) AS s FROM h JOIN e ON node = src WHERE i = 14 GROUP BY dst)
SELECT node, coalesce(hub / (SELECT sqrt(sum(hub * hub)) FROM h WHERE i = 15), 0) AS hub,
       coalesce(s / (SELECT sqrt(sum(s * s)) FROM authorities), 0) AS authority
FROM (SELECT node FROM h WHERE i = 0) LEFT JOIN (SELECT node, hub FROM h WHERE i = 15) USING (node)
LEFT JOIN authorities USING (node)
"""


def host_rank_flow(spark: SparkSession, base: str) -> DataFrame:
    """``from_host, to_host, n_links, rank_passed, share``: the page rank that each host passes to each other."""
    flow = R.rank_flow(page_edges(spark, base).select("src", "dst"), lambda node: F.coalesce(host_of(node), node))
    return flow.withColumnsRenamed({"from_group": "from_host", "to_group": "to_host"})


HOST_RANK_FLOW_SQL = rank_sql(LENIENT_EDGES_SQL, 14, 0.85) + f"""
SELECT from_host, to_host, n_links, rank_passed, rank_passed / sum(rank_passed) OVER (PARTITION BY to_host) AS share
FROM (SELECT coalesce({host_sql('e.src')}, e.src) AS from_host, coalesce({host_sql('e.dst')}, e.dst) AS to_host,
             count(*) AS n_links, sum(0.85 * rank / n) AS rank_passed
      FROM e JOIN deg USING (src) JOIN r ON r.node = e.src AND r.i = 14 GROUP BY 1, 2)
"""


def document_ranks(spark: SparkSession, base: str) -> DataFrame:
    """``shard, key, url, rank`` of every stored document, by the link file of the same page."""
    listing = objects(spark, base)
    ranks = R.damped_rank(resolved_page_links(spark, base).select("src", "dst"))
    name = lambda prefix: F.substr("key", F.lit(len(prefix) + 1)).alias("page")
    headers = C.link_file_headers(C.link_files(listing)).select("shard", name(C.LINKS_PREFIX), "src")
    documents = C.current_objects(listing.where(F.col("key").startswith(C.DOCS_PREFIX))).select("shard", "key", name(C.DOCS_PREFIX))
    found = documents.join(page_urls(headers), ["shard", "page"], "left")
    return found.join(ranks.withColumnRenamed("node", "url"), "url", "left").select("shard", "key", "url", "rank")


def crawl_fetch_plan(spark: SparkSession, base: str) -> DataFrame:
    """``url, rank, allowed``: known pages not fetched yet, how much they matter, and whether robots files allow them."""
    listing = objects(spark, base)
    ranks = R.damped_rank(resolved_page_links(spark, base).select("src", "dst"))
    fetched = page_urls(C.link_file_headers(C.link_files(listing)).select("src"))
    return fetching.fetch_plan(ranks, fetched, fetching.robots_files(listing))


def rank_after_changes(spark: SparkSession, base: str, since: str = "2026-04-24T00:00:00Z") -> DataFrame:
    """``node, old_rank, rank``: page ranks of the crawl as it was known at ``since``, and brought up to date from there."""
    listing = objects(spark, base)
    edges = lambda rows: stored(C.extract_edges(C.link_files(rows)).select("src", "dst"), "edges")
    old, new = edges(listing.where(F.col("ingested_at") < F.lit(since).cast("timestamp"))), edges(listing)
    before = first_ranks(old)
    after = update_ranks(before, old, new)
    return before.withColumnRenamed("rank", "old_rank").join(after, "node", "full").select("node", "old_rank", "rank")
