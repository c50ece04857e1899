"""Queries over the versioned crawl store listing (``crawl_objects``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from crawlrank.operators import crawl as C
from crawlrank.operators import history
from crawlrank.operators import hosts as H
from crawlrank.operators.clicks import click_depths
from crawlrank.operators.resolve import resolve_links
from crawlrank.plans.hosts import host_sql
from crawlrank.session import scratch_path
from crawlrank.sources import tables, textio
from crawlrank.sources.quarantine import quarantine


def objects(spark: SparkSession, base: str) -> DataFrame:
    """The store listing table of the dataset."""
    return tables.crawl_objects(spark, base)


def shards(spark: SparkSession, base: str) -> DataFrame:
    """The shard table of the dataset."""
    return tables.crawl_shards(spark, base)


def current_link_files(spark: SparkSession, base: str) -> DataFrame:
    """``shard, key, content`` of every current link file."""
    return C.link_files(objects(spark, base))


def crawl_edges(spark: SparkSession, base: str) -> DataFrame:
    """``shard, key, line, src, dst``: edges of every current link file."""
    return C.extract_edges(current_link_files(spark, base))


# Current version of every existing object (exact copies collapsed first).
CURRENT_OBJECTS_ALL_SQL = """
SELECT shard, key, version_id, last_modified, size_bytes, content FROM (
  SELECT *, row_number() OVER (PARTITION BY shard, key ORDER BY last_modified DESC, version_id DESC) AS rn
  FROM (SELECT DISTINCT * FROM crawl_objects))
WHERE rn = 1 AND NOT deleted
"""
LINK_FILES_SQL = f"SELECT shard, key, content FROM ({CURRENT_OBJECTS_ALL_SQL}) WHERE starts_with(key, 'links/')"
# Lines of each link file, 1-based, with the header.
LINK_FILE_LINES_SQL = f"""
SELECT shard, key, content, ls, ls[1] AS header, regexp_matches(ls[1], '[^\\x00-\\x20]') AS usable
FROM (SELECT *, string_split_regex(content, '\\r\\n|\\r|\\n') AS ls FROM ({LINK_FILES_SQL}))
"""
EXTRACT_EDGES_SQL = f"""
SELECT shard, key, CAST(line AS INTEGER) AS line, header AS src,
       regexp_replace(ls[line], '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g') AS dst
FROM (SELECT *, unnest(range(2, len(ls) + 1)) AS line FROM ({LINK_FILE_LINES_SQL}) WHERE usable)
WHERE regexp_matches(ls[line], '[^\\x00-\\x20]')
"""


def current_objects(spark: SparkSession, base: str) -> DataFrame:
    """``shard, key, version_id, last_modified, size_bytes`` of every object that currently exists."""
    return C.current_objects(objects(spark, base))


CURRENT_OBJECTS_SQL = (
    f"SELECT shard, key, version_id, last_modified, size_bytes FROM ({CURRENT_OBJECTS_ALL_SQL})"
)


def read_link_files(spark: SparkSession, base: str) -> DataFrame:
    """``shard, key, content`` of every current link file, content exactly as stored."""
    return current_link_files(spark, base)


READ_LINK_FILES_SQL = LINK_FILES_SQL


def extract_edges(spark: SparkSession, base: str) -> DataFrame:
    """``shard, key, line, src, dst``: one row per target line of every current link file."""
    return crawl_edges(spark, base)


def link_file_headers(spark: SparkSession, base: str) -> DataFrame:
    """``shard, key, src, n_targets`` for current link files with a usable header."""
    return C.link_file_headers(current_link_files(spark, base))


LINK_FILE_HEADERS_SQL = f"""
SELECT f.shard, f.key, f.header AS src, count(e.line) AS n_targets
FROM ({LINK_FILE_LINES_SQL}) f LEFT JOIN ({EXTRACT_EDGES_SQL}) e ON f.shard = e.shard AND f.key = e.key
WHERE f.usable GROUP BY f.shard, f.key, f.header
"""


def rejected_link_files(spark: SparkSession, base: str) -> DataFrame:
    """Link files yielding nothing, written to a quarantine table and read back."""
    rejected = C.rejected_link_files(current_link_files(spark, base))
    return quarantine(rejected, scratch_path(spark, "quarantine-link-files"))


REJECTED_LINK_FILES_SQL = f"""
SELECT shard, key, CASE WHEN content = '' THEN 'empty' ELSE 'blank_header' END AS reason
FROM ({LINK_FILE_LINES_SQL}) WHERE NOT usable
"""


def link_file_stats(spark: SparkSession, base: str) -> DataFrame:
    """Per shard: link files, rejected and header-only files, edges and self-links."""
    return C.link_file_stats(current_link_files(spark, base), shards(spark, base))


LINK_FILE_STATS_SQL = f"""
WITH f AS ({LINK_FILE_LINES_SQL}),
e AS (SELECT shard, key, count(*) AS n, count(*) FILTER (WHERE dst = src) AS s
      FROM ({EXTRACT_EDGES_SQL}) GROUP BY shard, key),
per AS (SELECT f.shard, f.usable, coalesce(e.n, 0) AS n, coalesce(e.s, 0) AS s
        FROM f LEFT JOIN e ON f.shard = e.shard AND f.key = e.key)
SELECT c.shard,
       count(per.shard) AS n_link_files,
       count(per.shard) FILTER (WHERE NOT per.usable) AS n_rejected,
       count(per.shard) FILTER (WHERE per.usable AND per.n = 0) AS n_header_only,
       CAST(coalesce(sum(per.n), 0) AS BIGINT) AS n_edges,
       CAST(coalesce(sum(per.s), 0) AS BIGINT) AS n_self_links
FROM crawl_shards c LEFT JOIN per ON c.shard = per.shard GROUP BY c.shard
"""


def crawl_census(spark: SparkSession, base: str) -> DataFrame:
    """Per shard: current documents (``docs/``) and all other current objects."""
    return C.census(objects(spark, base), shards(spark, base))


CRAWL_CENSUS_SQL = f"""
SELECT c.shard,
       count(o.key) FILTER (WHERE starts_with(o.key, 'docs/')) AS n_docs,
       count(o.key) FILTER (WHERE NOT starts_with(o.key, 'docs/')) AS n_other
FROM crawl_shards c LEFT JOIN ({CURRENT_OBJECTS_ALL_SQL}) o ON c.shard = o.shard GROUP BY c.shard
"""


def crawl_census_total(spark: SparkSession, base: str) -> DataFrame:
    """Current documents and other current objects over all shards (zeros on empty input)."""
    return C.census_total(objects(spark, base))


CRAWL_CENSUS_TOTAL_SQL = f"""
SELECT count(*) FILTER (WHERE starts_with(key, 'docs/')) AS n_docs,
       count(*) FILTER (WHERE NOT starts_with(key, 'docs/')) AS n_other
FROM ({CURRENT_OBJECTS_ALL_SQL})
"""


def link_file_counts(spark: SparkSession, base: str) -> DataFrame:
    """Per shard: current link files, each counted once."""
    return C.link_file_counts(objects(spark, base), shards(spark, base))


LINK_FILE_COUNTS_SQL = f"""
SELECT c.shard, count(o.key) AS n_link_files
FROM crawl_shards c LEFT JOIN ({LINK_FILES_SQL}) o ON c.shard = o.shard GROUP BY c.shard
"""


def crawl_listing(spark: SparkSession, base: str) -> DataFrame:
    """Current objects per shard and top-level key prefix."""
    return C.listing(objects(spark, base))


CRAWL_LISTING_SQL = f"""
SELECT shard, split_part(key, '/', 1) AS prefix, count(*) AS n
FROM ({CURRENT_OBJECTS_ALL_SQL}) GROUP BY shard, split_part(key, '/', 1)
"""


def docs_links_coverage(spark: SparkSession, base: str) -> DataFrame:
    """Per shard: page hashes stored as both a document and a link file, or as only one."""
    return C.docs_links_coverage(objects(spark, base), shards(spark, base))


DOCS_LINKS_COVERAGE_SQL = f"""
WITH o AS ({CURRENT_OBJECTS_ALL_SQL}),
p AS (SELECT shard,
             CASE WHEN starts_with(key, 'docs/') THEN substr(key, 6) ELSE substr(key, 7) END AS h,
             max(CASE WHEN starts_with(key, 'docs/') THEN 1 ELSE 0 END) AS d,
             max(CASE WHEN starts_with(key, 'links/') THEN 1 ELSE 0 END) AS l
      FROM o WHERE starts_with(key, 'docs/') OR starts_with(key, 'links/') GROUP BY 1, 2)
SELECT c.shard,
       count(p.h) FILTER (WHERE d = 1 AND l = 1) AS n_both,
       count(p.h) FILTER (WHERE d = 1 AND l = 0) AS n_docs_only,
       count(p.h) FILTER (WHERE d = 0 AND l = 1) AS n_links_only
FROM crawl_shards c LEFT JOIN p ON c.shard = p.shard GROUP BY c.shard
"""


def daily_object_writes(spark: SparkSession, base: str) -> DataFrame:
    """Versions, delete markers and bytes written per shard and UTC day."""
    return C.daily_object_writes(objects(spark, base))


DAILY_OBJECT_WRITES_SQL = """
SELECT shard, CAST(timezone('UTC', last_modified) AS DATE) AS day, count(*) AS n_versions,
       count(*) FILTER (WHERE deleted) AS n_delete_markers,
       CAST(coalesce(sum(size_bytes), 0) AS BIGINT) AS n_bytes
FROM (SELECT DISTINCT * FROM crawl_objects) GROUP BY 1, 2
"""


def listing_validation(spark: SparkSession, base: str) -> DataFrame:
    """Per shard: rows, repeated rows, versions, delete markers, late rows, size mismatches."""
    return C.listing_validation(objects(spark, base), shards(spark, base))


LISTING_VALIDATION_SQL = """
WITH r AS (SELECT shard, count(*) AS n_rows FROM crawl_objects GROUP BY shard),
d AS (SELECT shard, count(*) AS n_versions,
             count(*) FILTER (WHERE deleted) AS n_delete_markers,
             count(*) FILTER (WHERE ingested_at > last_modified + INTERVAL 24 HOUR) AS n_late,
             count(*) FILTER (WHERE NOT deleted AND (content IS NULL OR size_bytes IS NULL
                                   OR size_bytes <> octet_length(encode(content)))) AS n_size_mismatch
      FROM (SELECT DISTINCT * FROM crawl_objects) GROUP BY shard)
SELECT c.shard, coalesce(r.n_rows, 0) AS n_rows, coalesce(r.n_rows - d.n_versions, 0) AS n_repeated,
       coalesce(d.n_versions, 0) AS n_versions, coalesce(d.n_delete_markers, 0) AS n_delete_markers,
       coalesce(d.n_late, 0) AS n_late, coalesce(d.n_size_mismatch, 0) AS n_size_mismatch
FROM crawl_shards c LEFT JOIN r ON c.shard = r.shard LEFT JOIN d ON c.shard = d.shard
"""


def out_of_order_versions(spark: SparkSession, base: str) -> DataFrame:
    """Versions ingested after a newer version of the same object had been ingested."""
    return C.out_of_order_versions(objects(spark, base))


OUT_OF_ORDER_VERSIONS_SQL = """
WITH v AS (SELECT DISTINCT shard, key, version_id, last_modified, ingested_at FROM crawl_objects)
SELECT a.shard, a.key, a.version_id, a.last_modified, a.ingested_at FROM v a
WHERE EXISTS (SELECT 1 FROM v b WHERE b.shard = a.shard AND b.key = a.key
              AND b.last_modified > a.last_modified AND b.ingested_at < a.ingested_at)
"""


def crawl_frontier(spark: SparkSession, base: str) -> DataFrame:
    """Link targets that head no link file, with their links and distinct linking sources."""
    return C.crawl_frontier(crawl_edges(spark, base))


CRAWL_FRONTIER_SQL = f"""
WITH e AS ({EXTRACT_EDGES_SQL})
SELECT dst AS url, count(*) AS n_links, count(DISTINCT src) AS n_sources FROM e
WHERE dst NOT IN (SELECT src FROM e) GROUP BY dst
"""


def duplicate_link_sources(spark: SparkSession, base: str) -> DataFrame:
    """Source URLs heading two or more current link files, with file and shard counts."""
    return C.duplicate_link_sources(link_file_headers(spark, base))


DUPLICATE_LINK_SOURCES_SQL = f"""
SELECT header AS src, count(*) AS n_files, count(DISTINCT shard) AS n_shards
FROM ({LINK_FILE_LINES_SQL}) WHERE usable GROUP BY header HAVING count(*) >= 2
"""


def link_target_kinds(spark: SparkSession, base: str) -> DataFrame:
    """Per shard: extracted targets with a host, with an empty host, or malformed."""
    return H.target_kinds(crawl_edges(spark, base))


LINK_TARGET_KINDS_SQL = f"""
SELECT shard, CASE WHEN h IS NULL THEN 'malformed' WHEN h = '' THEN 'empty_host' ELSE 'host' END AS kind,
       count(*) AS n
FROM (SELECT shard, {host_sql('dst')} AS h FROM ({EXTRACT_EDGES_SQL})) GROUP BY 1, 2
"""


def approx_distinct_targets_per_shard(spark: SparkSession, base: str) -> DataFrame:
    """Per shard: HyperLogLog++ estimate of distinct link targets (1% relative error)."""
    return C.approx_distinct_targets(crawl_edges(spark, base), shards(spark, base))


def crawl_host_edges(spark: SparkSession, base: str) -> DataFrame:
    """``src, dst``: the cross-host graph of the current crawl, endpoints whole."""
    return H.host_graph(crawl_edges(spark, base).select("src", "dst"))


def crawl_host_graph(spark: SparkSession, base: str) -> DataFrame:
    """The cross-host graph of the current crawl, also written as one edge text folder.

    Returns the host edges themselves: an endpoint that stays a raw URL may hold
    a space, which the text format cannot keep whole.
    """
    hosts = crawl_host_edges(spark, base)
    textio.write_edges(hosts, scratch_path(spark, "crawl-host-graph"))
    return hosts


CRAWL_HOST_GRAPH_SQL = f"""
SELECT src, dst FROM (
  SELECT coalesce(hs, src) AS src, CASE WHEN hs IS NULL THEN dst ELSE coalesce(hd, dst) END AS dst
  FROM (SELECT *, {host_sql('src')} AS hs, {host_sql('dst')} AS hd FROM ({EXTRACT_EDGES_SQL})))
WHERE src <> dst
"""


def shard_balance(spark: SparkSession, base: str) -> DataFrame:
    """Per shard: current documents, link files and other objects with their bytes."""
    return C.shard_balance(objects(spark, base), shards(spark, base))


SHARD_BALANCE_SQL = f"""
SELECT c.shard,
       count(o.key) FILTER (WHERE starts_with(o.key, 'docs/')) AS n_docs,
       CAST(coalesce(sum(coalesce(o.size_bytes, 0)) FILTER (WHERE starts_with(o.key, 'docs/')), 0) AS BIGINT) AS doc_bytes,
       count(o.key) FILTER (WHERE starts_with(o.key, 'links/')) AS n_link_files,
       CAST(coalesce(sum(coalesce(o.size_bytes, 0)) FILTER (WHERE starts_with(o.key, 'links/')), 0) AS BIGINT) AS link_bytes,
       count(o.key) FILTER (WHERE NOT starts_with(o.key, 'docs/') AND NOT starts_with(o.key, 'links/')) AS n_other,
       CAST(coalesce(sum(coalesce(o.size_bytes, 0))
            FILTER (WHERE NOT starts_with(o.key, 'docs/') AND NOT starts_with(o.key, 'links/')), 0) AS BIGINT)
         AS other_bytes
FROM crawl_shards c LEFT JOIN ({CURRENT_OBJECTS_ALL_SQL}) o ON c.shard = o.shard GROUP BY c.shard
"""


# --------------------------------------------------------------------------
# Resolved links and the past of the crawl


def resolved_page_links(spark: SparkSession, base: str) -> DataFrame:
    """``shard, key, line, src, dst``: links of the current crawl as absolute, normalised URLs."""
    return resolve_links(crawl_edges(spark, base)).select("shard", "key", "line", "src", "dst")


def link_history(spark: SparkSession, base: str) -> DataFrame:
    """``shard, key, src, dst, valid_from, valid_to``: from when until when each link file held each link."""
    return history.link_history(objects(spark, base))


# Targets of any version's content (``x``), as extraction takes them; null without a usable header.
TARGETS_SQL = """CASE WHEN regexp_matches(string_split_regex(content, '\r\n|\r|\n')[1], '[^\x00-\x20]') THEN
  list_filter(list_transform(string_split_regex(content, '\r\n|\r|\n')[2:],
    lambda x: regexp_replace(x, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')), lambda x: x <> '') END"""
LINK_VERSIONS_SQL = f"""
SELECT *, string_split_regex(content, '\r\n|\r|\n')[1] AS header, {TARGETS_SQL} AS targets
FROM (SELECT DISTINCT * FROM crawl_objects WHERE starts_with(key, 'links/'))
"""
LINK_HISTORY_SQL = f"""
WITH v AS (
  SELECT *, lead(last_modified) OVER w AS until, row_number() OVER w AS i
  FROM (SELECT * FROM ({LINK_VERSIONS_SQL})
        QUALIFY row_number() OVER (PARTITION BY shard, key, last_modified ORDER BY version_id DESC) = 1)
  WINDOW w AS (PARTITION BY shard, key ORDER BY last_modified)),
held AS (SELECT DISTINCT shard, key, i, last_modified, until, header AS src, unnest(targets) AS dst FROM v WHERE NOT deleted),
runs AS (SELECT *, i - row_number() OVER (PARTITION BY shard, key, src, dst ORDER BY i) AS run FROM held)
SELECT shard, key, src, dst, min(last_modified) AS valid_from,
       CASE WHEN count(until) = count(*) THEN max(until) END AS valid_to
FROM runs GROUP BY shard, key, src, dst, run
"""


def link_file_versions(spark: SparkSession, base: str) -> DataFrame:
    """Per link file, how many versions it has and how its number of targets changed across them."""
    return history.link_file_versions(objects(spark, base))


LINK_FILE_VERSIONS_SQL = f"""
WITH v AS (SELECT *, coalesce(len(targets), 0) AS n FROM ({LINK_VERSIONS_SQL})),
stored AS (SELECT *, lag(n) OVER (PARTITION BY shard, key ORDER BY last_modified, version_id) AS before FROM v WHERE NOT deleted)
SELECT shard, key,
       (SELECT arg_max(v.deleted, (v.last_modified, v.version_id)) FROM v WHERE v.shard = s.shard AND v.key = s.key) AS removed,
       count(*) AS n_versions,
       arg_min(n, (last_modified, version_id)) AS first_targets, arg_max(n, (last_modified, version_id)) AS last_targets,
       count(*) FILTER (WHERE n > before) AS n_rises, count(*) FILTER (WHERE n < before) AS n_falls
FROM stored s GROUP BY shard, key
"""


def links_to_removed_pages(spark: SparkSession, base: str) -> DataFrame:
    """``shard, key, line, src, dst, removed_at``: links of current pages to pages removed from the store."""
    return history.links_to_removed_pages(objects(spark, base))


LINKS_TO_REMOVED_PAGES_SQL = f"""
WITH v AS ({LINK_VERSIONS_SQL}),
last AS (SELECT * FROM v QUALIFY row_number() OVER (PARTITION BY shard, key ORDER BY last_modified DESC, version_id DESC) = 1),
held AS (SELECT * FROM v WHERE NOT deleted
         QUALIFY row_number() OVER (PARTITION BY shard, key ORDER BY last_modified DESC, version_id DESC) = 1),
gone AS (SELECT h.header AS url, max(l.last_modified) AS removed_at FROM last l JOIN held h USING (shard, key)
         WHERE l.deleted AND regexp_matches(h.header, '[^\x00-\x20]')
           AND h.header NOT IN (SELECT header FROM last WHERE NOT deleted AND header IS NOT NULL) GROUP BY 1)
SELECT e.shard, e.key, e.line, e.src, e.dst, removed_at FROM ({EXTRACT_EDGES_SQL}) e JOIN gone ON e.dst = url
"""


def site_click_depths(spark: SparkSession, base: str) -> DataFrame:
    """``host, url, depth``: how many clicks each page is from its site's home page; null if it can't be reached."""
    return click_depths(resolved_page_links(spark, base))


def referring_host_changes(spark: SparkSession, base: str) -> DataFrame:
    """``host, day, n_gained, n_lost, n_referrers``: how many other sites began or stopped to link to each site, by day."""
    return history.referring_host_changes(link_history(spark, base))


REFERRING_HOST_CHANGES_SQL = f"""
WITH links AS (
  SELECT {host_sql('dst')} AS host, {host_sql('src')} AS referrer, CAST(valid_from AS DATE) AS since, CAST(valid_to AS DATE) AS until
  FROM ({LINK_HISTORY_SQL})),
horizon AS (SELECT max(greatest(since, until)) AS last FROM links),
held AS (
  SELECT DISTINCT host, referrer, CAST(unnest(range(since, coalesce(until, last + 2), INTERVAL 1 DAY)) AS DATE) AS day
  FROM links, horizon WHERE host <> '' AND referrer <> '' AND host <> referrer),
turns AS (
  SELECT host, day, 1 AS gained, 0 AS lost FROM held h
  WHERE NOT EXISTS (FROM held b WHERE b.host = h.host AND b.referrer = h.referrer AND b.day = h.day - 1)
  UNION ALL
  SELECT host, day + 1, 0, 1 FROM held h
  WHERE NOT EXISTS (FROM held b WHERE b.host = h.host AND b.referrer = h.referrer AND b.day = h.day + 1)),
days AS (SELECT host, day, sum(gained) AS n_gained, sum(lost) AS n_lost FROM turns, horizon WHERE day <= last GROUP BY ALL)
SELECT host, day, CAST(n_gained AS BIGINT) AS n_gained, CAST(n_lost AS BIGINT) AS n_lost,
       CAST((SELECT count(*) FROM held WHERE held.host = days.host AND held.day = days.day) AS BIGINT) AS n_referrers
FROM days
"""
