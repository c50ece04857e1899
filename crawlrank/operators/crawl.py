"""Operators on the versioned crawl store listing.

The listing (``crawl_objects``) has one row per object version. An object is
``(shard, key)``; its current version is the row with the latest
``last_modified``, ties going to the greatest ``version_id``; a current delete
marker means the object is gone. Exact repeated rows are copies and count once.

Current versions are found with one grouping on ``(shard, key)`` taking the
maximum of a ``(last_modified, version_id, ...)`` struct. That aggregate
combines map-side, so an object with millions of versions collapses to one row
per task before the shuffle, unlike a window over the object's versions. Key
prefix filters sit on the grouping key and are pushed into the Parquet scan.

A link file is a current object whose key starts with ``links/``. Its content
splits into lines at CRLF, LF or CR; line 1 is the source URL (used
unstripped), and each later line, stripped of characters up to U+0020, is one
target unless empty. A file whose header is blank yields nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crawlrank.functions import is_blank, split_lines, strip_controls

LINKS_PREFIX = "links/"
DOCS_PREFIX = "docs/"
DAY_MICROS = 86_400 * 1_000_000


# --------------------------------------------------------------------------
# Versions


def current_versions(objects: DataFrame, *columns: str, include_deleted: bool = False) -> DataFrame:
    """``shard, key, version_id, last_modified, deleted`` and ``columns`` of each object's current version.

    Objects whose current version is a delete marker are dropped unless
    ``include_deleted`` is set.
    """
    fields = ["last_modified", "version_id", "deleted", *columns]
    latest = objects.groupBy("shard", "key").agg(F.max(F.struct(*fields)).alias("v"))
    out = latest.select("shard", "key", *[F.col("v")[f].alias(f) for f in fields])
    if not include_deleted:
        out = out.where(~F.col("deleted"))
    return out


def current_objects(objects: DataFrame) -> DataFrame:
    """``shard, key, version_id, last_modified, size_bytes`` per existing object."""
    return current_versions(objects, "size_bytes").select(
        "shard", "key", "version_id", "last_modified", "size_bytes"
    )


def link_files(objects: DataFrame) -> DataFrame:
    """``shard, key, content`` of every current link file (zero-byte ones included)."""
    links = objects.where(F.col("key").startswith(LINKS_PREFIX))
    version = ["shard", "key", "last_modified", "version_id"]
    # Contents are fetched only for current versions; repeated rows of one fold into one.
    heads = current_versions(links).select(*version)
    held = links.where(~F.col("deleted")).select(*version, "content").join(heads, version)
    # Grouped by all join columns, rows stay where the join put them.
    return held.groupBy(*version).agg(F.max("content").alias("content")).select("shard", "key", "content")


# --------------------------------------------------------------------------
# Link-file parsing


def _file_parts(files: DataFrame) -> DataFrame:
    """Adds ``lines``, ``header`` and ``usable`` to link-file rows.

    A link file whose content is missing (null) has no lines: it yields no
    edges and is neither empty nor blank-headed (``usable`` is null).
    """
    lines = split_lines(F.col("content"))
    return (
        files.withColumn("lines", lines)
        .withColumn("header", F.get(F.col("lines"), 0))
        .withColumn("usable", ~is_blank(F.col("header")))
    )


def extract_edges(files: DataFrame, *keep: str) -> DataFrame:
    """``shard, key, line, src, dst`` and the columns to ``keep``: one row per target line of each usable link file.

    ``line`` is the 1-based line number of the target (the header is line 1).
    Repeats, self-links and relative links are kept.
    """
    parts = _file_parts(files).where(F.col("usable"))
    exploded = parts.select(
        "shard", "key", *keep, F.col("header").alias("src"), F.posexplode("lines").alias("pos", "raw")
    )
    return (
        exploded.where(F.col("pos") > 0)
        .select(
            "shard",
            "key",
            (F.col("pos") + 1).cast("int").alias("line"),
            "src",
            strip_controls(F.col("raw")).alias("dst"),
            *keep,
        )
        .where(F.col("dst") != "")
    )


def link_file_report(files: DataFrame, *keep: str) -> DataFrame:
    """Per link file: ``shard, key, src, usable, empty, n_targets, n_self_links`` and the columns to ``keep``.

    Counted inside each row with array functions; nothing is exploded.
    """
    parts = _file_parts(files)
    targets = F.filter(
        F.transform(F.slice("lines", 2, F.size("lines") - 1), strip_controls), lambda x: x != ""
    )
    return parts.select(
        "shard",
        "key",
        F.col("header").alias("src"),
        "usable",
        (F.col("content") == "").alias("empty"),
        F.when(F.col("usable"), F.size(targets)).otherwise(0).cast("long").alias("n_targets"),
        F.when(F.col("usable"), F.size(F.filter(targets, lambda x: x == F.col("header"))))
        .otherwise(0)
        .cast("long")
        .alias("n_self_links"),
        *keep,
    )


def link_file_headers(files: DataFrame) -> DataFrame:
    """``shard, key, src, n_targets`` for link files with a usable header."""
    return link_file_report(files).where(F.col("usable")).select("shard", "key", "src", "n_targets")


def rejected_link_files(files: DataFrame) -> DataFrame:
    """``shard, key, reason`` (``empty`` or ``blank_header``) for files yielding nothing."""
    report = link_file_report(files).where(~F.col("usable"))
    reason = F.when(F.col("empty"), F.lit("empty")).otherwise(F.lit("blank_header"))
    return report.select("shard", "key", reason.alias("reason"))


def per_shard(shards: DataFrame, counts: DataFrame, columns: list[str]) -> DataFrame:
    """One row per shard of the shard table, with zeros where ``counts`` has none.

    The shard table is small and fixed (one row per storage shard), so the
    join is planned as a broadcast by the adaptive planner.
    """
    joined = shards.select("shard").join(counts, "shard", "left")
    return joined.select(
        "shard", *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in columns]
    )


def link_file_stats(files: DataFrame, shards: DataFrame) -> DataFrame:
    """Per shard: link files, rejected, header-only, edges and self-links."""
    report = link_file_report(files)
    counts = report.groupBy("shard").agg(
        F.count(F.lit(1)).alias("n_link_files"),
        F.count_if(~F.col("usable")).alias("n_rejected"),
        F.count_if(F.col("usable") & (F.col("n_targets") == 0)).alias("n_header_only"),
        F.sum("n_targets").alias("n_edges"),
        F.sum("n_self_links").alias("n_self_links"),
    )
    return per_shard(
        shards, counts, ["n_link_files", "n_rejected", "n_header_only", "n_edges", "n_self_links"]
    )


# --------------------------------------------------------------------------
# Census and listing reports


def census(objects: DataFrame, shards: DataFrame) -> DataFrame:
    """``shard, n_docs, n_other``: current documents and all other current objects."""
    current = current_versions(objects)
    is_doc = F.col("key").startswith(DOCS_PREFIX)
    counts = current.groupBy("shard").agg(
        F.count_if(is_doc).alias("n_docs"), F.count_if(~is_doc).alias("n_other")
    )
    return per_shard(shards, counts, ["n_docs", "n_other"])


def census_total(objects: DataFrame) -> DataFrame:
    """``n_docs, n_other`` over all shards; zeros on empty input."""
    current = current_versions(objects)
    is_doc = F.col("key").startswith(DOCS_PREFIX)
    return current.agg(
        F.count_if(is_doc).cast("long").alias("n_docs"),
        F.count_if(~is_doc).cast("long").alias("n_other"),
    )


def link_file_counts(objects: DataFrame, shards: DataFrame) -> DataFrame:
    """``shard, n_link_files``: each current link file counted once."""
    files = current_versions(objects.where(F.col("key").startswith(LINKS_PREFIX)))
    counts = files.groupBy("shard").agg(F.count(F.lit(1)).alias("n_link_files"))
    return per_shard(shards, counts, ["n_link_files"])


def key_prefix(key: Column) -> Column:
    """The key up to its first ``/``, or the whole key."""
    return F.substring_index(key, "/", 1)


def listing(objects: DataFrame) -> DataFrame:
    """``shard, prefix, n``: current objects per shard and top-level key prefix."""
    current = current_versions(objects)
    return current.groupBy("shard", key_prefix(F.col("key")).alias("prefix")).agg(
        F.count(F.lit(1)).alias("n")
    )


def docs_links_coverage(objects: DataFrame, shards: DataFrame) -> DataFrame:
    """Per shard, distinct page hashes with both a document and a link file, or one."""
    kinds = objects.where(
        F.col("key").startswith(DOCS_PREFIX) | F.col("key").startswith(LINKS_PREFIX)
    )
    current = current_versions(kinds)
    is_doc = F.col("key").startswith(DOCS_PREFIX)
    page = F.when(is_doc, F.expr("substring(key, 6)")).otherwise(F.expr("substring(key, 7)"))
    per_page = current.groupBy("shard", page.alias("h")).agg(
        F.max(is_doc.cast("int")).alias("d"), F.max((~is_doc).cast("int")).alias("l")
    )
    counts = per_page.groupBy("shard").agg(
        F.count_if((F.col("d") == 1) & (F.col("l") == 1)).alias("n_both"),
        F.count_if((F.col("d") == 1) & (F.col("l") == 0)).alias("n_docs_only"),
        F.count_if((F.col("d") == 0) & (F.col("l") == 1)).alias("n_links_only"),
    )
    return per_shard(shards, counts, ["n_both", "n_docs_only", "n_links_only"])


def distinct_versions(objects: DataFrame, *columns: str) -> DataFrame:
    """One row per distinct version row, with ``copies`` = how often it was listed.

    Rows with the same version id are exact copies, so grouping on
    ``(shard, version_id)`` dedupes without shuffling every column.
    """
    return objects.groupBy("shard", "version_id").agg(
        F.count(F.lit(1)).alias("copies"), *[F.first(c).alias(c) for c in columns]
    )


def utc_day(ts: Column) -> Column:
    """UTC calendar date of a timestamp, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / 86_400).cast("int"))


def daily_object_writes(objects: DataFrame) -> DataFrame:
    """``shard, day, n_versions, n_delete_markers, n_bytes`` per shard and UTC day."""
    versions = distinct_versions(objects, "last_modified", "deleted", "size_bytes")
    return versions.groupBy("shard", utc_day(F.col("last_modified")).alias("day")).agg(
        F.count(F.lit(1)).alias("n_versions"),
        F.count_if(F.col("deleted")).alias("n_delete_markers"),
        F.coalesce(F.sum("size_bytes"), F.lit(0)).cast("long").alias("n_bytes"),
    )


def listing_validation(objects: DataFrame, shards: DataFrame) -> DataFrame:
    """Per shard: rows, repeated rows, versions, delete markers, late rows, size mismatches."""
    checked = objects.select(
        "shard",
        "version_id",
        "deleted",
        (F.unix_micros("ingested_at") - F.unix_micros("last_modified") > DAY_MICROS).alias("late"),
        (
            ~F.col("deleted")
            & (
                F.col("content").isNull()
                | F.col("size_bytes").isNull()
                | (F.col("size_bytes") != F.octet_length("content"))
            )
        ).alias("mismatch"),
    )
    versions = distinct_versions(checked, "deleted", "late", "mismatch")
    counts = versions.groupBy("shard").agg(
        F.sum("copies").alias("n_rows"),
        F.sum(F.col("copies") - 1).alias("n_repeated"),
        F.count(F.lit(1)).alias("n_versions"),
        F.count_if(F.col("deleted")).alias("n_delete_markers"),
        F.count_if(F.col("late")).alias("n_late"),
        F.count_if(F.col("mismatch")).alias("n_size_mismatch"),
    )
    return per_shard(
        shards,
        counts,
        ["n_rows", "n_repeated", "n_versions", "n_delete_markers", "n_late", "n_size_mismatch"],
    )


def out_of_order_versions(objects: DataFrame, chunk_seconds: int = 3600) -> DataFrame:
    """Versions that arrived after a newer version of the same object had arrived.

    A version is out of order when some version of its object has a later
    ``last_modified`` and a strictly earlier ``ingested_at``: its
    ``ingested_at`` exceeds the minimum ``ingested_at`` over the object's later
    timestamps (a suffix minimum).

    An object's timestamps are cut into chunks of ``chunk_seconds``, so one with
    a great many versions is held by different tasks. Suffix minima are taken
    inside each chunk, and across an object's chunks over one row per chunk; no
    task ever holds all of an object's versions.
    """
    versions = distinct_versions(objects, "key", "last_modified", "ingested_at")
    stamps = (
        versions.groupBy("shard", "key", "last_modified")
        .agg(F.min("ingested_at").alias("min_ing"))
        .withColumn("chunk", F.floor(F.unix_seconds("last_modified") / chunk_seconds))
    )
    before = Window.unboundedPreceding
    in_chunk = Window.partitionBy("shard", "key", "chunk").orderBy(
        F.col("last_modified").desc()).rowsBetween(before, -1)
    stamps = stamps.withColumn("later_in_chunk", F.min("min_ing").over(in_chunk))
    per_chunk = stamps.groupBy("shard", "key", "chunk").agg(F.min("min_ing").alias("chunk_min"))
    across = Window.partitionBy("shard", "key").orderBy(F.col("chunk").desc()).rowsBetween(before, -1)
    per_chunk = per_chunk.withColumn("later_chunks", F.min("chunk_min").over(across)).drop("chunk_min")
    bounds = stamps.join(per_chunk, ["shard", "key", "chunk"]).select(
        "shard", "key", "last_modified",
        F.least("later_in_chunk", "later_chunks").alias("earliest_newer"),
    )
    return (
        versions.join(bounds, ["shard", "key", "last_modified"])
        .where(F.col("ingested_at") > F.col("earliest_newer"))
        .select("shard", "key", "version_id", "last_modified", "ingested_at")
    )


# --------------------------------------------------------------------------
# Reports over extracted edges


def crawl_frontier(edges: DataFrame) -> DataFrame:
    """``url, n_links, n_sources``: targets that are no link file's source.

    Target and source roles are unioned and grouped once instead of an anti-join.
    """
    targets = (
        edges.groupBy("dst", "src").agg(F.count(F.lit(1)).alias("n"))
        .groupBy("dst")
        .agg(F.sum("n").alias("n_links"), F.count(F.lit(1)).alias("n_sources"))
        .select(F.col("dst").alias("url"), "n_links", "n_sources", F.lit(0).alias("is_src"))
    )
    sources = edges.select(
        F.col("src").alias("url"),
        F.lit(0).cast("long").alias("n_links"),
        F.lit(0).cast("long").alias("n_sources"),
        F.lit(1).alias("is_src"),
    )
    return (
        targets.unionByName(sources)
        .groupBy("url")
        .agg(F.sum("n_links").alias("n_links"), F.sum("n_sources").alias("n_sources"),
             F.max("is_src").alias("is_src"))
        .where(F.col("is_src") == 0)
        .select("url", F.col("n_links").cast("long"), F.col("n_sources").cast("long"))
    )


def duplicate_link_sources(headers: DataFrame) -> DataFrame:
    """``src, n_files, n_shards`` for sources heading two or more current link files."""
    return (
        headers.groupBy("src", "shard").agg(F.count(F.lit(1)).alias("n"))
        .groupBy("src")
        .agg(F.sum("n").alias("n_files"), F.count(F.lit(1)).alias("n_shards"))
        .where(F.col("n_files") >= 2)
    )


def approx_distinct_targets(edges: DataFrame, shards: DataFrame, rsd: float = 0.01) -> DataFrame:
    """``shard, approx_targets``: HyperLogLog++ estimate of distinct targets per shard."""
    counts = edges.groupBy("shard").agg(
        F.approx_count_distinct("dst", rsd).alias("approx_targets")
    )
    return per_shard(shards, counts, ["approx_targets"])


def shard_balance(objects: DataFrame, shards: DataFrame) -> DataFrame:
    """Per shard: current documents, link files and other objects, each with their bytes.

    Sizes come from the listing (``size_bytes``; a missing size counts 0), so
    no content is read.
    """
    current = current_versions(objects, "size_bytes")
    size = F.coalesce(F.col("size_bytes"), F.lit(0))
    is_doc = F.col("key").startswith(DOCS_PREFIX)
    is_link = F.col("key").startswith(LINKS_PREFIX)
    is_other = ~is_doc & ~is_link
    counts = current.groupBy("shard").agg(
        F.count_if(is_doc).alias("n_docs"),
        F.sum(F.when(is_doc, size).otherwise(0)).alias("doc_bytes"),
        F.count_if(is_link).alias("n_link_files"),
        F.sum(F.when(is_link, size).otherwise(0)).alias("link_bytes"),
        F.count_if(is_other).alias("n_other"),
        F.sum(F.when(is_other, size).otherwise(0)).alias("other_bytes"),
    )
    return per_shard(shards, counts,
                     ["n_docs", "doc_bytes", "n_link_files", "link_bytes", "n_other", "other_bytes"])
