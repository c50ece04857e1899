"""What the stored versions of link files tell about the past of the page graph.

Questions about an object's neighbouring versions are answered over columns
without content, and an object's timestamps are cut into chunks, so that one with
a great many versions is held by different tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crawlrank.functions import host_of, is_blank
from crawlrank.operators import crawl

OBJECT = ["shard", "key"]
VERSION = [*OBJECT, "last_modified", "version_id"]

#: The first line of a link file.
HEADER = r"\A[^\r\n]*"


def _link_versions(objects: DataFrame) -> DataFrame:
    return objects.where(F.col("key").startswith(crawl.LINKS_PREFIX))


def _beside(versions: DataFrame, order: Column, value: Column, name: str, chunk_seconds: int) -> DataFrame:
    """``versions`` with ``name``: ``value`` of the object's version before each in ``order``, null for the first.

    ``order`` rises or falls with time. Neighbours are found inside chunks of time; the first of a chunk takes what the
    chunk before it ends with.
    """
    hour = F.floor(F.unix_seconds("last_modified") / chunk_seconds)
    placed = versions.withColumns({"_order": order, "_value": value, "_chunk": hour})
    inside = Window.partitionBy(*OBJECT, "_chunk").orderBy("_order")
    ends = placed.groupBy(*OBJECT, "_chunk").agg(F.max_by("_value", "_order").alias("_end"), F.min("_order").alias("_order"))
    chunks = Window.partitionBy(*OBJECT).orderBy("_order")
    earlier = ends.select(*OBJECT, "_order", F.lag("_end").over(chunks).alias("_earlier"))
    found = placed.withColumn("_lag", F.lag("_value").over(inside)).join(earlier, [*OBJECT, "_order"], "left")
    return found.withColumn(name, F.coalesce("_lag", "_earlier")).drop("_order", "_value", "_chunk", "_end", "_earlier", "_lag")


def link_history(objects: DataFrame, chunk_seconds: int = 3600) -> DataFrame:
    """``shard, key, src, dst, valid_from, valid_to``: the periods in which each link file held each link.

    A version holds until the object's next one. Each version that holds a link
    marks when its time starts and ends; where one version follows another that
    holds the link too, both marks fall together and cancel out. What is left
    are the borders of the periods.
    """
    links = _link_versions(objects)
    stamps = links.groupBy(*OBJECT, "last_modified").agg(F.max("version_id").alias("version_id"))
    at = F.unix_micros("last_modified")
    timed = _beside(stamps, -at, F.col("last_modified"), "valid_to", chunk_seconds)
    held = links.where(~F.col("deleted") & F.col("content").isNotNull()).select(*VERSION, "content").join(timed, VERSION)
    edges = crawl.extract_edges(held, "last_modified", "valid_to")
    mark = lambda time, starts: F.struct(F.col(time).alias("at"), F.lit(starts).alias("starts"), F.lit(not starts).alias("ends"))
    marks = edges.select(*OBJECT, "src", "dst", F.inline(F.array(mark("last_modified", True), mark("valid_to", False)))).where("at is not null")
    # Repeated rows and repeated links set the same marks.
    borders = marks.groupBy(*OBJECT, "src", "dst", "at").agg(F.max("starts").alias("starts"), F.max("ends").alias("ends")).where("starts <> ends")
    order = Window.partitionBy(*OBJECT, "src", "dst").orderBy("at")
    return (
        borders.withColumn("valid_to", F.lead("at").over(order))
        .where("starts")
        .select(*OBJECT, "src", "dst", F.col("at").alias("valid_from"), "valid_to")
    )


def link_file_versions(objects: DataFrame, chunk_seconds: int = 3600) -> DataFrame:
    """Per link file, removed ones included: how many versions it has and how its number of targets changed.

    ``shard, key, removed, n_versions, first_targets, last_targets, n_rises,
    n_falls``; delete markers between versions are skipped.
    """
    links = _link_versions(objects)
    order = F.struct("last_modified", "version_id")
    counted = crawl.link_file_report(links, "last_modified", "version_id", "deleted")
    versions = counted.groupBy(*VERSION).agg(F.max("deleted").alias("deleted"), F.max("n_targets").alias("n_targets"))
    whole = versions.groupBy(*OBJECT).agg(F.max_by("deleted", order).alias("removed"))
    stored = versions.where(~F.col("deleted"))
    compared = _beside(stored, order, F.col("n_targets"), "before", chunk_seconds)
    changes = compared.groupBy(*OBJECT).agg(
        F.count("*").alias("n_versions"),
        F.min_by("n_targets", order).alias("first_targets"),
        F.max_by("n_targets", order).alias("last_targets"),
        F.count_if(F.col("n_targets") > F.col("before")).alias("n_rises"),
        F.count_if(F.col("n_targets") < F.col("before")).alias("n_falls"),
    )
    return whole.join(changes, OBJECT).select(*OBJECT, "removed", "n_versions", "first_targets", "last_targets", "n_rises", "n_falls")


def removed_pages(objects: DataFrame) -> DataFrame:
    """``url, removed_at`` of pages whose link files are all gone, by the header that a file had last.

    Only headers are read and moved, never whole contents.
    """
    header = F.regexp_extract("content", HEADER, 0)
    links = _link_versions(objects).select(*VERSION, "deleted", F.when(~is_blank(header), header).alias("header"))
    version = F.struct("last_modified", "version_id", "header")
    last = links.groupBy(*OBJECT).agg(
        F.max(F.struct("last_modified", "version_id", "deleted")).alias("current"), F.max(F.when(~F.col("deleted"), version)).alias("held")
    )
    pages = last.where("held.header is not null").groupBy(F.col("held.header").alias("url")).agg(
        F.max("current.last_modified").alias("removed_at"), F.bool_and("current.deleted").alias("gone")
    )
    return pages.where("gone").drop("gone")


def links_to_removed_pages(objects: DataFrame) -> DataFrame:
    """``shard, key, line, src, dst, removed_at``: links of current pages to pages that the store has removed since."""
    gone = removed_pages(objects).withColumnRenamed("url", "dst")
    return crawl.extract_edges(crawl.link_files(objects)).join(gone, "dst").select(*OBJECT, "line", "src", "dst", "removed_at")


def referring_host_changes(history: DataFrame) -> DataFrame:
    """``host, day, n_gained, n_lost, n_referrers``: days on which other hosts began or stopped to link to a host.

    ``history`` holds periods of links (``src, dst, valid_from, valid_to``). A host
    refers to another on a UTC day if a link between them holds as the day ends.
    Links count by host pair and day before anything is put in order.
    """
    day = lambda time: crawl.utc_day(F.col(time))
    links = history.select(host_of(F.col("dst")).alias("host"), host_of(F.col("src")).alias("referrer"), day("valid_from").alias("since"), day("valid_to").alias("until"))
    links = links.where("host <> '' and referrer <> '' and host <> referrer and (until is null or since < until)")
    mark = lambda date, change: F.struct(F.col(date).alias("day"), F.lit(change).alias("change"))
    marks = links.select("host", "referrer", F.inline(F.array(mark("since", 1), mark("until", -1)))).where("day is not null")
    changes = marks.groupBy("host", "referrer", "day").agg(F.sum("change").alias("change")).where("change <> 0")
    held = changes.withColumn("held", F.sum("change").over(Window.partitionBy("host", "referrer").orderBy("day")))
    days = held.groupBy("host", "day").agg(F.count_if(F.col("held") == F.col("change")).alias("n_gained"), F.count_if(F.col("held") == 0).alias("n_lost"))
    total = F.sum(F.col("n_gained") - F.col("n_lost")).over(Window.partitionBy("host").orderBy("day"))
    return days.where("n_gained + n_lost > 0").withColumn("n_referrers", total)
