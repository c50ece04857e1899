"""What a crawler should fetch next, and what robots files let it fetch."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crawlrank.functions import split_lines, strip_controls
from crawlrank.functions.resolve import url_parts
from crawlrank.functions.robots import disallows, rule_pattern
from crawlrank.operators.crawl import current_versions

ROBOTS_PREFIX, ROBOTS_SUFFIX = "robots/", ".txt"

#: Name and value of the lines that make up groups; others, such as ``Sitemap``, do not end one.
GROUP_LINE = r"(?is)\A\s*(user-agent|allow|disallow)\s*:(.*)\z"


def robots_files(objects: DataFrame) -> DataFrame:
    """``host, content``: the newest current robots file of each host, in lower case, over all shards."""
    named = objects.where(F.col("key").startswith(ROBOTS_PREFIX) & F.col("key").endswith(ROBOTS_SUFFIX))
    name = F.substr("key", F.lit(len(ROBOTS_PREFIX) + 1), F.length("key") - len(ROBOTS_PREFIX + ROBOTS_SUFFIX))
    newest = F.max(F.struct("last_modified", "version_id", "content")).alias("newest")
    return current_versions(named, "content").groupBy(F.lower(name).alias("host")).agg(newest).select("host", "newest.content")


def robots_rules(files: DataFrame) -> DataFrame:
    """``host, patterns``: the rules of ``files`` (``host, content``) for all crawlers, the most specific first.

    A group is one or more ``User-agent`` lines and the rules after them; those of
    all groups that name ``*`` count together. Hosts without such rules are left out.
    """
    lines = files.select("host", F.posexplode(split_lines(F.regexp_replace("content", r"\A\x{FEFF}", ""))).alias("at", "line"))
    said = F.substring_index("line", "#", 1)
    named = lines.select("host", "at", F.lower(F.regexp_extract(said, GROUP_LINE, 1)).alias("name"), strip_controls(F.regexp_extract(said, GROUP_LINE, 2)).alias("value"))
    in_file = Window.partitionBy("host").orderBy("at")
    agent = F.col("name") == "user-agent"
    opens = agent & (F.coalesce(F.lag("name").over(in_file), F.lit("")) != "user-agent")
    grouped = named.where("name <> ''").withColumn("opens", opens.cast("int")).withColumn("group", F.sum("opens").over(in_file))
    for_all = F.max(agent & (F.col("value") == "*")).over(Window.partitionBy("host", "group"))
    rules = grouped.withColumn("for_all", for_all).where(F.col("for_all") & ~agent & (F.col("value") != ""))
    allows = F.col("name") == "allow"
    rule = F.struct((-F.octet_length("value")).alias("length"), (~allows).alias("disallows"), rule_pattern(F.col("value"), allows).alias("pattern"))
    return rules.groupBy("host").agg(F.array_join(F.sort_array(F.collect_set(rule))["pattern"], "|").alias("patterns"))


def fetch_plan(ranks: DataFrame, fetched: DataFrame, robots: DataFrame) -> DataFrame:
    """``url, rank, allowed`` of each ranked page (``node, rank``) that is not among the ``fetched`` ones (``url``).

    ``robots`` holds files by host (``host, content``); a page is allowed unless its
    host's file disallows it. Disallowed pages stay listed.
    """
    waiting = ranks.withColumnRenamed("node", "url").join(fetched.where("url is not null").select("url").distinct(), "url", "left_anti")
    parts = waiting.select("url", "rank", url_parts(F.col("url")).alias("parts"))
    # After any user info, up to a port; colons in brackets belong to an address.
    address = F.regexp_extract("parts.authority", r"(?s)\A//(?:.*@)?([^@]*)\z", 1)
    host = F.lower(F.regexp_extract(address, r"\A[^:\[]*(?:\[[^\]]*\][^:\[]*)*", 0))
    judged = parts.withColumn("host", host).join(robots_rules(robots), "host", "left")
    allowed = F.col("patterns").isNull() | ~disallows(F.col("patterns"), F.concat("parts.path", "parts.query"))
    return judged.select("url", "rank", allowed.alias("allowed"))
