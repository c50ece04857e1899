"""How many clicks each page of a site is from the site's home page."""

from __future__ import annotations

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crawlrank.operators.numbering import numbered_graph
from crawlrank.session import stored

#: The host of a normalised URL: after user info, up to a port. Colons in brackets belong to an IPv6 address.
SITE = r"\A[^:]+://(?:[^/?]*@)?((?:\[[^\]/?]*\]|[^:/?])*)"

#: A normalised URL without a path or query of its own.
HOME = r"\A[^:]+://[^/?]*/\z"


def site_of(url: Column) -> Column:
    """The host of a normalised URL; scheme, port and user info don't part a site."""
    return F.regexp_extract(url, SITE, 1)


def click_depths(links: DataFrame) -> DataFrame:
    """``host, url, depth`` of every page among the ends of ``links`` (``src, dst``, normalised URLs).

    ``depth`` is the fewest links within the site from any of its home pages: 0 for
    these, null for pages that can't be reached so. All sites are searched at once, one level after another.
    """
    links = links.select("src", "dst").distinct().transform(stored)
    pages = links.select(F.col("src").alias("url")).union(links.select("dst")).distinct()
    names, inner = numbered_graph(links.where(site_of(F.col("src")) == site_of(F.col("dst"))))
    depths = names.where(F.col("name").rlike(HOME)).select(F.col("id").alias("node"), F.lit(0).cast("bigint").alias("depth")).transform(stored)
    for depth in count(1):
        front = depths.where(F.col("depth") == depth - 1).select(F.col("node").alias("src_id"))
        found = front.join(inner, "src_id").select(F.col("dst_id"), F.lit(depth).cast("bigint")).distinct()
        depths = depths.union(found).groupBy("node").agg(F.min("depth").alias("depth")).transform(stored)
        if depths.where(F.col("depth") == depth).isEmpty():
            break
    known = depths.join(names, F.col("node") == F.col("id")).select(F.col("name").alias("url"), "depth")
    # A home page may have no link within its site.
    own = F.when(F.col("url").rlike(HOME), F.lit(0).cast("bigint"))
    return pages.join(known, "url", "left").select(site_of(F.col("url")).alias("host"), "url", F.coalesce("depth", own).alias("depth"))
