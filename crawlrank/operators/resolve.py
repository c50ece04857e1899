"""Page links as absolute, normalised URLs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crawlrank.functions import strip_controls
from crawlrank.functions.resolve import resolved_parts, url_parts, web_url


def resolve_links(edges: DataFrame) -> DataFrame:
    """``edges`` with ``src`` and ``dst`` as web URLs, links resolved against their source.

    Edges stay only if both ends are http or https URLs with a host; other
    columns, repeats and self-links stay.
    """
    rest = [F.col(f"`{c}`") for c in edges.columns if c not in ("src", "dst")]
    parts = edges.select(*rest, url_parts(strip_controls(F.col("src"))).alias("src"), url_parts(F.col("dst")).alias("dst"))
    # A source without an authority has no host, so its edges go anyway.
    joined = parts.where("src.authority <> ''").select(*rest, "src", resolved_parts(F.col("src"), F.col("dst")).alias("dst"))
    urls = joined.select(*rest, web_url(F.col("src")).alias("src"), web_url(F.col("dst")).alias("dst"))
    return urls.where("src is not null and dst is not null")


def page_urls(headers: DataFrame) -> DataFrame:
    """``headers`` with ``url``, the web URL of their ``src``, instead; null where it is none."""
    rest = [F.col(f"`{c}`") for c in headers.columns if c not in ("src", "url")]
    return headers.select(*rest, url_parts(strip_controls(F.col("src"))).alias("src")).select(*rest, web_url(F.col("src")).alias("url"))
