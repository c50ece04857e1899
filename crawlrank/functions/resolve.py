"""Absolute, normalised URLs from links, as Spark column expressions.

Links are resolved against the page that holds them by the strict rules of RFC
3986, section 5.2, and split into parts as its appendix B does, so any string has
parts. A normalised URL has no fragment, a lower-case scheme and host, no
default port, no dot segments, and ``/`` for an empty path; user info, queries,
percent escapes and the case of paths stay as they are.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: A path segment ``.`` or ``..``.
DOT_SEGMENT = r"/\.\.?(?:/|\z)"

PARTS = ("scheme", "authority", "path", "query")


def url_parts(url: Column) -> Column:
    """Struct of ``scheme`` with its colon, ``authority`` with its slashes, ``path``, and ``query`` with its mark.

    A part that a URL does not have is empty; a fragment is left out.
    """
    whole = F.substring_index(url, "#", 1)
    before_query = F.substring_index(whole, "?", 1)
    scheme = F.regexp_extract(before_query, r"\A[^:/]+:", 0)
    after_scheme = F.substr(before_query, F.length(scheme) + 1)
    authority = F.regexp_extract(after_scheme, r"\A//[^/]*", 0)
    return F.struct(
        scheme.alias("scheme"),
        authority.alias("authority"),
        F.substr(after_scheme, F.length(authority) + 1).alias("path"),
        F.substr(whole, F.length(before_query) + 1).alias("query"),
    )


def without_dots(path: Column) -> Column:
    """A path that starts with a slash, with its dot segments carried out.

    Only paths that have such segments are taken apart.
    """

    def step(kept: Column, segment: Column) -> Column:
        parent = F.slice(kept, 1, F.greatest(F.size(kept) - 1, F.lit(0)))
        return F.when(segment == "..", parent).when(segment == ".", kept).otherwise(F.concat(kept, F.array(segment)))

    segments = F.split(F.substr(path, F.lit(2)), "/", -1)
    # A dot segment at the end leaves a slash there.
    ended = F.when(path.rlike(r"/\.\.?\z"), F.concat(segments, F.array(F.lit("")))).otherwise(segments)
    kept = F.aggregate(ended, F.array().cast("array<string>"), step)
    return F.when(path.rlike(DOT_SEGMENT), F.concat(F.lit("/"), F.array_join(kept, "/"))).otherwise(path)


def resolved_parts(base: Column, link: Column) -> Column:
    """Parts of a link as seen from a page; ``base`` and ``link`` are parts of their URLs, ``base`` with an authority."""
    folder = F.when(base["path"] == "", "/").otherwise(F.regexp_extract(base["path"], r"(?s)\A.*/", 0))
    own_scheme, own_authority, own_path = (link[p] != "" for p in PARTS[:3])
    path = (
        F.when(own_scheme | own_authority | link["path"].startswith("/"), link["path"])
        .when(own_path, F.concat(folder, link["path"]))
        .otherwise(base["path"])
    )
    query = F.when(own_scheme | own_authority | own_path | (link["query"] != ""), link["query"]).otherwise(base["query"])
    return F.struct(
        F.when(own_scheme, link["scheme"]).otherwise(base["scheme"]).alias("scheme"),
        F.when(own_scheme | own_authority, link["authority"]).otherwise(base["authority"]).alias("authority"),
        path.alias("path"),
        query.alias("query"),
    )


def web_url(parts: Column) -> Column:
    """The normalised URL of its parts; null unless it is http or https and has a host."""
    scheme = F.lower(parts["scheme"])
    address = F.regexp_extract(parts["authority"], r"(?s)\A//(?:.*@)?([^@]*)\z", 1)
    user = F.substring(parts["authority"], F.lit(1), F.length(parts["authority"]) - F.length(address))
    port = F.when(scheme == "http:", F.regexp_replace(address, r":(?:80)?\z", "")).otherwise(F.regexp_replace(address, r":(?:443)?\z", ""))
    path = F.when(parts["path"] == "", "/").otherwise(without_dots(parts["path"]))
    has_host = scheme.isin("http:", "https:") & address.rlike(r"\A[^:]")
    return F.when(has_host, F.concat(scheme, user, F.lower(port), path, parts["query"]))
