"""The host of a URL, as a Spark column expression.

The rule follows what ``java.net.URL.getHost`` gives for the URLs a crawler
stores: the scheme is one of http, https, ftp or file (any case); the authority
runs to the first ``/``, ``?`` or ``#``; it may open with one ``userinfo@``;
then comes a bracketed IPv6 literal or a possibly empty name free of ``:``,
``@`` and ``[``; then an optional ``:`` and digits. Case and ``www.`` are kept.
``mailto:`` plus a character, or a known scheme followed by ``:`` but not ``//``,
has the empty host. Anything else (relative links, other schemes, bare names,
bad ports) is malformed, shown as null.

Spark's ``parse_url`` is not used: it throws or returns null on characters the
JDK accepts (underscores, non-ASCII letters) and accepts unknown schemes.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Well-formed URL with an authority; group 1 is the host.
HOST_URL = (
    r"(?i)^(?:https?|ftp|file)://"
    r"(?:[^/?#@]*@)?"
    r"(\[[0-9a-f:.]+\]|[^/?#:@\[]*)"
    r"(?::[0-9]*)?"
    r"(?:[/?#]|\z)"
)

# URL whose host is the empty string: mailto plus a character, or a known
# scheme followed by ':' but not by '//'.
EMPTY_HOST_URL = r"(?is)^(?:mailto:.|(?:https?|ftp|file):(?:[^/]|/[^/]|/?\z))"

# Both cases in one pattern, so each URL is scanned once: group 1 is the host
# of a URL with an authority and does not take part for a hostless URL.
ANY_URL = (
    r"(?is)^(?:(?:https?|ftp|file)://"
    r"(?:[^/?#@]*@)?"
    r"(\[[0-9a-f:.]+\]|[^/?#:@\[]*)"
    r"(?::[0-9]*)?"
    r"(?:[/?#]|\z)"
    r"|mailto:."
    r"|(?:https?|ftp|file):(?:[^/]|/[^/]|/?\z))"
)

HOST = "host"
EMPTY_HOST = "empty_host"
MALFORMED = "malformed"


def host_of(url: Column) -> Column:
    """Host of ``url``; ``""`` for hostless URLs; null when malformed.

    The anchored pattern matches at most once: no match gives an empty array
    and so a null host; a hostless match yields ``""`` for the idle group.
    """
    return F.try_element_at(F.regexp_extract_all(url, F.lit(ANY_URL), 1), F.lit(1))


def host_kind(url: Column) -> Column:
    """``host`` for a non-empty host, ``empty_host`` for ``""``, else ``malformed``."""
    h = host_of(url)
    return (
        F.when(h.isNull(), F.lit(MALFORMED))
        .when(h == "", F.lit(EMPTY_HOST))
        .otherwise(F.lit(HOST))
    )


def host_pair(src: Column, dst: Column) -> tuple[Column, Column]:
    """Both endpoints reduced to hosts, with a one-sided fallback.

    If the source is malformed, both endpoints stay as they are. Otherwise the
    source becomes its host, and the target its host or, when malformed, itself.
    """
    hs = host_of(src)
    hd = host_of(dst)
    new_src = F.coalesce(hs, src)
    new_dst = F.when(hs.isNull(), dst).otherwise(F.coalesce(hd, dst))
    return new_src, new_dst
