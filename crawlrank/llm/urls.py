"""URL filters: listed rules first, then the reputation of the page's host.

A host's reputation is the rate of bad pages among its labelled ones, shrunk by
beta-binomial priors: the suffix (last label) is shrunk towards the whole crawl,
the registered domain (last two labels) towards its suffix and the host towards
its domain. A host's own pages are left out of the levels above it, so that no
page counts twice. How strongly each level is shrunk is estimated from how much
the rates of its groups differ beyond chance. A host is blocked when the lower
bound of its posterior rate lies above a limit, so a few bad pages alone never
block one. A host without labelled pages has the rate of its domain, or where
that has none either, of its suffix or the whole crawl. Everything is Spark expressions, grouped with partial aggregation.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

#: Verdict and rule: a host with all its subdomains, and the start of the path.
RULES = (
    ("block", "net/"),
    ("allow", "example.net/en/"),
    ("block", "example.com/de/"),
    ("allow", "org/fr/"),
)


def url_host(url: Column) -> Column:
    """Text after the first ``://`` up to ``/``, ``?`` or ``#``, A-Z lower-cased; empty without ``://``."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"://([^/?#]*)", 1), F.lit("")), UPPER, LOWER)


def url_path(url: Column) -> Column:
    """Text after the host up to ``?`` or ``#``; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> Column:
    """Struct of ``rule`` and ``verdict`` of the longest rule that fits, else null.

    Of equally long rules the first listed wins. The rules become one
    expression, so the list should stay within a few hundred entries.
    """
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for verdict, rule in sorted(reversed(rules), key=lambda r: len(r[1])):
        domain, slash, start = rule.partition("/")
        fits = ((host == domain) | host.endswith(f".{domain}")) & path.startswith(slash + start)
        found = F.when(fits, F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(found)
    return found


#: Suffixes of two labels under which anyone can register a domain.
SHARED_SUFFIXES = (
    "ac.jp ac.nz ac.uk co.id co.il co.in co.jp co.ke co.kr co.nz co.th co.uk co.za com.ar com.au com.br com.cn "
    "com.co com.eg com.hk com.mx com.my com.ng com.pe com.ph com.pk com.pl com.sa com.sg com.tr com.tw com.ua com.vn "
    "edu.au edu.cn gov.au gov.br gov.cn gov.uk ne.jp net.au net.br net.cn net.nz net.uk or.jp or.kr org.au org.br "
    "org.cn org.nz org.uk org.za"
).split()


def _levels(host: Column, suffixes: Sequence[str]) -> list[Column]:
    """All hosts, the suffix, the registered domain and the host."""
    last = lambda n: F.substring_index(host, ".", -n)
    shared = last(2).isin(list(suffixes))
    return [F.lit(""), F.when(shared, last(2)).otherwise(last(1)), F.when(shared, last(3)).otherwise(last(2)), host]


def _strength(groups: DataFrame) -> float:
    """Prior strength of a level by moments: how many labelled pages the parent's rate is worth."""
    totals = groups.where("n > 0").agg(
        F.sum("n").alias("n"),
        F.count("*").alias("groups"),
        (F.sum("bad") / F.sum("n")).alias("rate"),
        (F.sum(F.col("bad") * F.col("bad") / F.col("n")) / F.sum("n")).alias("square"),
    ).first()
    if not totals["n"] or not 0 < totals["rate"] < 1:
        return 1.0
    spread = totals["rate"] * (1 - totals["rate"])
    between = totals["square"] - totals["rate"] ** 2 - spread * totals["groups"] / totals["n"]
    return min(max(spread / between - 1, 1.0), 1000.0) if between > 0 else 1000.0


def host_reputation(
    outcomes: DataFrame, z: float = 1.645, others: DataFrame | None = None, suffixes: Sequence[str] = SHARED_SUFFIXES
) -> DataFrame:
    """``host``, ``n``, ``bad``, ``rate`` and ``rate_low`` from ``outcomes`` (``host, bad``: 1 or 0).

    ``rate`` is the posterior mean of the rate of bad pages, ``rate_low`` lies
    ``z`` posterior deviations below it; these include how unsure the rates of
    the levels above are. Outcomes that are null are left out. Hosts have a row
    if they have an outcome or stand in ``others`` (``host``). Domains are
    registered below one label, or two for ``suffixes``.
    """
    levels = _levels(F.col("host"), suffixes)
    counted = outcomes.where("bad is not null").select("host", F.lit(1).alias("n"), "bad")
    if others is not None:
        counted = counted.union(others.select("host", F.lit(0), F.lit(0)))
    hosts = (
        counted.where("host is not null")
        .groupBy("host")
        .agg(F.sum("n").alias("n"), F.sum("bad").alias("bad"))
        .select(*(c.alias(f"level_{i}") for i, c in enumerate(levels)), "host", "n", "bad")
    )
    totals = hosts.groupBy("level_0").agg(F.sum("n").alias("n_0"), F.sum("bad").alias("bad_0"))
    strengths = [1.0]
    for i in (1, 2):
        groups = hosts.groupBy(f"level_{i - 1}", f"level_{i}").agg(F.sum("n").alias("n"), F.sum("bad").alias("bad"))
        strengths.append(_strength(groups))
        groups = groups.withColumnsRenamed({"n": f"n_{i}", "bad": f"bad_{i}"})
        totals = groups.join(totals, f"level_{i - 1}").drop(f"level_{i - 1}")

    judged = hosts.join(totals, "level_2").withColumns({"rate": F.lit(0.5), "variance": F.lit(0.0)})
    of_others = [(F.col(f"bad_{i}") - F.col("bad"), F.col(f"n_{i}") - F.col("n")) for i in range(3)]
    for s, (bad, n) in zip([*strengths, _strength(hosts)], [*of_others, (F.col("bad"), F.col("n"))]):
        judged = judged.withColumns({"rate": (bad + s * F.col("rate")) / (n + s), "above": F.col("variance") * (s / (n + s)) ** 2})
        judged = judged.withColumn("variance", F.col("rate") * (1 - F.col("rate")) / (n + s + 1) + F.col("above"))
    return judged.select("host", "n", "bad", "rate", (F.col("rate") - z * F.sqrt("variance")).alias("rate_low"))


def filter_urls(
    pages: DataFrame,
    outcomes: DataFrame,
    rules: Sequence[tuple[str, str]] = RULES,
    limit: float = 0.5,
) -> DataFrame:
    """``page_id, host, path, rule, verdict`` of every row of ``pages`` (``page_id, url``).

    ``outcomes`` holds ``page_id`` and ``bad`` (1 or 0) of labelled pages. A
    fitting rule decides; else a host whose ``rate_low`` is above ``limit`` is
    blocked and any other page allowed, also one without host. Hosts without
    outcomes are judged by those of their domain, suffix or the whole crawl.
    Null urls have empty host and path; repeated rows stay; a page with several
    outcomes counts each. Other columns are ignored.
    """
    parsed = pages.select("page_id", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    labelled = parsed.join(outcomes.select("page_id", "bad"), "page_id").where("host <> ''")
    reputation = host_reputation(labelled, others=parsed.where("host <> ''"))
    blocked = reputation.where(F.col("rate_low") > limit).select("host", F.lit("block").alias("judged"))
    found = matching_rule(F.col("host"), F.col("path"), rules)
    return (
        parsed.join(blocked, "host", "left")
        .withColumn("found", found)
        .select(
            "page_id",
            "host",
            "path",
            F.col("found.rule").alias("rule"),
            F.coalesce("found.verdict", "judged", F.lit("allow")).alias("verdict"),
        )
    )
