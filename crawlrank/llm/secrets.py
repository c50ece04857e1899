"""Credentials in texts, told from widely copied examples by how many owners hold them.

Candidates come from patterns. Fixed formats are always reported. Other long mixed
strings are mostly identifiers; such a string is reported only if one owner alone
has it, since live credentials are not shared, while sample keys of manuals turn up
everywhere.

All of it is built from Spark's own expressions. The texts are read once; what is
stored and shuffled are places and hashes of candidates, never the secrets.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crawlrank.llm.storage import stored


class Kind(NamedTuple):
    """Matches of ``pattern`` whose ``value`` group has ``least`` characters or more."""

    name: str
    pattern: str
    value: int
    least: int
    #: Reported wherever it is found, not only if one owner alone has it.
    fixed: bool


KINDS = [
    Kind("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6, True),
    # The least lengths of these two are part of the pattern: a run of such characters is one match or none.
    Kind("access", r"AKIA[A-Z0-9]{16,}", 0, 20, True),
    Kind("hex", r"[0-9a-f]{24,}", 0, 24, True),
    # Long strings with digits, capitals and small letters, as random keys have.
    Kind("mixed", r"(?<![A-Za-z0-9_-])(?=[A-Za-z_-]{0,40}[0-9])(?=[a-z0-9_-]{0,40}[A-Z])(?=[A-Z0-9_-]{0,40}[a-z])[A-Za-z0-9_-]{20,}", 0, 20, False),
]

#: Owners from which a string counts as a copied example.
MANY_OWNERS = 2


def _matches(text: Column, order: int, kind: Kind) -> Column:
    """Each match in turn: characters before it and in it, and length and hash of its value.

    Between two matches lies what splitting the text at them leaves over.
    """
    gaps = F.transform(F.split(text, kind.pattern, -1), F.length)
    hits = F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(0))

    def match(hit: Column, i: Column) -> Column:
        value = F.regexp_extract(hit, kind.pattern, kind.value) if kind.value else hit
        return F.struct(
            F.lit(order).alias("kind"),
            i.alias("place"),
            F.get(gaps, i).alias("gap"),
            F.length(hit).alias("length"),
            F.length(value).alias("value_length"),
            F.xxhash64(value).alias("value"),
        )

    return F.transform(hits, match)


def find_candidates(texts: DataFrame) -> DataFrame:
    """``row, kind, start, end, value`` of all candidates in ``texts`` (``row, matches``), places in characters."""
    found = texts.select("row", F.inline("matches"))
    so_far = Window.partitionBy("row", "kind").orderBy("place")
    end = F.sum(F.col("gap") + F.col("length")).over(so_far)
    placed = found.select("row", "kind", (end - F.col("length")).alias("start"), end.alias("end"), "value", "value_length")
    least = F.element_at(F.array(*(F.lit(k.least) for k in KINDS)), F.col("kind") + 1)
    return placed.where(F.col("value_length") >= least).drop("value_length")


def ownership(candidates: DataFrame) -> DataFrame:
    """``value, n_owners, n_repositories``: who holds each candidate (``value, owner, repository``).

    Repeats within a repository are folded first, so a string found everywhere
    burdens no task more than a rare one.
    """
    held = candidates.groupBy("value", "owner", "repository").agg(F.lit(1).alias("one"))
    by_owner = held.groupBy("value", "owner").agg(F.count("*").alias("n"))
    return by_owner.groupBy("value").agg(F.count("*").alias("n_owners"), F.sum("n").alias("n_repositories"))


def scan_secrets(documents: DataFrame, owner: str = "source", repository: str = "doc_id") -> DataFrame:
    """``documents`` with ``secrets`` instead of ``text``: places and kinds of all that is reported, in order.

    Each has ``start`` and ``end`` (in characters, end exclusive), ``kind`` (its
    place in ``KINDS``), ``n_owners``, ``n_repositories`` and ``live``: whether
    fewer than ``MANY_OWNERS`` owners hold it. A string of no fixed format is left
    out if it is not live or overlaps one that has. Null and empty texts have
    none; null owners count as one owner. Repeated rows and other columns stay; an
    input column ``secrets`` is replaced.
    """
    rest = [F.col(f"`{c}`") for c in documents.columns if c not in ("text", "secrets")]
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    matches = F.flatten(F.array(*(_matches(text, i, k) for i, k in enumerate(KINDS))))
    names = [F.col(f"`{c}`").alias(n) for c, n in ((owner, "owner"), (repository, "repository"))]
    scanned = stored(
        documents.select(F.monotonically_increasing_id().alias("row"), F.struct(*rest).alias("rest"), *names, matches.alias("matches")),
        "secret-candidates",
    )
    found = stored(find_candidates(scanned.where("size(matches) > 0")), "secret-places")
    who = scanned.where("size(matches) > 0").select("row", "owner", "repository")
    # Stored, so that Spark knows its size when it plans the join.
    held = stored(ownership(found.select("row", "value").join(who, "row")), "secret-owners")
    judged = found.join(held, "value").withColumn("live", F.col("n_owners") < MANY_OWNERS)
    fields = ("start", "kind", "end", "n_owners", "n_repositories", "live")
    fixed = [i for i, k in enumerate(KINDS) if k.fixed]
    is_fixed = F.col("kind").isin(fixed)
    last = Window.partitionBy("row").orderBy("start", "kind").rowsBetween(Window.unboundedPreceding, -1)
    after = Window.partitionBy("row").orderBy("start", "kind").rowsBetween(1, Window.unboundedFollowing)
    free = (F.coalesce(F.max(F.when(is_fixed, F.col("end"))).over(last), F.lit(0)) <= F.col("start")) & (
        F.coalesce(F.min(F.when(is_fixed, F.col("start"))).over(after), F.col("end")) >= F.col("end")
    )
    reported = judged.withColumn("free", free).where(is_fixed | (F.col("live") & F.col("free")))
    lists = reported.groupBy("row").agg(F.sort_array(F.collect_list(F.struct(*fields))).alias("secrets"))
    none = F.array().cast(lists.schema["secrets"].dataType)
    return scanned.select("row", "rest").join(lists, "row", "left").select("rest.*", F.coalesce("secrets", none).alias("secrets"))


def secret_digests(scanned: DataFrame) -> DataFrame:
    """``doc_id``, counts of each fixed format, a digest of their places, all places, and what is live or copied."""
    name = lambda s: F.element_at(F.array(*(F.lit(k.name) for k in KINDS)), s["kind"] + 1)
    placed = lambda found: F.array_join(F.transform(found, lambda s: F.concat_ws(":", name(s), s["start"], s["end"])), ",")
    of_kind = lambda i: F.filter("secrets", lambda s: s["kind"] == i)
    fixed = F.filter("secrets", lambda s: s["kind"].isin([i for i, k in enumerate(KINDS) if k.fixed]))
    return scanned.select(
        "doc_id",
        *(F.size(of_kind(i)).cast("bigint").alias(f"n_{k.name}") for i, k in enumerate(KINDS) if k.fixed),
        F.sha2(placed(fixed), 256).alias("base_sha256"),
        placed(F.col("secrets")).alias("spans"),
        F.size(F.filter("secrets", lambda s: s["live"])).cast("bigint").alias("n_live"),
        F.size(F.filter("secrets", lambda s: ~s["live"])).cast("bigint").alias("n_copied"),
    )
