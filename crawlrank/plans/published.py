"""Queries over published rank outputs (``rank_lines``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crawlrank.functions.numbers import RANK_NUMBER
from crawlrank.operators import published as P
from crawlrank.plans.graph import LENIENT_EDGES_SQL
from crawlrank.plans.ranks import rank_sql, page_ranks
from crawlrank.session import scratch_path
from crawlrank.sources import tables
from crawlrank.sources.quarantine import quarantine


def rank_lines(spark: SparkSession, base: str) -> DataFrame:
    """The published rank lines table of the dataset."""
    return tables.rank_lines(spark, base)


# Every rank line split at its last space, with a flag for good lines.
RANK_PARTS_SQL = f"""
SELECT run_date, file_name, line_no, value,
       left(value, length(value) - length(tok) - 1) AS node,
       TRY_CAST(tok AS DOUBLE) AS rank,
       coalesce(strpos(value, ' ') > 0 AND regexp_matches(tok, '{RANK_NUMBER}')
                AND isfinite(TRY_CAST(tok AS DOUBLE)), false) AS good
FROM (SELECT *, split_part(value, ' ', -1) AS tok FROM rank_lines)
"""
# The counting line of each node in each run: the greatest (file_name, line_no).
COUNTING_RANKS_SQL = f"""
SELECT run_date, node, rank, n FROM (
  SELECT run_date, node, rank, count(*) OVER (PARTITION BY run_date, node) AS n,
         row_number() OVER (PARTITION BY run_date, node ORDER BY file_name DESC, line_no DESC) AS rn
  FROM ({RANK_PARTS_SQL}) WHERE good)
WHERE rn = 1
"""


def parse_rank_lines(spark: SparkSession, base: str) -> DataFrame:
    """``run_date, file_name, line_no, node, rank`` for every good published rank line."""
    return P.parse_rank_lines(rank_lines(spark, base))


PARSE_RANK_LINES_SQL = f"SELECT run_date, file_name, line_no, node, rank FROM ({RANK_PARTS_SQL}) WHERE good"


def malformed_rank_lines(spark: SparkSession, base: str) -> DataFrame:
    """Rank lines that do not parse, written to a quarantine folder and read back."""
    bad = P.malformed_rank_lines(rank_lines(spark, base))
    return quarantine(bad, scratch_path(spark, "quarantine-rank-lines"))


MALFORMED_RANK_LINES_SQL = f"SELECT run_date, file_name, line_no, value FROM ({RANK_PARTS_SQL}) WHERE NOT good"


def rank_run_summary(spark: SparkSession, base: str) -> DataFrame:
    """Per published run: lines, bad lines, nodes, repeated nodes, rank total and maximum."""
    return P.run_summary(rank_lines(spark, base))


RANK_RUN_SUMMARY_SQL = f"""
WITH t AS (SELECT run_date, count(*) AS n_lines, count(*) FILTER (WHERE NOT good) AS n_bad
           FROM ({RANK_PARTS_SQL}) GROUP BY run_date),
s AS (SELECT run_date, count(*) AS n_nodes, count(*) FILTER (WHERE n >= 2) AS n_repeated_nodes,
             sum(rank) AS total_rank, max(rank) AS max_rank FROM ({COUNTING_RANKS_SQL}) GROUP BY run_date)
SELECT t.run_date, t.n_lines, t.n_bad, coalesce(s.n_nodes, 0) AS n_nodes,
       coalesce(s.n_repeated_nodes, 0) AS n_repeated_nodes, s.total_rank, s.max_rank
FROM t LEFT JOIN s ON t.run_date = s.run_date
"""


def rank_run_changes(spark: SparkSession, base: str) -> DataFrame:
    """``node, prev_rank, rank, change`` between the latest published run and the one before."""
    return P.run_changes(rank_lines(spark, base))


_LATEST_TWO_SQL = f"""
c AS ({COUNTING_RANKS_SQL}),
latest AS (SELECT max(run_date) AS d FROM rank_lines),
prev AS (SELECT max(run_date) AS d FROM rank_lines WHERE run_date < (SELECT d FROM latest)),
a AS (SELECT node, rank FROM c WHERE run_date = (SELECT d FROM latest)),
b AS (SELECT node, rank FROM c WHERE run_date = (SELECT d FROM prev))
"""
RANK_RUN_CHANGES_SQL = f"""
WITH {_LATEST_TWO_SQL}
SELECT coalesce(a.node, b.node) AS node, b.rank AS prev_rank, a.rank AS rank, a.rank - b.rank AS change
FROM a FULL OUTER JOIN b ON a.node = b.node
"""
RANK_DRIFT_VS_PUBLISHED_SQL = (
    rank_sql(LENIENT_EDGES_SQL, 15, 0.85)
    + f""",
n AS (SELECT node, rank FROM r WHERE i = 15),
{_LATEST_TWO_SQL}
SELECT coalesce(n.node, a.node) AS node, n.rank AS new_rank, a.rank AS published_rank,
       n.rank - a.rank AS diff
FROM n FULL OUTER JOIN a ON n.node = a.node
"""
)


def rank_drift_vs_published(spark: SparkSession, base: str) -> DataFrame:
    """Fresh page ranks of the edge exports against the latest published run, node by node."""
    published = P.latest_published(rank_lines(spark, base))
    return P.drift(page_ranks(spark, base), published)


def rank_movers(spark: SparkSession, base: str, k: int = 100) -> DataFrame:
    """The ``k`` nodes whose published rank changed most between the two latest runs.

    ``position, node, prev_rank, rank, change``, ordered by the size of the
    change (ties by node); nodes present in only one run have no change and
    are left out.
    """
    changes = P.run_changes(rank_lines(spark, base)).where(F.col("change").isNotNull())
    top = changes.orderBy(F.abs("change").desc(), F.col("node").asc()).limit(k)
    order = Window.orderBy(F.abs("change").desc(), F.col("node").asc())
    return top.select(F.row_number().over(order).cast("int").alias("position"),
                      "node", "prev_rank", "rank", "change")


RANK_MOVERS_SQL = f"""
WITH {_LATEST_TWO_SQL}
SELECT CAST(row_number() OVER (ORDER BY abs(a.rank - b.rank) DESC, a.node) AS INTEGER) AS position,
       a.node, b.rank AS prev_rank, a.rank AS rank, a.rank - b.rank AS change
FROM a JOIN b ON a.node = b.node
ORDER BY abs(a.rank - b.rank) DESC, a.node LIMIT 100
"""
