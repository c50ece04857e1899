"""Published rank outputs: ``node rank`` text lines from earlier ranking runs.

A rank line is the node, one space, and the rank; the node is everything
before the last space. A line is good when the rank text is a finite decimal
number (see ``functions.rank_line_parts``). When a node has several good lines
in one run, the line with the greatest ``(file_name, line_no)`` counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crawlrank.functions import rank_line_parts


def with_rank_parts(lines: DataFrame) -> DataFrame:
    node, rank, ok = rank_line_parts(F.col("value"))
    return lines.select("*", node.alias("node"), rank.alias("rank"), ok.alias("good"))


def parse_rank_lines(lines: DataFrame) -> DataFrame:
    """``run_date, file_name, line_no, node, rank`` for every good line."""
    return with_rank_parts(lines).where(F.col("good")).select(
        "run_date", "file_name", "line_no", "node", "rank"
    )


def malformed_rank_lines(lines: DataFrame) -> DataFrame:
    """``run_date, file_name, line_no, value`` for every line that is not good."""
    return with_rank_parts(lines).where(~F.col("good")).select(
        "run_date", "file_name", "line_no", "value"
    )


def counting_ranks(good: DataFrame) -> DataFrame:
    """``run_date, node, rank, n_lines``: the counting line of each node in each run.

    ``max_by`` over ``(file_name, line_no)`` combines map-side, so a node
    repeated many times in a run never gathers its lines in one task.
    """
    return good.groupBy("run_date", "node").agg(
        F.max_by("rank", F.struct("file_name", "line_no")).alias("rank"),
        F.count(F.lit(1)).alias("n_lines"),
    )


def run_summary(lines: DataFrame) -> DataFrame:
    """Per run: lines, bad lines, distinct nodes, repeated nodes, rank total and maximum."""
    parts = with_rank_parts(lines)
    per_node = counting_ranks(parts.where(F.col("good")))
    nodes = per_node.groupBy("run_date").agg(
        F.count(F.lit(1)).alias("n_nodes"),
        F.count_if(F.col("n_lines") >= 2).alias("n_repeated_nodes"),
        F.sum("rank").alias("total_rank"),
        F.max("rank").alias("max_rank"),
    )
    totals = parts.groupBy("run_date").agg(
        F.count(F.lit(1)).alias("n_lines"), F.count_if(~F.col("good")).alias("n_bad")
    )
    return totals.join(nodes, "run_date", "left").select(
        "run_date",
        "n_lines",
        "n_bad",
        F.coalesce("n_nodes", F.lit(0)).cast("long").alias("n_nodes"),
        F.coalesce("n_repeated_nodes", F.lit(0)).cast("long").alias("n_repeated_nodes"),
        "total_rank",
        "max_rank",
    )


def latest_runs(lines: DataFrame, n: int = 2) -> DataFrame:
    """``run_date, recency`` for the ``n`` greatest run dates (1 = latest).

    The run dates are grouped first; ordering and numbering touch at most one
    row per run, and the result has at most ``n`` rows.
    """
    runs = lines.groupBy("run_date").agg(F.count(F.lit(1)).alias("n")).orderBy(
        F.col("run_date").desc()).limit(n)
    return runs.select(
        "run_date", F.row_number().over(Window.orderBy(F.col("run_date").desc())).alias("recency")
    )


def _of_runs(good: DataFrame, runs: DataFrame) -> DataFrame:
    """Rank lines of the one or two given runs, before anything is grouped."""
    return good.join(F.broadcast(runs.select("run_date")), "run_date", "left_semi")


def run_changes(lines: DataFrame) -> DataFrame:
    """``node, prev_rank, rank, change`` between the latest run and the one before."""
    good = parse_rank_lines(lines)
    recent = latest_runs(lines)
    ranks = counting_ranks(_of_runs(good, recent)).join(F.broadcast(recent), "run_date")
    per_node = ranks.groupBy("node").agg(
        F.max(F.when(F.col("recency") == 2, F.col("rank"))).alias("prev_rank"),
        F.max(F.when(F.col("recency") == 1, F.col("rank"))).alias("rank"),
    )
    return per_node.withColumn("change", F.col("rank") - F.col("prev_rank"))


def latest_published(lines: DataFrame) -> DataFrame:
    """``node, rank``: counting ranks of the latest run."""
    good = parse_rank_lines(lines)
    recent = latest_runs(lines, 1)
    return counting_ranks(_of_runs(good, recent)).select("node", "rank")


def drift(new_ranks: DataFrame, published: DataFrame) -> DataFrame:
    """``node, new_rank, published_rank, diff`` over nodes present in either vector."""
    both = new_ranks.select(
        "node", F.col("rank").alias("new_rank"), F.lit(None).cast("double").alias("published_rank")
    ).unionByName(
        published.select(
            "node", F.lit(None).cast("double").alias("new_rank"), F.col("rank").alias("published_rank")
        )
    )
    return (
        both.groupBy("node")
        .agg(F.max("new_rank").alias("new_rank"), F.max("published_rank").alias("published_rank"))
        .withColumn("diff", F.col("new_rank") - F.col("published_rank"))
    )
