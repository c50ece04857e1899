"""Approximate summaries for crawls too large to count exactly in one pass.

``heavy_targets`` finds the nodes receiving at least a given share of all
links with mergeable Misra-Gries summaries: each partition folds its targets
into at most ``k`` counters (Arrow batches through pandas, so no per-row Python
call), and the per-partition counters are summed with one small grouping. A
summary of ``n`` items undercounts each node by at most ``n / (k + 1)``, so
the merged estimate of a node with ``d`` links lies in ``[d - N / (k + 1), d]``
for ``N`` links in all.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SUMMARY_SCHEMA = "node string, est long, n long"


def _summaries(k: int):
    """A per-partition Misra-Gries summarizer with ``k`` counters.

    Self-contained (no module-level helpers), so executors need only pandas to
    run it, whether or not this package is installed there.
    """

    def summarize(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        import pandas as pd

        def prune(counts: pd.Series) -> pd.Series:
            # Subtract the (k+1)-th largest count from all counters; keep positives.
            if len(counts) <= k:
                return counts
            cut = counts.nlargest(k + 1).iloc[-1]
            counts = counts - cut
            return counts[counts > 0]

        counts = pd.Series(dtype="int64")
        total = 0
        for batch in batches:
            total += len(batch)
            counts = counts.add(batch["node"].value_counts(), fill_value=0).astype("int64")
            if len(counts) > 4 * k:
                counts = prune(counts)
        counts = prune(counts)
        out = pd.DataFrame({"node": counts.index.astype(object), "est": counts.values.astype("int64")})
        out["n"] = 0
        yield pd.concat(
            [out, pd.DataFrame({"node": [None], "est": [0], "n": [total]})], ignore_index=True
        )

    return summarize


def heavy_targets(targets: DataFrame, min_share: float = 0.0005, k: int = 4000) -> DataFrame:
    """``node, est_in_degree`` for targets whose estimated count reaches ``min_share`` of all.

    ``targets`` has one row per link with the target in column ``node``.
    With ``k + 1 > 1 / min_share`` every node with a true share of at least
    ``2 * min_share`` is reported, and no node below ``min_share`` is.
    """
    summaries = targets.select("node").mapInPandas(_summaries(k), SUMMARY_SCHEMA)
    summaries = summaries.checkpoint(eager=True)
    total = summaries.agg(F.sum("n")).first()[0] or 0
    merged = summaries.where(F.col("node").isNotNull()).groupBy("node").agg(
        F.sum("est").alias("est_in_degree")
    )
    return merged.where(F.col("est_in_degree") >= F.lit(min_share * total)).select(
        "node", F.col("est_in_degree").cast("long")
    )


def approx_distinct_nodes(edges: DataFrame, rsd: float = 0.01) -> DataFrame:
    """``approx_hosts``: HyperLogLog++ estimate of distinct names among ``src`` and ``dst``."""
    names = edges.select(F.col("src").alias("name")).unionByName(edges.select(F.col("dst").alias("name")))
    return names.agg(F.approx_count_distinct("name", rsd).cast("long").alias("approx_hosts"))
