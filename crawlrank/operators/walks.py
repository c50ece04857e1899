"""Approximate damped ranks from sampled random walks.

The damped rank's fixed point equals ``(1 - alpha)`` times the expected number
of visits a node receives from walks started once at every node, where a walk
follows a random out-edge (parallel edges weigh more) with probability
``alpha`` and stops otherwise, or at a sink. A node's own start is certain, so
only arrivals are sampled: ``walkers`` walks leave every source.

Walks are not simulated one by one. Each step moves counts: an edge takes its
share of the walkers on its source, rounded up or down at random so that the
mean stays exact. The random number is a hash of the edge and the step, so edges
draw independently and a task that runs again draws the same. A step reads the
bucketed edges once, meets them with the walkers still under way, and sums per
target with a map-side aggregate. The loop ends when hardly any walker is left.

Nodes are 64-bit hashes of their names until the end. Among ten billion nodes a
few pairs may share a hash and then also their visits, which an estimate bears.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crawlrank.operators.rank import DEFAULT_ALPHA, DEFAULT_SPLIT, check_alpha, partitions_for, weight_table
from crawlrank.session import scratch_path

COUNTS = "node BIGINT, c BIGINT"


def _uniform(*values: Column) -> Column:
    """A number from 0 up to 1 that depends on ``values`` alone."""
    return F.pmod(F.xxhash64(*values), F.lit(1 << 53)) / F.lit(float(1 << 53))


def sampled_rank(edges: DataFrame, walkers: int = 16, alpha: float = DEFAULT_ALPHA, *,
                 seed: int = 20260301, split: int = DEFAULT_SPLIT,
                 tolerance: float = 0.01, max_steps: int = 10_000) -> DataFrame:
    """``node, rank, visits`` estimated from ``walkers`` random walks per node.

    The relative standard error of a node's estimate is at most about
    ``1 / sqrt(visits)``. Walks end early once all those under way can add no
    more than the share ``tolerance`` to the visits so far; 0 walks them all out.
    """
    alpha = check_alpha(alpha)
    if walkers < 1:
        raise ValueError("walkers must be at least 1")
    spark = edges.sparkSession
    kept = edges.select("src", "dst").where(F.col("src") != F.col("dst"))
    pairs = kept.groupBy(F.xxhash64("src").alias("src"), F.xxhash64("dst").alias("dst")).agg(
        F.count(F.lit(1)).alias("mult")).persist(StorageLevel.MEMORY_AND_DISK)
    root = scratch_path(spark, "walks")
    try:
        pairs.groupBy("src").agg(
            F.sum("mult").alias("out_degree"), F.ceil(F.count(F.lit(1)) / F.lit(split)).cast("int").alias("n_salt")
        ).write.parquet(f"{root}/sources")
        sources = spark.read.parquet(f"{root}/sources")
        chances = pairs.join(sources, "src").select(
            "src",
            F.pmod(F.xxhash64("dst"), F.col("n_salt")).cast("int").alias("salt"),
            "dst",
            (F.lit(alpha) * F.col("mult") / F.col("out_degree")).alias("p"),
        )
        chances, table = weight_table(spark, f"{root}/edges", partitions_for(pairs, sources, None), chances)
    finally:
        pairs.unpersist()

    # At most one source in ``split`` pairs is cut into several salts.
    cut = sources.where(F.col("n_salt") > 1).select("src", "n_salt")
    any_cut = not cut.isEmpty()
    walking = sources.select("src", F.lit(walkers).cast("long").alias("c"))
    arrived: list[str] = []
    n_visits = walkers * sources.count()
    try:
        for step in range(1, max_steps + 1):
            if any_cut:
                salts = F.sequence(F.lit(0), F.coalesce("n_salt", F.lit(1)) - 1)
                walking = walking.join(cut, "src", "left").select("src", "c", F.explode(salts).alias("salt"))
            else:
                walking = walking.withColumn("salt", F.lit(0))
            luck = _uniform(F.lit(seed), F.lit(step), F.col("src"), F.col("dst"))
            moved = chances.join(walking, ["src", "salt"]).select(
                F.col("dst").alias("node"), F.floor(F.col("c") * F.col("p") + luck).alias("c"))
            arrived.append(f"{root}/step-{step}")
            moved.where(F.col("c") > 0).groupBy("node").agg(F.sum("c").alias("c")).write.parquet(arrived[-1])
            walking = spark.read.schema(COUNTS).parquet(arrived[-1]).withColumnRenamed("node", "src")
            under_way = walking.agg(F.sum("c")).first()[0] or 0
            n_visits += under_way
            # A walk makes alpha / (1 - alpha) more visits at most, on average.
            if under_way * alpha <= tolerance * (1.0 - alpha) * n_visits:
                break
        else:
            raise RuntimeError(f"walks did not end within {max_steps} steps")
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table}")
    total = spark.read.schema(COUNTS).parquet(*arrived).groupBy("node").agg(F.sum("c").alias("n"))
    names = kept.select(F.col("src").alias("name")).unionByName(kept.select(F.col("dst").alias("name"))).distinct()
    visits = F.coalesce("n", F.lit(0)) + F.lit(walkers)
    return names.join(total, F.xxhash64("name") == F.col("node"), "left").select(
        F.col("name").alias("node"),
        (visits * F.lit((1.0 - alpha) / walkers)).alias("rank"),
        visits.cast("long").alias("visits"),
    )
