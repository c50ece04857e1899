"""The damped link-authority rank over an edge bag.

Definition, for the edges ``E`` left after dropping self-loops, their sources
``S`` and ``out(u)`` the number of edges leaving ``u`` (parallel edges count)::

    r0(u)     = 1                                               for u in S
    r[k+1](v) = (1 - alpha) + alpha * sum(r[k](u) / out(u) for (u, v) in E)
                                                                for v in S or a target

Ranks are not normalised, a sink's rank is lost rather than spread, sources
without in-links fall to ``1 - alpha``, and a node seen only in self-loops
disappears. The iteration count is fixed; zero or fewer gives ``r0``.

Plan, built once and reused by every iteration:

0. Node names (URLs, often hundreds of bytes) are replaced by 64-bit hashes
   before anything is shuffled; should two names ever share one, all get numbers
   from an exact dictionary instead. The loop moves only ids and doubles, and
   names are joined back to the final vector.
1. Parallel edges are folded into ``(src, dst, multiplicity)``; a source's
   ``rank / out(src)`` travels with the rank vector.
2. A source with more than ``split`` distinct targets is cut into
   ``ceil(targets / split)`` salt buckets by a hash of the target, so no single
   source's edges land in one task, however large its sitemap.
3. The weight table is written once as a table bucketed on ``(src, salt)``,
   so each iteration's join reads it in place, neither shuffled nor sorted:
   only the rank vector (one row per source bucket) is shuffled to meet it,
   and a shuffled hash join builds on that smaller side.
4. Votes are summed per target with a map-side partial aggregate, which folds a
   hub target's votes in every task before the shuffle.
5. Each new rank vector is checkpointed to the session's reliable checkpoint
   folder, cutting the lineage, so a lost executor costs one iteration's work
   and the plan does not grow with the iteration count.

Source-only nodes stay in the vector through zero votes from the seed table,
which also carries each source's bucket count; sinks carry a null count.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crawlrank.session import checkpoint_root, path_exists, scratch_path

# Defaults of the rank job: 15 iterations with damping factor 0.85.
DEFAULT_ITERATIONS = 15
DEFAULT_ALPHA = 0.85
# Distinct targets per (source, salt) bucket of the weight table.
DEFAULT_SPLIT = 1_000_000


def check_alpha(alpha: float) -> float:
    """The damping factor as a float; values outside [0, 1] are rejected."""
    alpha = float(alpha)
    if not 0.0 <= alpha <= 1.0:
        raise ValueError(f"alpha must lie in [0, 1], got {alpha}")
    return alpha


WEIGHTS_DDL = "src BIGINT, salt INT, dst BIGINT, mult BIGINT"


@dataclass(frozen=True)
class RankGraph:
    """The loop invariants: edge multiplicities, the seed table, the node names.

    ``weights``: ``src, salt, dst, mult`` (node ids), bucketed and sorted on
    ``(src, salt)``. ``seeds``: ``node, n_salt, out_degree``, one row per
    source. ``names``: ``id, name`` for every node. ``table``: the catalog
    name of the bucketed weight table, if one was made. ``join`` is how ranks
    meet the weights: in memory, or sorted where a bucket has too many nodes.
    """

    weights: DataFrame
    seeds: DataFrame
    table: str | None = None
    names: DataFrame | None = None
    join: str = "shuffle_hash"

    def initial_ranks(self) -> DataFrame:
        """Every source at rank 1.0 (``node, rank, n_salt, out_degree``)."""
        return self.seeds.select("node", F.lit(1.0).alias("rank"), "n_salt", "out_degree")

    def decode(self, ranks: DataFrame) -> DataFrame:
        """``node, rank`` with node ids replaced by their names (one join on the id)."""
        if self.names is None:
            return ranks.select("node", "rank")
        return ranks.join(self.names, ranks["node"] == self.names["id"]).select(
            F.col("name").alias("node"), "rank")

    def release(self) -> None:
        """Forget the weight table's catalog entry (its files stay where they were written)."""
        if self.table:
            self.seeds.sparkSession.sql(f"DROP TABLE IF EXISTS {self.table}")


# Bytes per row of the weight table (two ids, a salt, a count), for sizing.
WEIGHT_ROW_BYTES = 32
# Ranked nodes per bucket: each iteration's join holds a bucket's ranks in memory.
NODES_PER_BUCKET = 1_000_000


def partitions_for(pairs: DataFrame, names: DataFrame, partitions: int | None) -> int:
    """How many buckets the weight table gets.

    An explicit ``partitions`` wins. Otherwise the count follows the data (both
    inputs are materialised already): one bucket per
    ``spark.sql.adaptive.advisoryPartitionSizeInBytes`` of pairs and per
    ``NODES_PER_BUCKET`` nodes, whichever gives more, and at least one per task
    slot so a small graph still uses every core. There are never more than a
    table may have; beyond that, buckets grow.
    """
    spark = pairs.sparkSession
    if partitions:
        return min(int(partitions), _most_buckets(spark))
    target_bytes = _bytes(spark.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes", "64MB"))
    by_size = -(-pairs.count() * WEIGHT_ROW_BYTES // target_bytes)
    by_nodes = -(-names.count() // NODES_PER_BUCKET)
    return min(max(by_size, by_nodes, spark.sparkContext.defaultParallelism), _most_buckets(spark))


def _most_buckets(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets", "100000"))


def join_method(spark: SparkSession, buckets: int) -> str:
    """Ranks are hashed in memory per bucket, but sorted and spilled once buckets can only grow in size."""
    return "shuffle_hash" if buckets < _most_buckets(spark) else "merge"


def _bytes(size: str) -> int:
    """A Spark size string (``64MB``, ``67108864b``, ``1g``) in bytes."""
    text = size.strip().lower().rstrip("b")
    units = {"k": 1 << 10, "m": 1 << 20, "g": 1 << 30, "t": 1 << 40}
    if text and text[-1] in units:
        return int(float(text[:-1]) * units[text[-1]])
    return int(text)


def weight_table(spark: SparkSession, path: str, buckets: int,
                 weights: DataFrame | None = None) -> tuple[DataFrame, str]:
    """A bucketed table of edge multiplicities at ``path``: ``(DataFrame, catalog name)``.

    With ``weights`` the table is written (one sorted file per bucket); without,
    the files already at ``path`` are registered again. Reading a table
    bucketed on ``(src, salt)`` gives the join a known hash partitioning, so
    only the rank side is shuffled to meet it.
    """
    name = f"crawlrank_weights_{uuid.uuid4().hex}"
    if weights is not None:
        (weights.repartition(buckets, "src", "salt")
            .write.bucketBy(buckets, "src", "salt").sortBy("src", "salt")
            .option("path", path).saveAsTable(name))
    else:
        spark.sql(
            f"CREATE TABLE {name} ({WEIGHTS_DDL}) USING parquet "
            f"CLUSTERED BY (src, salt) SORTED BY (src, salt) INTO {buckets} BUCKETS LOCATION '{path}'"
        )
    return spark.table(name), name


def name_hash(name: str) -> F.Column:
    return F.xxhash64(name)


def node_names(pairs: DataFrame) -> tuple[DataFrame, bool]:
    """``id, name`` of every node named by ``(src, dst)`` pairs, checkpointed, and whether the ids are the names' hashes.

    If any two names have the same hash, ids come from ``monotonically_increasing_id``
    over the distinct names instead, so no two nodes ever share one.
    """
    names = (pairs.select(F.col("src").alias("name"))
             .unionByName(pairs.select(F.col("dst").alias("name")))
             .distinct())
    hashed = names.select(name_hash("name").alias("id"), "name").checkpoint(eager=True)
    if hashed.groupBy("id").count().where("count > 1").isEmpty():
        return hashed, True
    return hashed.select(F.monotonically_increasing_id().alias("id"), "name").checkpoint(eager=True), False


def edge_weights(edges: DataFrame, split: int = DEFAULT_SPLIT
                 ) -> tuple[DataFrame, DataFrame, DataFrame, DataFrame]:
    """``(weights, seeds, pairs, names)`` of an edge bag.

    ``weights``: ``src, salt, dst, mult`` over node ids: each distinct pair with
    its multiplicity and its salt bucket (a plan). ``seeds``: ``node, n_salt,
    out_degree`` for every source, checkpointed. ``names``: the checkpointed
    ``id, name`` dictionary. ``pairs``: the persisted id pairs the rest is built
    from, so the edge input is scanned once; unpersist it once the weights are
    written.

    Only sources with more than ``split`` distinct targets get more than one
    bucket. There are at most ``pairs / split`` of them; if there are any, the
    adaptive planner measures them and broadcasts them or splits the pairs of
    the largest ones over several tasks. All other pairs take bucket 0.
    """
    if split < 1:
        raise ValueError("split must be at least 1")
    pairs, names = id_pairs(edges)
    weights, seeds = salted_weights(pairs, split)
    return weights, seeds, pairs, names


def id_pairs(edges: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Distinct pairs ``src, dst, mult`` of node ids without self-loops, persisted, and the ``id, name`` dictionary."""
    checkpoint_root(edges.sparkSession)
    kept = edges.select("src", "dst").where(F.col("src") != F.col("dst")).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        names, hashed = node_names(kept)
        if hashed:
            ends = kept.select(name_hash("src").alias("src"), name_hash("dst").alias("dst"))
        else:
            src_ids = names.select(F.col("name").alias("src"), F.col("id").alias("src_id"))
            dst_ids = names.select(F.col("name").alias("dst"), F.col("id").alias("dst_id"))
            ends = (kept.join(src_ids, "src").join(dst_ids, "dst")
                    .select(F.col("src_id").alias("src"), F.col("dst_id").alias("dst")))
        pairs = ends.groupBy("src", "dst").agg(F.count(F.lit(1)).alias("mult")).persist(StorageLevel.MEMORY_AND_DISK)
        # Once the id pairs are there, the named edges are no longer needed.
        pairs.count()
    finally:
        kept.unpersist()
    return pairs, names


def salted_weights(pairs: DataFrame, split: int = DEFAULT_SPLIT) -> tuple[DataFrame, DataFrame]:
    """``weights`` and ``seeds`` (see ``edge_weights``) of id pairs."""
    seeds = pairs.groupBy("src").agg(
        F.sum("mult").alias("out_degree"), F.count(F.lit(1)).alias("n_targets")
    ).select(
        F.col("src").alias("node"),
        F.greatest(F.lit(1), F.ceil(F.col("n_targets") / F.lit(split))).cast("int").alias("n_salt"),
        "out_degree",
    ).checkpoint(eager=True)
    heavy = seeds.where(F.col("n_salt") > 1).select(
        F.col("node").alias("src"), F.col("n_salt").alias("heavy_salt"))
    if heavy.isEmpty():
        salted = pairs.withColumn("heavy_salt", F.lit(None).cast("int"))
    else:
        salted = pairs.join(heavy, "src", "left")
    weights = salted.select(
        "src",
        F.when(F.col("heavy_salt").isNull(), F.lit(0))
        .otherwise(F.pmod(F.xxhash64("dst"), F.col("heavy_salt"))).cast("int").alias("salt"),
        "dst",
        F.col("mult").cast("long").alias("mult"),
    )
    return weights, seeds


def build_graph(edges: DataFrame, *, split: int = DEFAULT_SPLIT, partitions: int | None = None) -> RankGraph:
    """Fold an edge bag ``(src, dst)`` into the loop invariants of the rank.

    The weights go to a bucketed table under the session's checkpoint folder
    and the seeds to a reliable checkpoint; both survive the loss of executors.
    """
    spark = edges.sparkSession
    weights, seeds, pairs, names = edge_weights(edges, split)
    try:
        buckets = partitions_for(pairs, names, partitions)
        table, name = weight_table(spark, scratch_path(spark, "rank-weights"), buckets, weights)
    finally:
        pairs.unpersist()
    return RankGraph(table, seeds, name, names, join_method(spark, buckets))


def active_sources(ranks: DataFrame, value: F.Column, name: str) -> DataFrame:
    """``src, salt, <name>``: one row per salt bucket of every ranked source."""
    return ranks.where(F.col("n_salt").isNotNull()).select(
        F.col("node").alias("src"),
        F.explode(F.sequence(F.lit(0), F.col("n_salt") - 1)).alias("salt"),
        value.alias(name),
    )


def rank_step(graph: RankGraph, ranks: DataFrame, alpha: float = DEFAULT_ALPHA, *,
              compare: bool = False) -> DataFrame:
    """One damped iteration: ``node, rank, n_salt, out_degree`` in, the same out.

    Each source's share ``rank / out_degree`` goes to every salt bucket of it;
    an edge votes ``share * multiplicity`` for its target. With ``compare`` the
    new vector also has ``previous``, each node's rank before (0 if it had none),
    so changes are read off it without another shuffle.
    """
    alpha = check_alpha(alpha)
    active = active_sources(ranks, F.col("rank") / F.col("out_degree"), "share")
    votes = graph.weights.join(active.hint(graph.join), ["src", "salt"]).select(
        F.col("dst").alias("node"),
        (F.col("share") * F.col("mult")).alias("vote"),
        F.lit(None).cast("int").alias("n_salt"),
        F.lit(None).cast("long").alias("out_degree"),
        F.lit(0.0).alias("previous"),
    )
    # Every vector holds all sources, so the previous one can stand in for the seeds.
    sources, before = (ranks, F.col("rank")) if compare else (graph.seeds, F.lit(0.0))
    zeros = sources.select("node", F.lit(0.0).alias("vote"), "n_salt", "out_degree", before.alias("previous"))
    return (
        votes.unionByName(zeros)
        .groupBy("node")
        .agg(
            (F.sum("vote") * F.lit(alpha) + F.lit(1.0 - alpha)).alias("rank"),
            F.max("n_salt").alias("n_salt"),
            F.max("out_degree").alias("out_degree"),
            *([F.max("previous").alias("previous")] if compare else []),
        )
    )


def edge_votes(edges: DataFrame) -> DataFrame:
    """The vote each non-self-loop edge casts in the first iteration: ``1 / out(src)``.

    Other columns of ``edges`` are kept; ``node`` is the target. Both sides of
    the join are plain shuffles, so the adaptive planner splits the edges of a
    source that holds a large share of them over several tasks.
    """
    kept = edges.where(F.col("src") != F.col("dst"))
    degrees = kept.groupBy("src").agg(F.count(F.lit(1)).alias("out_degree")).checkpoint(eager=True)
    keep = [c for c in edges.columns if c not in ("src", "dst")]
    return kept.join(degrees, "src").select(
        *keep, F.col("dst").alias("node"), (F.lit(1.0) / F.col("out_degree")).alias("vote")
    )


IterationHook = Callable[[int, DataFrame, DataFrame], None]


def iterate(graph: RankGraph, iterations: int = DEFAULT_ITERATIONS, alpha: float = DEFAULT_ALPHA,
            *, start: DataFrame | None = None, first: int = 1,
            on_iteration: IterationHook | None = None,
            stop: Callable[[int, DataFrame, DataFrame], bool] | None = None,
            save: Callable[[int, DataFrame], DataFrame] | None = None,
            compare: bool = False) -> tuple[DataFrame, int]:
    """Run iterations ``first .. iterations`` from ``start`` (default: the seeds).

    Each new vector is cut from its lineage by ``save`` (default: a reliable
    checkpoint). ``on_iteration(k, previous, current)`` sees every pair of
    vectors; ``stop`` may end the loop early. With ``compare`` each vector also
    carries the ranks before it (see ``rank_step``). Returns the last vector and
    the number of the last iteration run.
    """
    alpha = check_alpha(alpha)
    ranks = start if start is not None else graph.initial_ranks()
    last = first - 1
    if save is None:
        checkpoint_root(graph.seeds.sparkSession)

        def save(_k: int, df: DataFrame) -> DataFrame:
            return df.checkpoint(eager=True)

    for k in range(first, iterations + 1):
        nxt = save(k, rank_step(graph, ranks, alpha, compare=compare))
        if on_iteration is not None:
            on_iteration(k, ranks, nxt)
        last = k
        done = stop is not None and stop(k, ranks, nxt)
        ranks = nxt
        if done:
            break
    return ranks, last


def damped_rank(edges: DataFrame, iterations: int = DEFAULT_ITERATIONS, alpha: float = DEFAULT_ALPHA,
             *, split: int = DEFAULT_SPLIT, partitions: int | None = None) -> DataFrame:
    """``node, rank`` after ``iterations`` damped iterations over ``(src, dst)`` edges."""
    alpha = check_alpha(alpha)
    graph = build_graph(edges, split=split, partitions=partitions)
    try:
        ranks, _ = iterate(graph, iterations, alpha)
    finally:
        graph.release()
    return graph.decode(ranks)


def seeded_rank(edges: DataFrame, established: DataFrame, iterations: int = DEFAULT_ITERATIONS,
                alpha: float = DEFAULT_ALPHA, *, split: int = DEFAULT_SPLIT,
                partitions: int | None = None) -> DataFrame:
    """``node, established, rank``: the damped rank where only ``established`` nodes bring in rank of their own.

    These start at 1 and receive ``1 - alpha`` in each iteration; all others
    start at 0 and have only what established pages pass on to them.
    """
    alpha = check_alpha(alpha)
    graph = build_graph(edges, split=split, partitions=partitions)
    try:
        known = established.select(F.col("node").alias("name"), F.lit(1.0).alias("own")).distinct()
        nodes = (graph.names.join(known, "name", "left")
                 .select(F.col("id").alias("node"), F.coalesce("own", F.lit(0.0)).alias("own"))
                 .join(graph.seeds, "node", "left")
                 .checkpoint(eager=True))
        ranks = nodes.withColumn("rank", F.col("own"))
        rest = nodes.withColumn("vote", F.lit(0.0))
        for _ in range(iterations):
            active = active_sources(ranks, F.col("rank") / F.col("out_degree"), "share").hint(graph.join)
            votes = graph.weights.join(active, ["src", "salt"]).select(
                F.col("dst").alias("node"), (F.col("share") * F.col("mult")).alias("vote"))
            ranks = votes.unionByName(rest, allowMissingColumns=True).groupBy("node").agg(
                (F.sum("vote") * alpha + F.max("own") * (1.0 - alpha)).alias("rank"),
                *(F.max(c).alias(c) for c in ("own", "n_salt", "out_degree")),
            ).checkpoint(eager=True)
    finally:
        graph.release()
    found = ranks.join(graph.names, ranks["node"] == graph.names["id"])
    return found.select(F.col("name").alias("node"), (F.col("own") > 0).alias("established"), "rank")


def passed_on(graph: RankGraph, ranks: DataFrame, groups: DataFrame, alpha: float) -> DataFrame:
    """``from_group, dst, mult, passed``: the rank that each linked pair passes on, by the source's group (``id, group``).

    Sources bring their group along with their rank, so the links are not shuffled to meet it.
    """
    of = groups.select(F.col("id").alias("src"), F.col("group").alias("from_group"))
    active = active_sources(ranks, F.col("rank") / F.col("out_degree"), "share").join(of, "src")
    return graph.weights.join(active.hint(graph.join), ["src", "salt"]).select(
        "from_group", "dst", "mult", (F.col("share") * F.col("mult") * alpha).alias("passed"))


def rank_flow(edges: DataFrame, group: Callable[[F.Column], F.Column], iterations: int = DEFAULT_ITERATIONS,
              alpha: float = DEFAULT_ALPHA, *, split: int = DEFAULT_SPLIT) -> DataFrame:
    """``from_group, to_group, n_links, rank_passed, share``: the rank that groups of nodes pass on in the last iteration.

    ``group`` gives a node name's group. ``share`` is a part of all rank that
    ``to_group`` is passed, its own links included.
    """
    alpha = check_alpha(alpha)
    graph = build_graph(edges, split=split)
    try:
        ranks, _ = iterate(graph, iterations - 1, alpha)
        groups = graph.names.select("id", group(F.col("name")).alias("group")).checkpoint(eager=True)
        from_groups = passed_on(graph, ranks, groups, alpha).groupBy("from_group", "dst").agg(
            F.sum("mult").alias("n_links"), F.sum("passed").alias("passed"))
        to_groups = groups.select(F.col("id").alias("dst"), F.col("group").alias("to_group"))
        flow = from_groups.join(to_groups, "dst").groupBy("from_group", "to_group").agg(
            F.sum("n_links").alias("n_links"), F.sum("passed").alias("rank_passed")).checkpoint(eager=True)
    finally:
        graph.release()
    totals = flow.groupBy("to_group").agg(F.sum("rank_passed").alias("total"))
    return flow.join(totals, "to_group").select(
        "from_group", "to_group", "n_links", "rank_passed", (F.col("rank_passed") / F.col("total")).alias("share"))


def rank_change() -> F.Column:
    """How far a node's rank moved, in a vector made with ``compare``."""
    return F.abs(F.col("rank") - F.col("previous"))


def mass_trace(edges: DataFrame, iterations: int = DEFAULT_ITERATIONS,
               alpha: float = DEFAULT_ALPHA, *, split: int = DEFAULT_SPLIT) -> DataFrame:
    """``iteration, n_nodes, total_rank, lost_rank`` for each iteration.

    ``lost_rank`` is ``alpha`` times the rank that sat on sinks of the previous
    vector, which the iteration drops.
    """
    alpha = check_alpha(alpha)
    graph = build_graph(edges, split=split)
    rows: list[DataFrame] = []

    def record(k: int, previous: DataFrame, current: DataFrame) -> None:
        cur = current.agg(
            F.count(F.lit(1)).alias("n_nodes"), F.sum("rank").alias("total_rank"),
            F.lit(None).cast("double").alias("lost"),
        )
        lost = previous.agg(
            F.lit(None).cast("long").alias("n_nodes"), F.lit(None).cast("double").alias("total_rank"),
            F.sum(F.when(F.col("n_salt").isNull(), F.col("rank")).otherwise(0.0)).alias("lost"),
        )
        rows.append(
            cur.unionByName(lost)
            .agg(
                F.max("n_nodes").alias("n_nodes"),
                F.coalesce(F.max("total_rank"), F.lit(0.0)).alias("total_rank"),
                (F.coalesce(F.max("lost"), F.lit(0.0)) * F.lit(alpha)).alias("lost_rank"),
            )
            .select(F.lit(k).cast("int").alias("iteration"), "n_nodes", "total_rank", "lost_rank")
        )

    try:
        iterate(graph, iterations, alpha, on_iteration=record)
    finally:
        graph.release()
    return _stack(rows, edges, "iteration INT, n_nodes BIGINT, total_rank DOUBLE, lost_rank DOUBLE")


def convergence_trace(edges: DataFrame, iterations: int = DEFAULT_ITERATIONS,
                      alpha: float = DEFAULT_ALPHA, *, split: int = DEFAULT_SPLIT) -> DataFrame:
    """``iteration, l1_change, max_change`` between consecutive rank vectors."""
    alpha = check_alpha(alpha)
    graph = build_graph(edges, split=split)
    rows: list[DataFrame] = []

    def record(k: int, _previous: DataFrame, current: DataFrame) -> None:
        rows.append(
            current.agg(
                F.coalesce(F.sum(rank_change()), F.lit(0.0)).alias("l1_change"),
                F.coalesce(F.max(rank_change()), F.lit(0.0)).alias("max_change"),
            )
            .select(F.lit(k).cast("int").alias("iteration"), "l1_change", "max_change")
        )

    try:
        iterate(graph, iterations, alpha, on_iteration=record, compare=True)
    finally:
        graph.release()
    return _stack(rows, edges, "iteration INT, l1_change DOUBLE, max_change DOUBLE")


def _stack(rows: list[DataFrame], like: DataFrame, schema: str) -> DataFrame:
    if not rows:
        return like.sparkSession.createDataFrame([], schema)
    return reduce(DataFrame.unionByName, rows)


def damped_rank_until_converged(edges: DataFrame, tolerance: float = 1e-6, max_iterations: int = 200,
                             alpha: float = DEFAULT_ALPHA, *,
                             split: int = DEFAULT_SPLIT) -> DataFrame:
    """``node, rank, iterations``: iterate until the largest change is below ``tolerance``.

    The driver reads one number per iteration (the largest change) to decide
    whether to go on; the vectors themselves never leave the executors.
    """
    alpha = check_alpha(alpha)
    graph = build_graph(edges, split=split)

    def converged(_k: int, _previous: DataFrame, current: DataFrame) -> bool:
        biggest = current.agg(F.max(rank_change())).first()[0]
        return biggest is None or biggest < tolerance

    try:
        ranks, last = iterate(graph, max_iterations, alpha, stop=converged, compare=True)
    finally:
        graph.release()
    return graph.decode(ranks).select("node", "rank", F.lit(max(last, 0)).cast("int").alias("iterations"))


def rank_quantiles(ranks: DataFrame, quantiles: tuple[float, ...] = (0.5, 0.9, 0.99, 0.999),
                   accuracy: int = 10_000) -> DataFrame:
    """``q, rank``: approximate quantiles of a rank vector (each value is some node's rank).

    Greenwald-Khanna summaries are built per partition and merged, so the
    whole vector is never sorted; relative rank error is ``1 / accuracy``.
    """
    qs = [float(q) for q in quantiles]
    values = ranks.agg(F.percentile_approx("rank", qs, accuracy).alias("v"))
    return values.select(
        F.inline(F.arrays_zip(F.array(*[F.lit(q) for q in qs]).alias("q"), F.col("v").alias("rank")))
    )


PROGRESS_SCHEMA = "iteration INT, build STRING"


def _completed(spark: SparkSession, state: str) -> tuple[int, str] | None:
    """The last logged iteration and the folder of the build it belongs to."""
    if not path_exists(spark, f"{state}/progress"):
        return None
    log = spark.read.schema(PROGRESS_SCHEMA).parquet(f"{state}/progress")
    last = log.agg(F.max(F.struct("iteration", "build")).alias("last")).first()["last"]
    return tuple(last) if last else None


def _log_progress(spark: SparkSession, state: str, iteration: int, build: str) -> None:
    spark.createDataFrame([(iteration, build)], PROGRESS_SCHEMA).write.mode("append").parquet(f"{state}/progress")


def resumable_rank(edges: DataFrame, state: str, iterations: int = DEFAULT_ITERATIONS,
                       alpha: float = DEFAULT_ALPHA, *, split: int = DEFAULT_SPLIT,
                       partitions: int | None = None,
                       max_new_iterations: int | None = None) -> tuple[DataFrame | None, int]:
    """The damped rank, saving its state after every iteration under ``state``.

    Each build gets a folder of its own below ``state``, with the bucketed edge
    weights (``weights``, their bucket count in ``layout``), the seeds, the node
    names and one Parquet folder per finished iteration. ``progress`` names the
    build and the iteration once their files are complete, so a build that was
    stopped half-way is left aside and started anew. Called again with the same
    arguments after a stop, it resumes after the last logged iteration.
    ``max_new_iterations`` bounds the iterations run by this call (a time box).

    Returns ``(ranks, k)``: the vector after iteration ``k`` and ``k``; ranks is
    None while ``k < iterations``.
    """
    spark = edges.sparkSession
    alpha = check_alpha(alpha)
    target = max(int(iterations), 0)
    logged = _completed(spark, state)
    done, build = logged or (0, f"build-{uuid.uuid4().hex}")
    built = f"{state}/{build}"
    if logged is None:
        weights, seeds, pairs, names = edge_weights(edges, split)
        buckets = partitions_for(pairs, names, partitions)
        try:
            seeds.write.mode("overwrite").parquet(f"{built}/seeds")
            names.write.mode("overwrite").parquet(f"{built}/names")
            _, name = weight_table(spark, f"{built}/weights", buckets, weights)
            spark.sql(f"DROP TABLE IF EXISTS {name}")
        finally:
            pairs.unpersist()
        spark.createDataFrame([(buckets,)], "buckets INT").write.mode("overwrite").parquet(f"{built}/layout")
        RankGraph(None, spark.read.parquet(f"{built}/seeds")).initial_ranks().write.mode(
            "overwrite").parquet(f"{built}/ranks/iteration=0")
        _log_progress(spark, state, 0, build)
    names = spark.read.parquet(f"{built}/names")
    if done >= target:
        final = spark.read.parquet(f"{built}/ranks/iteration={target}")
        return RankGraph(None, None, None, names).decode(final), target
    buckets = spark.read.parquet(f"{built}/layout").first()[0]
    weights, name = weight_table(spark, f"{built}/weights", buckets)
    graph = RankGraph(weights, spark.read.parquet(f"{built}/seeds"), name, names, join_method(spark, buckets))
    start = spark.read.parquet(f"{built}/ranks/iteration={done}")
    last = target if max_new_iterations is None else min(target, done + max(int(max_new_iterations), 0))

    def save(k: int, df: DataFrame) -> DataFrame:
        path = f"{built}/ranks/iteration={k}"
        df.write.mode("overwrite").parquet(path)
        _log_progress(spark, state, k, build)
        return spark.read.parquet(path)

    try:
        ranks, reached = iterate(graph, last, alpha, start=start, first=done + 1, save=save)
    finally:
        graph.release()
    reached = max(reached, done)
    if reached < target:
        return None, reached
    return graph.decode(ranks), reached
