"""Laws of the damped rank on random multigraphs, and the shape of its plans."""

from __future__ import annotations

import random

import pytest

from pyspark.sql import functions as F

from crawlrank.operators import rank as R


def random_edges(seed: int, nodes: int = 12, edges: int = 40, sinks: bool = True):
    rng = random.Random(seed)
    names = [f"n{i}" for i in range(nodes)] + ["", "N0"]
    out = [(rng.choice(names), rng.choice(names)) for _ in range(edges)]
    if not sinks:
        sources = {s for s, d in out if s != d}
        out = [(s, d) for s, d in out if d in sources and s != d]
    return out


def ranks_of(spark, pairs, iterations=3, alpha=0.85, **kw):
    df = spark.createDataFrame(pairs, "src string, dst string")
    return {r.node: r.rank for r in R.damped_rank(df, iterations, alpha, **kw).collect()}


def brute_force(pairs, iterations, alpha):
    kept = [(s, d) for s, d in pairs if s != d]
    out = {}
    for s, _ in kept:
        out[s] = out.get(s, 0) + 1
    ranks = {s: 1.0 for s in out}
    for _ in range(iterations):
        total = {}
        for s, d in kept:
            if s in ranks:
                total[d] = total.get(d, 0.0) + ranks[s] / out[s]
        for s in out:
            total.setdefault(s, 0.0)
        ranks = {v: (1 - alpha) + alpha * t for v, t in total.items()}
    return ranks


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_matches_brute_force_and_basic_laws(spark, seed):
    pairs = random_edges(seed)
    got = ranks_of(spark, pairs, iterations=3)
    want = brute_force(pairs, 3, 0.85)
    assert got == pytest.approx(want, rel=1e-12)
    kept = [(s, d) for s, d in pairs if s != d]
    assert set(got) == {s for s, _ in kept} | {d for _, d in kept}
    assert min(got.values()) >= 0.15 - 1e-12


def test_without_sinks_ranks_sum_to_node_count(spark):
    pairs = random_edges(7, sinks=False)
    got = ranks_of(spark, pairs, iterations=4)
    assert sum(got.values()) == pytest.approx(len(got), rel=1e-12)


def test_order_partitions_self_loops_and_doubling_change_nothing(spark):
    pairs = random_edges(11)
    base = ranks_of(spark, pairs)
    shuffled = list(pairs)
    random.Random(5).shuffle(shuffled)
    assert ranks_of(spark, shuffled) == pytest.approx(base, rel=1e-12)
    assert ranks_of(spark, pairs, partitions=3) == pytest.approx(base, rel=1e-12)
    with_loops = pairs + [(s, s) for s, _ in pairs[:5]]
    assert ranks_of(spark, with_loops) == pytest.approx(base, rel=1e-12)
    assert ranks_of(spark, pairs + pairs) == pytest.approx(base, rel=1e-12)
    assert ranks_of(spark, pairs, split=1) == pytest.approx(base, rel=1e-12)


def test_ranks_stay_exact_when_names_share_a_hash(spark, monkeypatch):
    pairs = random_edges(6)
    df = spark.createDataFrame(pairs, "src string, dst string")
    _, hashed = R.node_names(df)
    want = ranks_of(spark, pairs)
    monkeypatch.setattr(R, "name_hash", lambda name: F.length(name).cast("bigint"))
    _, clashing = R.node_names(df)
    assert hashed and not clashing
    assert ranks_of(spark, pairs) == pytest.approx(want, rel=1e-12)


def test_iteration_plan_has_no_python_and_does_not_grow(spark):
    pairs = random_edges(3)
    df = spark.createDataFrame(pairs, "src string, dst string")
    graph = R.build_graph(df)
    try:
        ranks = graph.initial_ranks()
        sizes = []
        for _ in range(4):
            step = R.rank_step(graph, ranks)
            plan = step._jdf.queryExecution().executedPlan().toString()
            assert "Python" not in plan and "ArrowEval" not in plan
            sizes.append(len(plan.splitlines()))
            ranks = step.checkpoint(eager=True)
        # The first step starts from constant ranks, which Catalyst folds.
        assert sizes[1] == sizes[2] == sizes[3]
    finally:
        graph.release()


def test_weights_side_is_not_shuffled(spark):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        df = spark.createDataFrame(random_edges(4), "src string, dst string")
        graph = R.build_graph(df)
        try:
            step = R.rank_step(graph, graph.initial_ranks())
            plan = step._jdf.queryExecution().executedPlan().toString()
            join = plan[plan.index("ShuffledHashJoin"):]
            scan_line = next(line for line in join.splitlines() if "crawlrank_weights" in line)
            assert "Bucketed: true" in scan_line
            assert plan.count("Exchange hashpartitioning(src") == 1
        finally:
            graph.release()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_column_pruning_reaches_the_scan(spark, data_dir):
    from crawlrank.plans import crawl

    plan = crawl.crawl_census(spark, str(data_dir / "sf0.001"))._jdf.queryExecution().executedPlan().toString()
    scans = [line for line in plan.splitlines() if "FileScan parquet" in line and "crawl_objects" in line]
    assert scans and all("content" not in line.split("ReadSchema:")[1] for line in scans)
    links = crawl.current_link_files(spark, str(data_dir / "sf0.001"))
    plan = links._jdf.queryExecution().executedPlan().toString()
    assert "StringStartsWith(key,links/)" in plan
