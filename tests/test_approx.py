"""Approximate queries checked against exact, brute-force answers on the samples."""

from __future__ import annotations

import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from crawlrank.operators import rank as R
from crawlrank.operators.walks import sampled_rank
from crawlrank.plans import crawl, graph, hosts, ranks


@pytest.fixture(scope="module")
def sample(data_dir):
    return str(data_dir / "sf0.01")


def test_heavy_targets_meet_their_error_bounds(spark, sample):
    edges = graph.loop_free_edges(spark, sample).select("dst").collect()
    exact = Counter(r.dst for r in edges)
    total = sum(exact.values())
    got = {r.node: r.est_in_degree for r in graph.approx_top_linked_targets(spark, sample).collect()}
    for node, d in exact.items():
        if d >= 0.001 * total:
            assert node in got
    for node, est in got.items():
        d = exact[node]
        assert d >= 0.0005 * total
        assert d - 0.0005 * total <= est <= d


def test_heavy_targets_on_many_partitions(spark, sample):
    """Per-partition summaries merge correctly when a small k forces pruning."""
    from crawlrank.operators.sketches import heavy_targets

    targets = graph.loop_free_edges(spark, sample).select(F.col("dst").alias("node")).repartition(16)
    exact = Counter(r.node for r in targets.collect())
    total = sum(exact.values())
    got = {r.node: r.est_in_degree for r in heavy_targets(targets, min_share=0.01, k=200).collect()}
    for node, d in exact.items():
        if d >= 0.02 * total:
            assert node in got
    for node, est in got.items():
        assert exact[node] - total / 201 <= est <= exact[node]


def test_distinct_targets_per_shard_within_three_percent(spark, sample):
    exact = {}
    for r in crawl.crawl_edges(spark, sample).groupBy("shard").agg(F.countDistinct("dst").alias("n")).collect():
        exact[r.shard] = r.n
    for r in crawl.approx_distinct_targets_per_shard(spark, sample).collect():
        want = exact.get(r.shard, 0)
        assert abs(r.approx_targets - want) <= 0.03 * want


def test_distinct_hosts_within_three_percent(spark, sample):
    edges = hosts.host_edges(spark, sample)
    exact = edges.select(F.col("src").alias("x")).union(edges.select("dst")).distinct().count()
    got = hosts.approx_distinct_hosts(spark, sample).first().approx_hosts
    assert abs(got - exact) <= 0.03 * exact


def test_rank_quantiles_meet_their_bounds(spark, sample):
    values = sorted(r.rank for r in ranks.page_rank(spark, sample).collect())
    n = len(values)
    for r in ranks.rank_quantiles_approx(spark, sample).collect():
        below = sum(1 for v in values if v < r.rank)
        at_or_below = sum(1 for v in values if v <= r.rank)
        assert r.rank in values
        assert below <= r.q * n + 0.01 * n
        assert at_or_below >= r.q * n - 0.01 * n


def test_rank_until_converged_matches_fixed_count_run(spark, sample):
    got = ranks.rank_until_converged(spark, sample).collect()
    k = got[0].iterations
    assert all(r.iterations == k for r in got) and 1 <= k <= 200
    edges = graph.page_edges(spark, sample).select("src", "dst")
    last = {r.node: r.rank for r in R.damped_rank(edges, k).collect()}
    before = {r.node: r.rank for r in R.damped_rank(edges, k - 1).collect()}
    assert {r.node: r.rank for r in got} == pytest.approx(last, rel=1e-9)
    nodes = set(last) | set(before)
    assert max(abs(last.get(v, 0.0) - before.get(v, 0.0)) for v in nodes) < 1e-6


def test_walk_ranks_track_exact_ranks(spark, data_dir):
    base = str(data_dir / "sf0.001")
    exact = {r.node: r.rank for r in ranks.page_rank(spark, base).collect()}
    approx = {r.node: r.rank for r in ranks.approx_page_ranks(spark, base).collect()}
    assert set(approx) == set(exact)
    top = sorted(exact, key=lambda v: -exact[v])[:5]
    for v in top:
        assert math.isclose(approx[v], exact[v], rel_tol=0.25)


def test_walk_ranks_stay_within_their_error_bound(spark, sample):
    """Five standard errors, with the rank after many iterations as the truth."""
    edges = graph.page_edges(spark, sample).select("src", "dst")
    exact = {r.node: r.rank for r in R.damped_rank(edges, 60).collect()}
    got = sampled_rank(edges, walkers=16).collect()
    assert {r.node for r in got} == set(exact)
    for r in got:
        assert abs(r.rank - exact[r.node]) <= 5 * r.rank / math.sqrt(r.visits)
    assert sum(r.rank for r in got) == pytest.approx(sum(exact.values()), rel=0.02)


@pytest.mark.parametrize("split", [100_000, 7000])
def test_walks_draw_independently_for_each_edge(spark, split):
    """One hub, 40,000 targets, half a walker for each: about half of every part is reached."""
    n = 40_000
    edges = spark.range(n).select(F.lit("hub").alias("src"), F.concat(F.lit("t"), "id").alias("dst"))
    reached = {int(r.node[1:]) for r in sampled_rank(edges, walkers=n, alpha=0.5, split=split).where(f"visits > {n}").collect()
               if r.node != "hub"}
    for start in range(0, n, 10_000):
        assert abs(len(reached & set(range(start, start + 10_000))) - 5000) < 250
    both = sum(1 for i in range(0, n, 2) if i in reached and i + 1 in reached)
    assert abs(both - n / 8) < 350
