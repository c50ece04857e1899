"""Operators stay exact when one key holds most rows (checked against brute force)."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from crawlrank.operators import crawl as C
from crawlrank.operators import edges as E
from crawlrank.operators import rank as R
from test_golden import listing_df


def hot_listing(spark, n=900, seed=3):
    """Made-up versions: two thirds belong to one object, with late arrivals."""
    rng = random.Random(seed)
    t0 = dt.datetime(2026, 3, 1)
    rows = []
    for i in range(n):
        key = "links/hot" if i % 3 else f"links/k{i % 7}"
        lm = t0 + dt.timedelta(minutes=rng.randrange(0, 3000))
        ing = lm + dt.timedelta(minutes=rng.choice([0, 1, 2, 2000]))
        rows.append((f"v{i:04d}", 0, key, lm, 1, False, ing, None, f"src{i}\nt"))
    return rows


def test_out_of_order_versions_on_a_hot_object(spark):
    rows = hot_listing(spark)
    got = sorted(r.version_id for r in C.out_of_order_versions(listing_df(spark, rows), chunk_seconds=600).collect())
    by_object = {}
    for r in rows:
        by_object.setdefault((r[1], r[2]), []).append(r)
    want = sorted(r[0] for r in rows
                  if any(o[3] > r[3] and o[6] < r[6] for o in by_object[(r[1], r[2])]))
    assert got == want and want


def test_current_version_of_a_hot_object(spark):
    rows = hot_listing(spark)
    got = {(r.shard, r.key): r.version_id for r in C.current_objects(listing_df(spark, rows)).collect()}
    want = {}
    for r in rows:
        best = want.get((r[1], r[2]))
        if best is None or (r[3], r[0]) > (best[3], best[0]):
            want[(r[1], r[2])] = r
    assert got == {k: v[0] for k, v in want.items()}


def test_degrees_with_a_hub_target_and_a_huge_source(spark):
    pairs = [("hub-src", f"t{i % 50}") for i in range(400)] + [(f"s{i}", "hub") for i in range(300)]
    pairs += [("s1", "hub")] * 5
    df = spark.createDataFrame(pairs, "src string, dst string").repartition(7)
    got = {r.node: (r.in_degree, r.in_links_from) for r in E.in_degrees(df).collect()}
    assert got["hub"] == (305, 300)
    assert got["t0"] == (8, 1)
    sinks = {r.node for r in E.sink_nodes(df).collect()}
    assert "hub" in sinks and "hub-src" not in sinks


def test_edge_votes_of_a_heavy_source(spark):
    pairs = [("hub", f"t{i % 40}") for i in range(120)] + [("a", "b"), ("a", "c"), ("b", "a"), ("x", "x")]
    df = spark.createDataFrame([(i, s, d) for i, (s, d) in enumerate(pairs)], "line_no long, src string, dst string")
    votes = {r.line_no: (r.node, r.vote) for r in R.edge_votes(df).collect()}
    assert len(votes) == len(pairs) - 1
    assert votes[0] == ("t0", pytest.approx(1 / 120)) and votes[120] == ("b", 0.5)


def test_ranks_do_not_depend_on_salts_and_buckets(spark, monkeypatch):
    """Many heavy sources, and more buckets than the session has shuffle partitions."""
    pairs = [(f"hub{i % 9}", f"t{i % 31}") for i in range(300)] + [("a", "b"), ("a", "c"), ("b", "a"), ("t1", "hub0")]
    edges = spark.createDataFrame(pairs, "src string, dst string")
    want = {r.node: r.rank for r in R.damped_rank(edges, 3).collect()}
    monkeypatch.setattr(R, "NODES_PER_BUCKET", 3)
    buckets = R.partitions_for(edges, edges.select("dst").distinct(), None)
    assert buckets > int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert {r.node: r.rank for r in R.damped_rank(edges, 3, split=1).collect()} == pytest.approx(want, rel=1e-12)


@pytest.mark.parametrize("reuse", ["true", "false"])
def test_out_of_order_versions_do_not_depend_on_the_plan(spark, reuse):
    """300,000 made-up versions, half of them of one object, cached and with shuffles reused or not."""
    ids = spark.range(300_000).select(
        F.col("id").cast("string").alias("version_id"), F.lit(0).alias("shard"),
        F.when(F.col("id") % 2 == 0, "links/hot").otherwise(F.concat(F.lit("links/"), F.col("id") % 997)).alias("key"),
        F.timestamp_seconds(F.lit(1_772_000_000) + F.col("id") * 7919 % 2_000_000).alias("last_modified"),
        F.timestamp_seconds(F.lit(1_772_000_000) + F.col("id") * 7919 % 2_000_000 + F.col("id") * 31 % 5000).alias("ingested_at"),
        F.lit(False).alias("deleted"),
    ).cache()
    newest, want = {}, 0
    for r in sorted(ids.select("key", F.unix_seconds("last_modified").alias("m"), F.unix_seconds("ingested_at").alias("i")).collect(), key=lambda r: (-r.m, -r.i)):
        same, before = newest.get(r.key, (None, None)), None
        if same[0] is not None:
            before = same[0][1] if same[0][0] == r.m else min(same[0][1], same[0][2])
        want += before is not None and r.i > before
        if same[0] is None:
            newest[r.key] = ((r.m, float("inf"), r.i), None)
        elif same[0][0] == r.m:
            newest[r.key] = ((r.m, same[0][1], min(same[0][2], r.i)), None)
        else:
            newest[r.key] = ((r.m, before, r.i), None)
    was = spark.conf.get("spark.sql.exchange.reuse")
    spark.conf.set("spark.sql.exchange.reuse", reuse)
    try:
        assert C.out_of_order_versions(ids).count() == want > 1000
    finally:
        spark.conf.set("spark.sql.exchange.reuse", was)
        ids.unpersist()


def test_links_are_not_shuffled_to_meet_their_groups(spark):
    edges = spark.createDataFrame([("a1", "b1"), ("a2", "b1"), ("b1", "a1"), ("b1", "c1")], "src string, dst string")
    graph = R.build_graph(edges)
    groups = graph.names.select("id", F.substring("name", 1, 1).alias("group"))
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        passed = R.passed_on(graph, graph.initial_ranks(), groups, 0.5)
        plan = passed._jdf.queryExecution().executedPlan().toString()
        shuffled = [line for line in plan.splitlines() if "Exchange hashpartitioning" in line]
        found = sorted((r["from_group"], r["mult"], r["passed"]) for r in passed.collect())
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
        graph.release()
    # Ranks and groups meet by source, then both go to the links.
    assert len(shuffled) == 3, plan
    assert found == [("a", 1, 0.5), ("a", 1, 0.5), ("b", 1, 0.25), ("b", 1, 0.25)]
