"""Ranks brought up to date from changes equal those of the new graph alone."""

from __future__ import annotations

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from crawlrank.operators.rank_updates import first_ranks, update_ranks
from crawlrank.plans import crawl, scores


def solve(edges):
    edges = [e for e in edges if e[0] != e[1]]
    out = Counter(s for s, _ in edges)
    ranks = dict.fromkeys([n for e in edges for n in e], 1.0)
    for _ in range(200):
        votes = Counter()
        for s, d in edges:
            votes[d] += ranks[s] / out[s]
        ranks = {n: 0.15 + 0.85 * votes[n] for n in ranks}
    return ranks


def same_ranks(rows, expected, column="rank"):
    found = {r["node"]: r[column] for r in rows if r[column] is not None}
    assert found.keys() == expected.keys()
    for node, rank in expected.items():
        assert found[node] == pytest.approx(rank, rel=1e-4), node


def test_updates_equal_a_full_run(spark):
    pick = random.Random(3)
    link = lambda: (f"p{pick.randrange(30)}", f"p{pick.randrange(30)}")
    old = [link() for _ in range(90)] + [("gone", "p1"), ("p2", "gone"), ("", "p3"), ("a", "b"), ("b", "a")]
    # Links added, removed and repeated, a new page, one that vanishes and one that loses all its links.
    new = [e for e in old if "gone" not in e and e[0] != "p4"][10:] + [("new", "p5"), ("p6", "new"), ("a", "b"), ("a", "p7")]
    frame = lambda edges: spark.createDataFrame(edges, "src string, dst string")
    before = first_ranks(frame(old))
    same_ranks(before.collect(), solve(old))
    # Sources are split into several buckets, as those with very many links are.
    same_ranks(update_ranks(before, frame(old), frame(new), split=2).collect(), solve(new))
    same_ranks(update_ranks(before, frame(old), frame(old)).collect(), solve(old))
    assert update_ranks(before, frame(old), frame([])).count() == 0


def test_ranks_of_the_crawl_after_a_week(spark, data_dir):
    base = str(data_dir / "sf0.001")
    rows = scores.rank_after_changes(spark, base).collect()
    objects = crawl.objects(spark, base)
    early = objects.where(F.col("ingested_at") < F.lit("2026-04-24T00:00:00Z").cast("timestamp"))
    for listing, column in ((early, "old_rank"), (objects, "rank")):
        edges = [(r["src"], r["dst"]) for r in crawl.C.extract_edges(crawl.C.link_files(listing)).collect()]
        same_ranks(rows, solve(edges), column)
