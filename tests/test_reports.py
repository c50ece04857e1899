"""Reports over small made-up listings, rank runs and graphs, with results worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest

from crawlrank.operators import crawl as C
from crawlrank.operators import edges as E
from crawlrank.operators import published as P
from crawlrank.operators import rank as R

DAY = dt.datetime(2026, 3, 1)


def listing(spark, rows):
    """Rows of ``(version, key, size, deleted, hours until ingested, content)`` in shard 0."""
    schema = ("version_id string, shard int, key string, last_modified timestamp, size_bytes long, "
              "deleted boolean, ingested_at timestamp, etag string, content string")
    return spark.createDataFrame(
        [(v, 0, key, DAY, size, gone, DAY + dt.timedelta(hours=late), None, text)
         for v, key, size, gone, late, text in rows], schema)


def by(column, df):
    """The rows as dictionaries without ``column``, by its value."""
    rows = [r.asDict() for r in df.collect()]
    return {r.pop(column): r for r in rows}


@pytest.fixture()
def shards(spark):
    return spark.createDataFrame([(0,), (1,)], "shard int")


@pytest.fixture()
def objects(spark):
    return listing(spark, [
        ("a", "docs/p", 1, False, 0, "x"),
        ("a", "docs/p", 1, False, 0, "x"),  # listed twice
        ("b", "links/p", 4, False, 25, "u\nv"),  # late, and three bytes long
        ("c", "docs/q", None, True, 24, None),  # deleted; a whole day is not late
        ("d", "links/q", 2, False, 0, "é"),  # two bytes in UTF-8
        ("e", "links/r", None, False, 0, None),  # content missing
        ("f", "docs/s", 1, False, 0, "x"),
    ])


def test_listing_validation(objects, shards):
    got = by("shard", C.listing_validation(objects, shards))
    assert got[0] == {"n_rows": 7, "n_repeated": 1, "n_versions": 6, "n_delete_markers": 1, "n_late": 1,
                      "n_size_mismatch": 2}
    assert set(got[1].values()) == {0}


def test_docs_links_coverage(objects, shards):
    got = by("shard", C.docs_links_coverage(objects, shards))
    assert got == {0: {"n_both": 1, "n_docs_only": 1, "n_links_only": 2},
                   1: {"n_both": 0, "n_docs_only": 0, "n_links_only": 0}}


def test_link_file_stats(spark, shards):
    files = [("links/a", "u\nv\n u \n"), ("links/b", "u\n"), ("links/c", ""), ("links/d", " \nv"), ("docs/e", "u\nv")]
    objects = listing(spark, [(key, key, len(text), False, 0, text) for key, text in files])
    got = by("shard", C.link_file_stats(C.link_files(objects), shards))
    assert got[0] == {"n_link_files": 4, "n_rejected": 2, "n_header_only": 1, "n_edges": 2, "n_self_links": 1}
    assert set(got[1].values()) == {0}


@pytest.fixture()
def runs(spark):
    return spark.createDataFrame([
        ("2025-12-01", "f", 1, "b 9.0"),
        ("2026-01-01", "f", 1, "a 1.0"),
        ("2026-01-01", "f", 2, "b 2.0"),
        ("2026-02-01", "f", 1, "a 3.0"),
        ("2026-02-01", "f", 2, "a 1.5"),  # the later line counts
        ("2026-02-01", "g", 1, "c 0.5"),
        ("2026-02-01", "g", 2, "bad"),
        ("2026-02-01", "g", 3, "c 7.0\r"),  # no number
    ], "run_date string, file_name string, line_no long, value string")


def test_rank_run_summary(runs):
    names = ("n_lines", "n_bad", "n_nodes", "n_repeated_nodes", "total_rank", "max_rank")
    got = by("run_date", P.run_summary(runs))
    assert {day: tuple(r[n] for n in names) for day, r in got.items()} == {
        "2025-12-01": (1, 0, 1, 0, 9.0, 9.0),
        "2026-01-01": (2, 0, 2, 0, 3.0, 2.0),
        "2026-02-01": (5, 2, 2, 1, 2.0, 1.5),
    }


def test_rank_run_changes(runs):
    assert by("node", P.run_changes(runs)) == {
        "a": {"prev_rank": 1.0, "rank": 1.5, "change": 0.5},
        "b": {"prev_rank": 2.0, "rank": None, "change": None},
        "c": {"prev_rank": None, "rank": 0.5, "change": None},
    }


def edges_of(spark, text):
    return spark.createDataFrame([(p[0], p[1]) for p in text.split()], "src string, dst string")


def test_graph_summary(spark):
    assert E.graph_summary(edges_of(spark, "AB AB BC CC DA")).first().asDict() == {
        "n_lines": 5, "n_self_loops": 1, "n_edges": 4, "n_pairs": 3,
        "n_sources": 3, "n_sinks": 1, "n_source_only": 1, "n_nodes": 4,
    }


def test_rank_traces(spark):
    edges = edges_of(spark, "AB")  # ranks: A 1; A 0.15, B 1; A 0.15, B 0.2775
    mass = by("iteration", R.mass_trace(edges, 2))
    assert mass[1] == pytest.approx({"n_nodes": 2, "total_rank": 1.15, "lost_rank": 0.0})
    assert mass[2] == pytest.approx({"n_nodes": 2, "total_rank": 0.4275, "lost_rank": 0.85})
    change = by("iteration", R.convergence_trace(edges, 2))
    assert change[1] == pytest.approx({"l1_change": 1.85, "max_change": 1.0})
    assert change[2] == pytest.approx({"l1_change": 0.7225, "max_change": 0.7225})
