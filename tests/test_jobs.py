"""File jobs, text round trips, the file-based store, maintained tables, streams."""

from __future__ import annotations

import datetime as dt
import os

from pathlib import Path

import pytest

from conftest import rows_of, same_bag
from crawlrank.operators import crawl as C
from crawlrank.operators import rank as R
from crawlrank.plans import maintenance
from crawlrank.plans import ranks
from crawlrank.sources import  textio
from crawlrank.streaming import jobs as streams
from crawlrank.streaming.maintained import ListingTables
from test_golden import listing_df


def write_text(path, lines):
    os.makedirs(path, exist_ok=True)
    with open(os.path.join(path, "part-0.txt"), "w", encoding="utf-8") as f:
        f.write("".join(line + "\n" for line in lines))


def test_edge_text_round_trip_keeps_empty_names_and_tabs(spark, scratch):
    edges = spark.createDataFrame([("", "a"), ("x\ty", "a"), ("x", ""), ("", ""), ("u", "v"), ("u", "v")],
                                  "src string, dst string")
    textio.write_edges(edges, f"{scratch}/e")
    back = textio.read_edges(spark, f"{scratch}/e")
    ok, why = same_bag(rows_of(back.collect()), rows_of(edges.collect()))
    assert ok, why


def test_rank_text_round_trip_is_exact(spark, scratch):
    ranks = spark.createDataFrame([("a b", 0.15000000000000002), ("", 1.0E-4), ("n", 1.2345678E7)],
                                  "node string, rank double")
    textio.write_ranks(ranks, f"{scratch}/r")
    back = sorted((r.node, r.rank) for r in textio.read_ranks(spark, f"{scratch}/r").collect())
    assert back == sorted((r.node, r.rank) for r in ranks.collect())


def two_phase_listing(spark):
    """Made-up listing rows: versions, a delete marker and a late older version."""
    t = [dt.datetime(2026, 3, 20), dt.datetime(2026, 3, 25), dt.datetime(2026, 4, 2), dt.datetime(2026, 4, 5)]
    rows = [
        ("a1", 0, "links/a", t[0], 3, False, t[0], None, "u\nv"),
        ("b1", 0, "links/b", t[0], 3, False, t[0], None, "w\nx"),
        ("c1", 1, "docs/c", t[1], 1, False, t[1], None, "z"),
        ("a2", 0, "links/a", t[2], 5, False, t[2], None, "u\ny\nz"),
        ("a2", 0, "links/a", t[2], 5, False, t[2], None, "u\ny\nz"),
        ("b2", 0, "links/b", t[2], None, True, t[2], None, None),
        ("a0", 0, "links/a", t[1], 3, False, t[3], None, "u\nold"),
        ("d1", 1, "links/d", t[3], 3, False, t[3], None, "p\nq"),
    ]
    return listing_df(spark, rows)


def test_edge_table_merge_equals_full_extraction_and_is_idempotent(spark, scratch):
    rows = two_phase_listing(spark)
    early, late = maintenance.split_at(rows, maintenance.MERGE_CUTOFF)
    tables = ListingTables(spark, f"{scratch}/edges")
    tables.build(early)
    tables.merge(late, "b1")
    assert tables.merge(late, "b1") is None
    tables.merge(late, "b1-again")
    got = rows_of(tables.edges().collect())
    want = rows_of(C.extract_edges(C.link_files(rows)).collect())
    assert sorted(got) == sorted(want)


def test_object_table_merge_equals_current_objects(spark, scratch):
    rows = two_phase_listing(spark)
    early, late = maintenance.split_at(rows, maintenance.MERGE_CUTOFF)
    tables = ListingTables(spark, f"{scratch}/objects", with_edges=False)
    tables.build(early)
    tables.merge(late, "b1")
    tables.merge(early, "replayed-old-rows")
    got = rows_of(tables.current_objects().collect())
    want = rows_of(C.current_objects(rows).collect())
    assert sorted(got) == sorted(want)


def test_edge_stream_resumes_after_stop(spark, scratch):
    rows = two_phase_listing(spark)
    landing, table, ckpt = f"{scratch}/landing", f"{scratch}/table", f"{scratch}/ckpt"
    early, late = maintenance.split_at(rows, maintenance.MERGE_CUTOFF)
    early.coalesce(1).write.parquet(landing, mode="append")
    streams.start_edge_extraction(spark, landing, table, ckpt, files_per_batch=1).awaitTermination()
    late.coalesce(1).write.parquet(landing, mode="append")
    streams.start_edge_extraction(spark, landing, table, ckpt, files_per_batch=1).awaitTermination()
    streams.start_edge_extraction(spark, landing, table, ckpt, files_per_batch=1).awaitTermination()
    got = rows_of(ListingTables(spark, table).edges().collect())
    want = rows_of(C.extract_edges(C.link_files(rows)).collect())
    assert sorted(got) == sorted(want)


def test_merges_one_row_at_a_time_with_compaction(spark, scratch):
    """Every listing row merged as its own batch, compacting every third version."""
    rows = two_phase_listing(spark).collect()
    tables = ListingTables(spark, f"{scratch}/one-by-one", compact_every=3)
    for i, row in enumerate(rows):
        tables.merge(listing_df(spark, [tuple(row)]), f"row-{i}")
    whole = two_phase_listing(spark)
    got = rows_of(tables.edges().collect())
    want = rows_of(C.extract_edges(C.link_files(whole)).collect())
    assert sorted(got) == sorted(want)
    assert sorted(rows_of(tables.current_objects().collect())) == sorted(rows_of(C.current_objects(whole).collect()))


def test_in_degree_stream_counts_each_line_once(spark, scratch):
    landing, table, ckpt = f"{scratch}/landing", f"{scratch}/table", f"{scratch}/ckpt"
    write_text(f"{landing}", ["A B", "C B", "A B", "B B"])
    streams.start_in_degrees(spark, landing, table, ckpt).awaitTermination()
    with open(f"{landing}/part-1.txt", "w", encoding="utf-8") as f:
        f.write("D B\nB A\n")
    streams.start_in_degrees(spark, landing, table, ckpt).awaitTermination()
    streams.start_in_degrees(spark, landing, table, ckpt).awaitTermination()
    got = {r.node: (r.in_degree, r.in_links_from) for r in streams.in_degrees_of(spark, table).collect()}
    assert got == {"B": (4, 3), "A": (1, 1)}


def test_resumable_rank_equals_uninterrupted(spark, scratch):
    edges = spark.createDataFrame([(p[0], p[1]) for p in "AB AC BA CA CD DD".split()], "src string, dst string")
    state = f"{scratch}/state"
    ranks, k = R.resumable_rank(edges, state, 15, max_new_iterations=4)
    assert ranks is None and k == 4
    ranks, k = R.resumable_rank(edges, state, 15, max_new_iterations=0)
    assert ranks is None and k == 4
    ranks, k = R.resumable_rank(edges, state, 15)
    assert k == 15
    want = {r.node: r.rank for r in R.damped_rank(edges, 15).collect()}
    assert {r.node: r.rank for r in ranks.collect()} == pytest.approx(want, rel=1e-12)


@pytest.mark.parametrize("stopped", ["_log_progress", "write_ranks", "publish"])
def test_restart_after_a_stop_at_any_write(spark, scratch, monkeypatch, stopped):
    edges = spark.createDataFrame([(p[0], p[1]) for p in "AB AC BA CA CD DD".split()], "src string, dst string")
    job = lambda: ranks.resumable_page_rank_job(spark, edges, f"{scratch}/state", f"{scratch}/out", 3)
    owner = {"_log_progress": R, "write_ranks": ranks.textio, "publish": ranks}[stopped]

    def stop(*_args, **_kw):
        raise KeyboardInterrupt

    with monkeypatch.context() as m:
        m.setattr(owner, stopped, stop)
        with pytest.raises(KeyboardInterrupt):
            job()
    assert not os.path.exists(f"{scratch}/out")
    job()
    job()
    want = {r.node: r.rank for r in R.damped_rank(edges, 3).collect()}
    assert {r.node: r.rank for r in ranks.textio.read_ranks(spark, f"{scratch}/out").collect()} == pytest.approx(want)


def test_a_foreign_output_folder_is_not_touched(spark, scratch):
    edges = spark.createDataFrame([("A", "B")], "src string, dst string")
    write_text(f"{scratch}/out", ["mine"])
    with pytest.raises(FileExistsError):
        ranks.resumable_page_rank_job(spark, edges, f"{scratch}/state", f"{scratch}/out", 1)
