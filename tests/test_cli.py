"""The command-line jobs: argument checks in-process, one full run in a child process."""

from __future__ import annotations

import os
import subprocess
import sys
from pathlib import Path

import pytest

from crawlrank.__main__ import main

ROOT = Path(__file__).resolve().parents[1]


@pytest.mark.parametrize(
    "argv",
    [
        ["page-rank"],
        ["page-rank", "in-only"],
        ["page-rank", "in", "out", "x"],
        ["page-rank", "in", "out", "15", "1.5"],
        ["export-edges", "out"],
        ["unknown-job", "a", "b"],
        ["listing-edges", "dataset-only"],
    ],
)
def test_bad_arguments_exit_with_usage_error(argv):
    with pytest.raises(SystemExit) as exit_info:
        main(argv)
    assert exit_info.value.code == 2


def test_page_rank_from_the_command_line(scratch):
    src = Path(scratch) / "in"
    src.mkdir()
    (src / "part-0.txt").write_text("A B\nA C\nB A\nC A\n", encoding="utf-8")
    out = Path(scratch) / "out"
    env = dict(os.environ)
    env["PYTHONPATH"] = os.pathsep.join([str(ROOT), env.get("PYTHONPATH", "")])
    env["PYSPARK_SUBMIT_ARGS"] = (
        f"--master local[2] --conf spark.ui.enabled=false "
        f"--conf spark.checkpoint.dir={scratch}/checkpoints pyspark-shell"
    )
    done = subprocess.run([sys.executable, "-m", "crawlrank", "page-rank", str(src), str(out), "2", "0.5"],
                          env=env, capture_output=True, text=True, timeout=600)
    assert done.returncode == 0, done.stderr[-2000:]
    lines = sorted(line for part in out.glob("part-*") for line in part.read_text().splitlines())
    assert lines == ["A 1.25", "B 0.875", "C 0.875"]


def test_listing_edges_from_the_command_line(spark, scratch, data_dir):
    out = Path(scratch) / "edges"
    env = dict(os.environ)
    env["PYTHONPATH"] = os.pathsep.join([str(ROOT), env.get("PYTHONPATH", "")])
    env["PYSPARK_SUBMIT_ARGS"] = (
        f"--master local[2] --conf spark.ui.enabled=false "
        f"--conf spark.checkpoint.dir={scratch}/checkpoints pyspark-shell"
    )
    done = subprocess.run([sys.executable, "-m", "crawlrank", "listing-edges", str(data_dir / "sf0.001"),
                           str(out), "--sharded"], env=env, capture_output=True, text=True, timeout=600)
    assert done.returncode == 0, done.stderr[-2000:]
    from crawlrank.plans.crawl import crawl_edges

    expected = crawl_edges(spark, str(data_dir / "sf0.001"))
    shards = {f"shard={r.shard}" for r in expected.select("shard").distinct().collect()}
    assert {p.name for p in out.iterdir() if p.name.startswith("shard=")} == shards
    written = sum(len(f.read_text(encoding="utf-8").splitlines()) for f in out.glob("shard=*/part-*"))
    assert written == expected.count()
