"""Command-line jobs, for ``spark-submit`` or ``python -m crawlrank``.

    crawlrank page-rank  INPUT[,INPUT...] OUTPUT [ITERATIONS] [ALPHA]
    crawlrank host-graph INPUT[,INPUT...] OUTPUT
    crawlrank host-rank  INPUT[,INPUT...] OUTPUT [ITERATIONS] [ALPHA]
    crawlrank export-edges  OUTPUT ROOT [ROOT...]      (all shards into one edge folder)
    crawlrank export-shards OUTPUT ROOT [ROOT...]      (one edge folder per shard)
    crawlrank listing-edges DATASET OUTPUT [--sharded] (edges of current link files
                                                        in a dataset's store listing)

Inputs are edge text files, folders or globs; roots are one folder per shard
(the shard number is the root's position). Outputs must not exist yet. Missing
or malformed arguments print the usage and exit with status 2.
"""

from __future__ import annotations

import argparse
import sys

from crawlrank.operators.rank import DEFAULT_ALPHA, DEFAULT_ITERATIONS


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="crawlrank", description="Link analysis jobs on Spark.")
    jobs = parser.add_subparsers(dest="job", required=True)
    for name, ranked in (("page-rank", True), ("host-graph", False), ("host-rank", True)):
        job = jobs.add_parser(name)
        job.add_argument("inputs", help="comma-separated edge text files, folders or globs")
        job.add_argument("output", help="output folder (must not exist)")
        if ranked:
            job.add_argument("iterations", nargs="?", type=int, default=DEFAULT_ITERATIONS)
            job.add_argument("alpha", nargs="?", type=float, default=DEFAULT_ALPHA)
    for name in ("export-edges", "export-shards"):
        job = jobs.add_parser(name)
        job.add_argument("output", help="output folder (must not exist)")
        job.add_argument("roots", nargs="+", help="one root folder per shard, in shard order")
        job.add_argument("--skip-unreadable", action="store_true",
                         help="skip corrupt or vanished files instead of failing")
    job = jobs.add_parser("listing-edges")
    job.add_argument("dataset", help="folder holding the crawl_objects table")
    job.add_argument("output", help="output folder (must not exist)")
    job.add_argument("--sharded", action="store_true", help="one edge folder per shard")
    return parser


def main(argv: list[str] | None = None) -> int:
    parser = _parser()
    args = parser.parse_args(argv)
    if getattr(args, "alpha", None) is not None and not 0.0 <= args.alpha <= 1.0:
        parser.error("alpha must lie in [0, 1]")

    from pyspark.sql import SparkSession

    from crawlrank.plans import jobs

    spark = SparkSession.builder.appName(f"crawlrank {args.job}").getOrCreate()
    try:
        if args.job in ("page-rank", "host-graph", "host-rank"):
            inputs = [p for p in args.inputs.split(",") if p]
            if args.job == "page-rank":
                jobs.page_rank_job(spark, inputs, args.output, args.iterations, args.alpha)
            elif args.job == "host-graph":
                jobs.host_graph_job(spark, inputs, args.output)
            else:
                jobs.host_rank_job(spark, inputs, args.output, args.iterations, args.alpha)
        elif args.job == "listing-edges":
            from crawlrank.plans.crawl import crawl_edges
            from crawlrank.sources import textio

            edges = crawl_edges(spark, args.dataset)
            if args.sharded:
                textio.write_sharded_edges(edges.select("shard", "src", "dst"), args.output)
            else:
                textio.write_edges(edges.select("src", "dst"), args.output)
        else:
            export = jobs.merged_edge_export if args.job == "export-edges" else jobs.sharded_edge_export
            export(spark, args.roots, args.output,
                   ignore_corrupt=args.skip_unreadable, ignore_missing=args.skip_unreadable)
    finally:
        spark.stop()
    return 0


if __name__ == "__main__":
    sys.exit(main())
