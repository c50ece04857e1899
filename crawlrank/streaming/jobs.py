"""Streaming jobs that keep crawl tables up to date as new rows land.

Each job reads a landing folder as a stream (Parquet listing rows, or edge
text files), processes every micro-batch with ``foreachBatch`` and keeps its
progress in a checkpoint folder. A micro-batch is merged into a maintained
table (``maintained.ListingTables`` or ``maintained.PairCounts``) as one new
version holding only its changes, under its batch id; a batch that is replayed
after a stop finds its id in the commit log and is skipped, so a restart
neither loses nor double-counts rows.

Inside a micro-batch all work is ordinary DataFrame work: the batch is folded
per object (or per edge pair) with map-side aggregation before it meets the
stored table, so an object rewritten many times in one batch costs one row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from crawlrank.operators import crawl as C
from crawlrank.sources.tables import CRAWL_OBJECTS
from crawlrank.streaming.maintained import ListingTables, PairCounts


def _listing_stream(spark: SparkSession, source: str, files_per_batch: int | None) -> DataFrame:
    reader = spark.readStream.schema(CRAWL_OBJECTS)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source)


def _start(stream: DataFrame, apply, checkpoint: str, name: str) -> StreamingQuery:
    return (
        stream.writeStream.queryName(name)
        .foreachBatch(apply)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def _merge_listing(tables: ListingTables, prefix: str):
    def apply(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            if not batch.isEmpty():
                tables.merge(batch, f"{prefix}-{batch_id}")
        finally:
            batch.unpersist()

    return apply


def start_edge_extraction(spark: SparkSession, source: str, table_path: str, checkpoint: str, *,
                          files_per_batch: int | None = None) -> StreamingQuery:
    """Keep the extracted edges of current link files up to date from a listing stream.

    Processes what has landed in ``source`` (``availableNow``) and stops; run
    it again to pick up later files. Read the result with
    ``ListingTables(spark, table_path).edges()``.
    """
    tables = ListingTables(spark, table_path)
    return _start(_listing_stream(spark, source, files_per_batch), _merge_listing(tables, "edges"),
                  checkpoint, "edge_extraction")


def start_census(spark: SparkSession, source: str, table_path: str, checkpoint: str, *,
                 files_per_batch: int | None = None) -> StreamingQuery:
    """Keep the heads of all objects up to date from a listing stream; see ``census_of``."""
    tables = ListingTables(spark, table_path, with_edges=False)
    return _start(_listing_stream(spark, source, files_per_batch), _merge_listing(tables, "heads"),
                  checkpoint, "crawl_census")


def census_of(spark: SparkSession, table_path: str, shards: DataFrame) -> DataFrame:
    """Per-shard document and other counts over the current objects kept by ``start_census``."""
    current = ListingTables(spark, table_path, with_edges=False).current_objects()
    is_doc = F.col("key").startswith(C.DOCS_PREFIX)
    counts = current.groupBy("shard").agg(
        F.count_if(is_doc).alias("n_docs"), F.count_if(~is_doc).alias("n_other")
    )
    return C.per_shard(shards, counts, ["n_docs", "n_other"])


def start_in_degrees(spark: SparkSession, source: str, table_path: str, checkpoint: str, *,
                     files_per_batch: int | None = None) -> StreamingQuery:
    """Keep per-pair link counts up to date from a stream of edge text files."""
    counts = PairCounts(spark, table_path)
    reader = spark.readStream.format("text")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    lines = reader.load(source)

    def apply(batch: DataFrame, batch_id: int) -> None:
        if not batch.isEmpty():
            counts.add(batch, f"pairs-{batch_id}")

    return _start(lines, apply, checkpoint, "in_degrees")


def in_degrees_of(spark: SparkSession, table_path: str) -> DataFrame:
    """``node, in_degree, in_links_from`` over the pair counts kept by ``start_in_degrees``."""
    return PairCounts(spark, table_path).in_degrees()
