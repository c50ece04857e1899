"""Maintained tables: build from the listing up to a cut-off, then merge later rows.

The cut-off splits the listing by ``ingested_at``: rows before it build the
table, the rest arrive as a batch to merge. A merge writes only the changed
objects' heads and edges (see ``streaming.maintained``). After the merge the
tables equal what a full recomputation over the whole listing gives.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crawlrank.plans.crawl import CURRENT_OBJECTS_SQL, EXTRACT_EDGES_SQL
from crawlrank.session import scratch_path
from crawlrank.sources import tables
from crawlrank.streaming.maintained import ListingTables

# The first merge batch starts at this ingest time.
MERGE_CUTOFF = datetime(2026, 4, 1, tzinfo=timezone.utc)


def _micros(ts: datetime) -> int:
    return int(ts.timestamp() * 1_000_000)


def split_at(rows: DataFrame, cutoff: datetime) -> tuple[DataFrame, DataFrame]:
    """Rows ingested before ``cutoff`` and the rest (time-zone independent)."""
    before = F.unix_micros("ingested_at") < F.lit(_micros(cutoff))
    return rows.where(before), rows.where(~before)


def edge_table_upsert(spark: SparkSession, base: str) -> DataFrame:
    """Build the edge table from rows before the cut-off, merge the rest, merge it again.

    The second merge runs under a new batch id, so it exercises the merge
    itself rather than the commit log: it must change nothing.
    """
    maintained = ListingTables(spark, scratch_path(spark, "edge-table"))
    early, late = split_at(tables.crawl_objects(spark, base), MERGE_CUTOFF)
    maintained.build(early)
    maintained.merge(late, "after-cutoff")
    maintained.merge(late, "after-cutoff-again")
    return maintained.edges()


EDGE_TABLE_UPSERT_SQL = EXTRACT_EDGES_SQL


def current_object_upsert(spark: SparkSession, base: str) -> DataFrame:
    """Build the current-objects table from rows before the cut-off, then merge the rest twice."""
    maintained = ListingTables(spark, scratch_path(spark, "object-table"), with_edges=False)
    early, late = split_at(tables.crawl_objects(spark, base), MERGE_CUTOFF)
    maintained.build(early)
    maintained.merge(late, "after-cutoff")
    maintained.merge(late, "after-cutoff-again")
    return maintained.current_objects()


CURRENT_OBJECT_UPSERT_SQL = CURRENT_OBJECTS_SQL
