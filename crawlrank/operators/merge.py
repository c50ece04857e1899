"""Merging new listing rows into maintained tables.

Two maintained tables follow the store listing:

* heads - the newest version seen of every object, ``shard, key,
  last_modified, version_id, deleted, size_bytes``. Delete markers stay in
  the heads as tombstones, so an older version arriving late never brings a
  deleted object back.
* edges - ``shard, key, line, src, dst`` of every current link file.

A merge takes a batch of listing rows, keeps each object's newest row in the
batch, and replaces an object's head (and edges) only when that row is newer
than the head by ``(last_modified, version_id)``. Merging the same batch
twice therefore changes nothing, and the result never depends on the order
in which batches arrive. Every step is a grouping or a join on ``(shard,
key)``: batch rows fold map-side, and an object heavy with versions costs one
row.

Stored tables keep only the changes of each merge, as numbered versions
(column ``v``); ``resolve_heads`` and ``resolve_edges`` read the current state
back from a run of versions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crawlrank.operators.crawl import LINKS_PREFIX, current_versions, extract_edges

HEAD_COLUMNS = ["shard", "key", "last_modified", "version_id", "deleted", "size_bytes"]
EDGE_COLUMNS = ["shard", "key", "line", "src", "dst"]


def heads_of(rows: DataFrame) -> DataFrame:
    """The newest row of each object in ``rows`` as a head (tombstones kept)."""
    return current_versions(rows, "size_bytes", include_deleted=True).select(*HEAD_COLUMNS)


def live(heads: DataFrame) -> DataFrame:
    """Current objects from heads: ``shard, key, version_id, last_modified, size_bytes``."""
    return heads.where(~F.col("deleted")).select(
        "shard", "key", "version_id", "last_modified", "size_bytes"
    )


def changed_objects(heads: DataFrame, batch: DataFrame) -> DataFrame:
    """Objects whose newest batch row is newer than their head, with that row's content."""
    newest = current_versions(batch, "size_bytes", "content", include_deleted=True)
    old = heads.select(
        "shard", "key",
        F.struct("last_modified", "version_id").alias("head_order"),
    )
    return (
        newest.join(old, ["shard", "key"], "left")
        .where(
            F.col("head_order").isNull()
            | (F.struct("last_modified", "version_id") > F.col("head_order"))
        )
        .drop("head_order")
    )


def resolve_heads(rows: DataFrame) -> DataFrame:
    """Current heads from head rows of several versions: the newest row per object, with ``v``."""
    fields = ["last_modified", "version_id", "deleted", "size_bytes", "v"]
    latest = rows.groupBy("shard", "key").agg(F.max(F.struct(*fields)).alias("h"))
    return latest.select("shard", "key", *[F.col("h")[f].alias(f) for f in fields])


def resolve_edges(rows: DataFrame, heads: DataFrame) -> DataFrame:
    """Current edges: edge rows written by the version that holds each object's head."""
    return rows.join(heads.select("shard", "key", "v"), ["shard", "key", "v"], "left_semi").select(
        *EDGE_COLUMNS)


def changed_edges(changed: DataFrame) -> DataFrame:
    """Edges of the new versions of changed objects (none for deleted ones)."""
    files = changed.where(~F.col("deleted") & F.col("key").startswith(LINKS_PREFIX)).select(
        "shard", "key", "content"
    )
    return extract_edges(files).select(*EDGE_COLUMNS)
