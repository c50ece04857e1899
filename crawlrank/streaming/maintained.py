"""Tables kept up to date from the store listing, stored as versioned changes.

``ListingTables`` holds the heads of all objects and the edges of current link
files (see ``operators.merge``); ``PairCounts`` holds link counts per
``(dst, src)`` pair. Both write each merge as one new version holding only the
changes, and fold the versions back on read; every ``compact_every`` versions
they write the whole state as a new base.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crawlrank.operators import crawl as C
from crawlrank.operators import merge as M
from crawlrank.operators.edges import drop_self_loops, parse_edge_lines
from crawlrank.streaming.snapshots import SnapshotTable

COMPACT_EVERY = 16


@dataclass(frozen=True)
class ListingTables:
    """Heads and edges of a store listing kept at ``path``.

    With ``with_edges=False`` only the heads are kept (for counts of objects).
    """

    spark: SparkSession
    path: str
    compact_every: int = COMPACT_EVERY
    with_edges: bool = True

    @property
    def table(self) -> SnapshotTable:
        return SnapshotTable(self.spark, self.path)

    def exists(self) -> bool:
        return self.table.state()[0] is not None

    def heads(self) -> DataFrame:
        """Current heads (tombstones included), with the version ``v`` holding each."""
        return M.resolve_heads(self.table.read("heads"))

    def edges(self) -> DataFrame:
        """``shard, key, line, src, dst`` of every current link file.

        The heads are checkpointed first, so the semi-join of edge rows with them
        has a plain shuffle on both sides and the adaptive skew-join split can
        spread one huge link file's edges over many tasks.
        """
        heads = self.heads().checkpoint(eager=True)
        return M.resolve_edges(self.table.read("edges"), heads)

    def current_objects(self) -> DataFrame:
        return M.live(self.heads())

    def build(self, rows: DataFrame, batch: str = "initial") -> int:
        """Write the whole state for ``rows`` as a base version."""
        parts = {"heads": M.heads_of(rows)}
        if self.with_edges:
            parts["edges"] = C.extract_edges(C.link_files(rows)).select(*M.EDGE_COLUMNS)
        return self.table.commit(batch, parts, base=True)

    def merge(self, rows: DataFrame, batch: str) -> int | None:
        """Merge listing rows as a version of changes; a batch id already logged is skipped."""
        table = self.table
        status = table.status(batch)
        if status.latest is None:
            return self.build(rows, batch)
        if status.seen:
            return None
        heads = M.resolve_heads(table.read("heads", status))
        changed = M.changed_objects(heads, rows).persist()
        try:
            parts = {"heads": changed.select(*M.HEAD_COLUMNS)}
            if self.with_edges:
                parts["edges"] = M.changed_edges(changed)
            version = table.commit(batch, parts, base=False, status=status)
        finally:
            changed.unpersist()
        if status.since + 1 >= self.compact_every:
            self.compact(f"{batch}-compact")
        return version

    def compact(self, batch: str) -> int:
        """Write the resolved state as a new base version."""
        heads = self.heads().checkpoint(eager=True)
        parts = {"heads": heads.drop("v")}
        if self.with_edges:
            parts["edges"] = M.resolve_edges(self.table.read("edges"), heads)
        return self.table.commit(batch, parts, base=True)


@dataclass(frozen=True)
class PairCounts:
    """Link counts per ``(dst, src)`` pair of parsed edge lines, kept at ``path``."""

    spark: SparkSession
    path: str
    compact_every: int = COMPACT_EVERY

    @property
    def table(self) -> SnapshotTable:
        return SnapshotTable(self.spark, self.path)

    def pairs(self) -> DataFrame:
        """``dst, src, n`` summed over all versions since the base."""
        rows = self.table.read("pairs")
        return rows.groupBy("dst", "src").agg(F.sum("n").cast("long").alias("n"))

    def add(self, lines: DataFrame, batch: str) -> int | None:
        """Add the non-self-loop edges of a batch of edge lines (``value`` column)."""
        table = self.table
        status = table.status(batch)
        if status.seen:
            return None
        edges = drop_self_loops(parse_edge_lines(lines))
        fresh = edges.groupBy("dst", "src").agg(F.count(F.lit(1)).alias("n"))
        version = table.commit(batch, {"pairs": fresh}, base=False, status=status)
        if status.latest is not None and status.since + 1 >= self.compact_every:
            table.commit(f"{batch}-compact", {"pairs": self.pairs()}, base=True)
        return version

    def in_degrees(self) -> DataFrame:
        """``node, in_degree, in_links_from`` over the counted links."""
        return self.pairs().groupBy("dst").agg(
            F.sum("n").cast("long").alias("in_degree"), F.count(F.lit(1)).alias("in_links_from")
        ).withColumnRenamed("dst", "node")
