"""Versioned Parquet tables kept up to date by appending changes (merge on read).

A maintained table lives in one folder::

    <path>/<part>/v=<n>/   rows of part ``part`` written by version n
    <path>/_commits/       Parquet rows (version, batch, base): one per version

A merge appends only what changed, as a new version: the write costs the
size of the batch, not of the table. Readers take every version from the
latest *base* up to the latest committed one (the version is a partition
column, so other versions are pruned from the scan) and resolve them, e.g.
newest row per key or a sum per key. Every so often a base version holding the
whole resolved state is written, so reads never have to go far back.

A version counts only once its commit row is written, after all its parts;
a version number that was written but never committed is simply written again.
A batch id already in the log is skipped, so replaying a batch after a crash
commits nothing twice. Old versions stay in place.

This is the least needed to merge into plain Parquet without a transactional
table format; with one available (Delta Lake, Iceberg), use its MERGE instead.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crawlrank.session import path_exists

COMMITS_SCHEMA = "version INT, batch STRING, base BOOLEAN"


@dataclass(frozen=True)
class Status:
    latest: int | None
    base: int | None
    since: int
    seen: bool


@dataclass(frozen=True)
class SnapshotTable:
    spark: SparkSession
    path: str

    def _commits(self) -> DataFrame:
        if not path_exists(self.spark, f"{self.path}/_commits"):
            return self.spark.createDataFrame([], COMMITS_SCHEMA)
        return self.spark.read.schema(COMMITS_SCHEMA).parquet(f"{self.path}/_commits")

    def status(self, batch: str | None = None) -> Status:
        """Latest version, latest base, versions since it, and whether ``batch`` is logged.

        One small aggregate over the commit log.
        """
        seen = F.lit(False) if batch is None else F.max(F.col("batch") == F.lit(batch))
        row = self._commits().agg(
            F.max("version").alias("latest"),
            F.max(F.when(F.col("base"), F.col("version"))).alias("base"),
            seen.alias("seen"),
        ).first()
        latest, base = row["latest"], row["base"]
        since = 0 if latest is None or base is None else latest - base
        return Status(latest, base, since, bool(row["seen"]))

    def state(self) -> tuple[int | None, int | None, int]:
        """``(latest version, latest base version, versions since that base)``."""
        st = self.status()
        return st.latest, st.base, st.since

    def has_batch(self, batch: str) -> bool:
        return self.status(batch).seen

    def read(self, part: str, status: Status | None = None) -> DataFrame:
        """All rows of ``part`` from the latest base to the latest version, with column ``v``."""
        st = status or self.status()
        if st.latest is None:
            raise FileNotFoundError(f"no committed version in {self.path}")
        rows = self.spark.read.parquet(f"{self.path}/{part}")
        return rows.where((F.col("v") >= F.lit(st.base)) & (F.col("v") <= F.lit(st.latest)))

    def commit(self, batch: str, parts: dict[str, DataFrame], *, base: bool,
               status: Status | None = None) -> int:
        """Write ``parts`` as the next version and log it under ``batch``.

        ``base=True`` marks a version holding the whole state; otherwise the
        parts hold only the changes since the previous version. ``status`` is
        the table's status read at the start of this merge, if at hand.
        """
        latest = (status or self.status()).latest
        version = 0 if latest is None else latest + 1
        base = base or latest is None
        for name, df in parts.items():
            df.drop("v").write.mode("overwrite").parquet(f"{self.path}/{name}/v={version}")
        (self.spark.createDataFrame([(version, batch, base)], COMMITS_SCHEMA)
            .write.mode("append").parquet(f"{self.path}/_commits"))
        return version
