"""Quarantine tables: rows a job rejects, kept as Parquet for inspection."""

from __future__ import annotations

from pyspark.sql import DataFrame


def quarantine(df: DataFrame, path: str) -> DataFrame:
    """Write rejected rows as Parquet to ``path`` (never overwriting) and return them as stored."""
    if not path:
        raise ValueError("missing quarantine path")
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)
