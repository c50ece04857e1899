"""Intermediate tables in the session's shared checkpoint folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from crawlrank.session import scratch_path


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as Parquet to a fresh shared folder and read again.

    Cuts the lineage: a lost executor costs no recomputation of what lies before.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
