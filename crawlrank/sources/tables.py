"""The crawl tables and how to read them.

A crawl dataset is a folder holding one Parquet table per name:

* ``link_lines`` - one row per text line of an edge export (``file_name``,
  ``line_no``, ``value``); the meant format is ``source target``.
* ``crawl_objects`` - one row per object version listed in the versioned store:
  ``version_id``, ``shard``, ``key``, ``last_modified``, ``size_bytes``,
  ``deleted``, ``ingested_at``, ``etag``, ``content``.
* ``rank_lines`` - one row per text line of a published rank output
  (``run_date``, ``file_name``, ``line_no``, ``value``).
* ``crawl_shards`` - one row per storage shard (``shard``, ``bucket``,
  ``region``, ``created_at``).

Reads are lazy; Catalyst prunes columns and pushes filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

LINK_LINES = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("value", T.StringType()),
    ]
)

CRAWL_OBJECTS = T.StructType(
    [
        T.StructField("version_id", T.StringType()),
        T.StructField("shard", T.IntegerType()),
        T.StructField("key", T.StringType()),
        T.StructField("last_modified", T.TimestampType()),
        T.StructField("size_bytes", T.LongType()),
        T.StructField("deleted", T.BooleanType()),
        T.StructField("ingested_at", T.TimestampType()),
        T.StructField("etag", T.StringType()),
        T.StructField("content", T.StringType()),
    ]
)

RANK_LINES = T.StructType(
    [
        T.StructField("run_date", T.StringType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("value", T.StringType()),
    ]
)

CRAWL_SHARDS = T.StructType(
    [
        T.StructField("shard", T.IntegerType()),
        T.StructField("bucket", T.StringType()),
        T.StructField("region", T.StringType()),
        T.StructField("created_at", T.TimestampType()),
    ]
)

SCHEMAS = {
    "link_lines": LINK_LINES,
    "crawl_objects": CRAWL_OBJECTS,
    "rank_lines": RANK_LINES,
    "crawl_shards": CRAWL_SHARDS,
}


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read one crawl table from the dataset folder ``base`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base, name))


def link_lines(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "link_lines")


def crawl_objects(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "crawl_objects")


def rank_lines(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "rank_lines")


def crawl_shards(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "crawl_shards")
