"""Plain-text edge and rank files.

Edge text is one ``source target`` line per edge; rank text is one
``node rank`` line per node, the rank printed as Java prints a double. Both are
written as a Spark output folder (part files plus ``_SUCCESS``). By default a
folder is never overwritten, and many part files are written in parallel;
``single_file=True`` funnels the lines through one task, which only suits small
outputs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crawlrank.functions import java_double_text, lenient_edge, rank_line_parts, strict_edge


def _paths(paths: str | Sequence[str]) -> list[str]:
    if isinstance(paths, str):
        paths = [paths]
    paths = [p for p in paths if p]
    if not paths:
        raise ValueError("no input path given")
    return list(paths)


def read_lines(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """One row (``value``) per text line of the files, folders or globs given.

    Lines end at LF, CR or CRLF, as Hadoop's line reader splits them.
    """
    return spark.read.text(_paths(paths))


def write_lines(lines: Column, df: DataFrame, path: str, *, single_file: bool = False,
                mode: str = "errorifexists") -> None:
    """Write one text line per row of ``df`` into the folder ``path`` (UTF-8)."""
    if not path:
        raise ValueError("no output path given")
    out = df.select(lines.alias("value"))
    if single_file:
        out = out.repartition(1)
    out.write.mode(mode).text(path)


def edge_text(edges: DataFrame) -> Column:
    """``src + ' ' + dst``; no escaping, so a space inside an endpoint moves the split."""
    return F.concat(F.col("src"), F.lit(" "), F.col("dst"))


def rank_text(ranks: DataFrame) -> Column:
    """``node + ' ' + rank`` with the rank printed as a Java double."""
    return F.concat(F.col("node"), F.lit(" "), java_double_text(F.col("rank")))


def write_edges(edges: DataFrame, path: str, *, single_file: bool = False,
                mode: str = "errorifexists") -> None:
    """Write ``(src, dst)`` rows as edge text into one output folder."""
    write_lines(edge_text(edges), edges, path, single_file=single_file, mode=mode)


def write_sharded_edges(edges: DataFrame, path: str, *, mode: str = "errorifexists") -> None:
    """Write ``(shard, src, dst)`` rows as edge text, one folder ``shard=<n>`` per shard.

    A shard without edges gets no folder. Each shard's folder is written by the
    tasks that hold its rows, so no shard funnels through one task.
    """
    if not path:
        raise ValueError("no output path given")
    (edges.select("shard", edge_text(edges).alias("value"))
        .write.mode(mode).partitionBy("shard").text(path))


def write_ranks(ranks: DataFrame, path: str, *, single_file: bool = False,
                mode: str = "errorifexists") -> None:
    """Write ``(node, rank)`` rows as rank text into one output folder."""
    write_lines(rank_text(ranks), ranks, path, single_file=single_file, mode=mode)


def parse_edge_text(lines: DataFrame, *, strict: bool = False) -> DataFrame:
    """Turn a ``value`` column of edge lines into ``src, dst``.

    Lenient parsing yields one edge per line (see ``functions.lenient_edge``);
    strict parsing drops lines whose first two tokens are not both non-empty.
    Other columns of ``lines`` are kept.
    """
    keep = [c for c in lines.columns if c != "value"]
    if strict:
        src, dst, ok = strict_edge(F.col("value"))
        return lines.where(ok).select(*keep, src.alias("src"), dst.alias("dst"))
    src, dst = lenient_edge(F.col("value"))
    return lines.select(*keep, src.alias("src"), dst.alias("dst"))


def read_edges(spark: SparkSession, paths: str | Sequence[str], *, strict: bool = False) -> DataFrame:
    """Read edge text files into ``(src, dst)``."""
    return parse_edge_text(read_lines(spark, paths), strict=strict)


def parse_rank_text(lines: DataFrame) -> DataFrame:
    """Good ``node rank`` lines of a ``value`` column as ``node, rank``; other columns kept."""
    keep = [c for c in lines.columns if c != "value"]
    node, rank, ok = rank_line_parts(F.col("value"))
    return lines.where(ok).select(*keep, node.alias("node"), rank.alias("rank"))


def read_ranks(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Read rank text files into ``(node, rank)``, skipping lines that do not parse."""
    return parse_rank_text(read_lines(spark, paths))
