"""Where jobs keep state: the shared checkpoint folder of the session.

Iterative jobs cut their lineage with reliable checkpoints, and jobs that need a
scratch or state folder put it under the checkpoint folder, which on a cluster
is shared storage that survives the loss of an executor. The folder comes from
the session (``spark.checkpoint.dir``); the library never picks a machine-local
folder on its own.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder; raises if the session has none."""
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if not root:
        configured = spark.conf.get("spark.checkpoint.dir", None)
        if configured:
            sc.setCheckpointDir(configured)
            root = sc.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "no checkpoint folder: set spark.checkpoint.dir to a folder on shared storage"
        )
    return root.rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, unused path under the checkpoint folder for one run's output."""
    return f"{checkpoint_root(spark)}/crawlrank/{name}-{uuid.uuid4().hex}"


def stored(df: DataFrame, name: str = "step") -> DataFrame:
    """``df`` written to a fresh shared folder and read again.

    Unlike a checkpointed DataFrame, the result has a known size. In long loops of
    joins the planner's estimates would otherwise multiply without end.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _hadoop_path(spark: SparkSession, path: str):
    found = spark._jvm.org.apache.hadoop.fs.Path(path)
    return found.getFileSystem(spark._jsc.hadoopConfiguration()), found


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, in any store that Spark reads."""
    files, found = _hadoop_path(spark, path)
    return files.exists(found)


def file_names(spark: SparkSession, path: str, at_least: int) -> list[str]:
    """All file paths below a folder if it holds more than ``at_least`` files, else none."""
    files, found = _hadoop_path(spark, path)
    if files.getContentSummary(found).getFileCount() <= at_least:
        return []
    names, listed = [], files.listFiles(found, True)
    while listed.hasNext():
        names.append(listed.next().getPath().toString())
    return names


def publish(spark: SparkSession, finished: str, path: str) -> None:
    """Give a finished folder its final name; fails if that exists."""
    files, source = _hadoop_path(spark, finished)
    target = _hadoop_path(spark, path)[1]
    if files.exists(target) or not files.rename(source, target):
        raise FileExistsError(path)
