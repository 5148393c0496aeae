"""Path checks on whatever filesystem a path names (local, HDFS, object stores).

Spark's own Hadoop filesystem client answers them, so the same code runs
against a laptop folder and a cluster's shared storage.
"""

from __future__ import annotations

from pyspark.sql import SparkSession


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_path(spark, path)
    return bool(fs.exists(p))


def is_complete(spark: SparkSession, folder: str) -> bool:
    """Whether a folder written by a Spark job finished: its ``_SUCCESS`` marker exists."""
    return exists(spark, f"{folder.rstrip('/')}/_SUCCESS")


def make_folder(spark: SparkSession, path: str) -> None:
    """Create ``path`` and its parents where they do not exist."""
    fs, p = _fs_path(spark, path)
    fs.mkdirs(p)


def child_names(spark: SparkSession, folder: str) -> list[str]:
    """Names of the entries directly under ``folder``; empty when it does not exist."""
    fs, p = _fs_path(spark, folder)
    if not fs.exists(p):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(p))


def remove_own_folder(spark: SparkSession, folder: str) -> None:
    """Delete a folder that the caller has written in this run."""
    fs, p = _fs_path(spark, folder)
    fs.delete(p, True)
