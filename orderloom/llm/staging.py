"""Intermediate tables in the cluster's shared folder.

Operators that read a result several times write it there as Parquet first.
The copy survives lost executors, and later stages read it with plain scans.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_folder(spark: SparkSession) -> str:
    """The folder in ``spark.checkpoint.dir``; a session without one gets a temporary folder when it is local."""
    folder = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if folder:
        return folder.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir is not set; name a folder that all executors share")
    folder = tempfile.mkdtemp(prefix="orderloom-")
    spark.sparkContext.setCheckpointDir(folder)
    return folder


def staged(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once as a Parquet table in the shared folder, and read back."""
    spark = df.sparkSession
    path = f"{shared_folder(spark)}/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


class Workspace:
    """Intermediate tables of one job, so that those no longer needed can go before the job ends."""

    def __init__(self, spark: SparkSession, name: str):
        self._spark = spark
        self._folder = f"{shared_folder(spark)}/{name}-{uuid.uuid4().hex}"
        self._written: set[str] = set()

    def save(self, name: str, df: DataFrame) -> DataFrame:
        """``df`` written as a Parquet table, and read back."""
        path = f"{self._folder}/{name}"
        df.write.parquet(path)
        self._written.add(name)
        return self._spark.read.schema(df.schema).parquet(path)

    def drop(self, name: str) -> None:
        """Delete a table that ``save`` wrote; nothing may read it any more."""
        self._written.remove(name)
        path = self._spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{self._folder}/{name}")
        path.getFileSystem(self._spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)
