"""The ledger as an append-only table: the shop's existing rows plus one folder per committed run.

Parquet has no MERGE, so a run never edits earlier rows.  Its rows --
regular and shipping lines, and a newer version of each advanced plan
counter row -- go into ``<runs_path>/run_id=<id>`` in one write.  The write
uses dynamic partition overwrite: files land in a hidden staging folder and
the run's folder appears by one rename when the job commits, so readers see
a run either whole or not at all, and a retried commit replaces rather
than duplicates.  One writer per store is assumed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderloom.schemas import LEDGER, LEDGER_COLUMNS
from orderloom.sources import fs

RUN_SCHEMA = T.StructType(LEDGER.fields + [T.StructField("run_id", T.StringType(), True)])


class LedgerStore:
    def __init__(self, spark: SparkSession, base: DataFrame | None, runs_path: str):
        self.spark = spark
        self.base = base
        self.runs_path = runs_path.rstrip("/")

    def run_folder(self, run_id: str) -> str:
        return f"{self.runs_path}/run_id={run_id}"

    def committed_runs(self) -> list[str]:
        prefix = "run_id="
        return [name[len(prefix):] for name in fs.child_names(self.spark, self.runs_path)
                if name.startswith(prefix)]

    def committed(self, run_id: str) -> bool:
        return fs.exists(self.spark, self.run_folder(run_id))

    def run_rows(self, run_id: str | None = None) -> DataFrame:
        """Rows appended by committed runs (one run when ``run_id`` is given), with ``run_id``."""
        if not self.committed_runs():
            return self.spark.createDataFrame([], RUN_SCHEMA)
        rows = self.spark.read.schema(RUN_SCHEMA).parquet(self.runs_path)
        return rows if run_id is None else rows.filter(F.col("run_id") == run_id)

    def read(self) -> DataFrame:
        """The ledger as every run sees it: the existing rows and all committed runs."""
        runs = self.run_rows()
        return self.base.select(*LEDGER_COLUMNS).unionByName(runs.select(*LEDGER_COLUMNS))

    def max_seq(self) -> int:
        value = self.read().agg(F.max("ledger_seq")).first()[0]
        return int(value or 0)

    def max_seq_column(self):
        """The highest ledger_seq so far, as a scalar subquery evaluated inside the job using it."""
        return self.read().select(F.coalesce(F.max("ledger_seq"), F.lit(0))).scalar()

    def commit(self, rows: DataFrame, run_id: str) -> None:
        """Append one run's rows atomically; committing the same run again replaces them."""
        out = rows.select(*[F.col(f.name).cast(f.dataType) for f in LEDGER.fields]).withColumn(
            "run_id", F.lit(run_id))
        (out.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("run_id").parquet(self.runs_path))
        # a run without ledger rows leaves an empty folder as its mark
        fs.make_folder(self.spark, self.run_folder(run_id))

    def restore(self, rows: DataFrame) -> None:
        """Write the rows of many past runs, told apart by ``run_id``, into a store without runs.

        Rows are dealt out in order of run and number, so that a large run is
        shared by several tasks and small ones make few files.
        """
        if self.committed_runs():
            raise ValueError(f"the ledger already has runs: {self.runs_path}")
        out = rows.select(*[F.col(f.name).cast(f.dataType) for f in RUN_SCHEMA.fields])
        (out.repartitionByRange("run_id", "ledger_seq").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("run_id").parquet(self.runs_path))
