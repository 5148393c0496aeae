"""Spark session settings the export relies on, and the shared work folder."""

from __future__ import annotations

from pyspark.sql import SparkSession

# Settings that every session running the export should carry.  AQE re-plans
# joins from measured sizes (broadcast only below the threshold, otherwise a
# sort-merge join whose skewed partitions are split) and coalesces small
# shuffle partitions.
EXPORT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "64MB",
    "spark.sql.session.timeZone": "UTC",
}


def local_session(cores: int = 8, app: str = "orderloom", shuffle_partitions: int | None = None,
                  extra: dict | None = None) -> SparkSession:
    """A local session for trials and tests; clusters pass the same settings at submit time."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions or cores))
        .config("spark.driver.memory", "16g")
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
    )
    for key, value in {**EXPORT_CONF, **(extra or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def submitted_session(app: str = "orderloom") -> SparkSession:
    """The session as it was submitted, with its own master and sizes, plus the settings above."""
    builder = SparkSession.builder.appName(app)
    for key, value in EXPORT_CONF.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def apply_export_conf(spark: SparkSession) -> None:
    """Set the runtime SQL settings above on an existing session."""
    for key, value in EXPORT_CONF.items():
        spark.conf.set(key, value)


def shared_work_root(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Runs keep their staged snapshots, order lines and stream checkpoints here,
    so everything an executor writes survives the loss of that executor.
    """
    folder = spark.sparkContext.getCheckpointDir()
    if not folder:
        try:
            folder = spark.conf.get("spark.checkpoint.dir")
        except Exception:
            folder = None
    if not folder:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at a shared folder")
    return folder.rstrip("/")


def materialize(df):
    """Cut ``df``'s lineage with a reliable checkpoint when the session names a shared
    checkpoint folder; without one the plan is kept as it is."""
    return df.checkpoint() if df.sparkSession.sparkContext.getCheckpointDir() else df
