"""Order volume of the last 24 hours, kept up to date while orders arrive.

The stream counts orders per hour; its state is one row per hour of the shop's
history.  After every micro-batch the 24-hour windows are worked out from these
hours and published.  There is no watermark: an order that arrives weeks late
still counts, and corrects the windows published before.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.profiles import PAID_STATUSES
from orderloom.schemas import SHOP_SCHEMAS
from orderloom.session import shared_work_root
from orderloom.sources import fs
from orderloom.sources.shop import table_path

WINDOW_HOURS = 24
# Arriving files are counted together up to this size, as every batch publishes all windows.
BATCH_SIZE = 64 << 20
WINDOW_SCHEMA = "window_start timestamp_ntz, orders long, paid long, failed long"


def hourly_orders(posts: DataFrame) -> DataFrame:
    """Orders, paid and failed ones per hour, counted from 1970 on the shop's own clock."""
    day = F.datediff(F.to_date("post_date"), F.lit("1970-01-01").cast("date"))
    orders = posts.filter((F.col("post_type") == "shop_order") & F.col("post_date").isNotNull())
    return orders.groupBy((day * 24 + F.hour("post_date")).alias("hour")).agg(
        F.count("*").alias("orders"), F.count_if(F.col("post_status").isin(*PAID_STATUSES)).alias("paid"),
        F.count_if(F.col("post_status") == "wc-failed").alias("failed"))


def day_windows(hours: DataFrame) -> DataFrame:
    """Totals of every 24 hours that start at a full hour and hold an order."""
    starts = F.explode(F.sequence(F.col("hour") - (WINDOW_HOURS - 1), F.col("hour")))
    totals = hours.select(starts.alias("start"), "orders", "paid", "failed").groupBy("start").agg(
        *[F.sum(c).alias(c) for c in ("orders", "paid", "failed")])
    begin = F.expr("timestamp_ntz'1970-01-01 00:00:00' + make_dt_interval(0, start)")
    return totals.select(begin.alias("window_start"), "orders", "paid", "failed")


def start_volume_stream(spark: SparkSession, source: str, target: str, checkpoint: str,
                        batch_size: int = BATCH_SIZE, available_now: bool = True):
    """Start counting the posts that arrive under ``source``; returns the running query.

    A micro-batch takes the files that have arrived, up to ``batch_size`` bytes
    of them and one at least.  Each publishes all windows as ``<target>/version=<batch>``.  A
    batch repeated after a restart publishes the same version again.
    """
    def publish(hours: DataFrame, batch_id: int) -> None:
        day_windows(hours).repartition(1).write.mode("overwrite").parquet(f"{target}/version={batch_id}")

    posts = spark.readStream.schema(SHOP_SCHEMAS["posts"]).option("maxBytesPerTrigger", batch_size).parquet(source)
    writer = hourly_orders(posts).writeStream.outputMode("complete").foreachBatch(publish).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")).start()


def latest_windows(spark: SparkSession, target: str) -> DataFrame:
    """The windows as last published."""
    complete = [int(name.removeprefix("version=")) for name in fs.child_names(spark, target)
                if name.startswith("version=") and fs.is_complete(spark, f"{target}/{name}")]
    if not complete:
        return spark.createDataFrame([], WINDOW_SCHEMA)
    return spark.read.schema(WINDOW_SCHEMA).parquet(f"{target}/version={max(complete)}")


def stream_order_volume(spark: SparkSession, shop_dir: str) -> DataFrame:
    """Read the shop's posts as a stream; return orders, paid and failed ones of every 24 hours."""
    root = f"{shared_work_root(spark)}/orderloom/stream_order_volume/{uuid.uuid4().hex}"
    # A glob naming exactly the table's file lets the file source watch it like a folder.
    source = f"{shop_dir.rstrip('/')}/{{{table_path('', 'posts').lstrip('/')}}}"
    start_volume_stream(spark, source, f"{root}/windows", f"{root}/checkpoint").awaitTermination()
    return latest_windows(spark, f"{root}/windows")
