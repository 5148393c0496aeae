"""A manifest that travels with a run's feeds, so that the receiver can check them.

The digest of a feed follows from its files alone.  For each record, take the
SHA-256 of its fields, each written as its length in characters, a colon and its
text.  Cut the hex digits into four numbers of 15 digits and add each up over all
records.  The digest is the SHA-256 of the column names, the number of records
and the four sums, joined by line breaks.  Sums do not depend on the order of the
records or their split into files, and grow with every repeated one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.plans.exports import DEFAULT_RUN_TS, ExportLayout, export_run, fresh_layout, run_id_for
from orderloom.profiles import US
from orderloom.sources import fs
from orderloom.sources.feed_sink import read_feed
from orderloom.sources.shop import read_shop

MANIFEST_SCHEMA = "feed string, row_count long, order_count long, digest string"
# The column of each feed that names the order.
ORDER_FIELDS = {"warehouse": "Invoice Number", "report": "Invoice Number", "payments": "OrderID"}
LIMB_DIGITS, LIMBS = 15, 4


def feed_summary(records: DataFrame, feed: str, order_field: str) -> DataFrame:
    """One manifest row for a feed's records, all columns being text; a missing field is empty."""
    fields = [F.coalesce(F.col(f"`{c}`"), F.lit("")) for c in records.columns]
    record = F.sha2(F.concat(*[part for f in fields for part in (F.length(f).cast("string"), F.lit(":"), f)]), 256)
    limbs = [F.conv(F.substring("record", 1 + LIMB_DIGITS * i, LIMB_DIGITS), 16, 10).cast("decimal(38,0)") for i in range(LIMBS)]
    counted = records.select(F.col(f"`{order_field}`").alias("order"), record.alias("record"))
    # Counted per order first, so that distinct orders need no shuffle of all records.
    totals = counted.groupBy("order").agg(F.count("*").alias("n"), *[F.sum(limb).alias(f"s{i}") for i, limb in enumerate(limbs)])
    sums = [F.coalesce(F.sum(f"s{i}"), F.lit(0)).cast("decimal(38,0)").cast("string") for i in range(LIMBS)]
    rows = F.coalesce(F.sum("n"), F.lit(0))
    text = F.concat_ws("\n", *map(F.lit, records.columns), rows.cast("string"), *sums)
    return totals.agg(rows.alias("row_count"), F.count("order").alias("order_count"), F.sha2(text, 256).alias("digest")).select(
        F.lit(feed).alias("feed"), "row_count", "order_count", "digest")


def write_manifest(spark: SparkSession, layout: ExportLayout, store: str, run_id: str) -> DataFrame:
    """Write the manifest of a run's feeds beside them, from the files as they are, and read it back."""
    rows = None
    for feed, order_field in ORDER_FIELDS.items():
        path = layout.feed(feed, store, run_id)
        if fs.exists(spark, path):
            row = feed_summary(read_feed(spark, path), feed, order_field)
            rows = row if rows is None else rows.unionByName(row)
    if rows is None:
        return spark.createDataFrame([], MANIFEST_SCHEMA)
    path = layout.feed("manifest", store, run_id)
    rows.coalesce(1).write.mode("overwrite").json(path)
    return spark.read.schema(MANIFEST_SCHEMA).json(path)


def feed_manifest(spark: SparkSession, shop_dir: str) -> DataFrame:
    """Run a US export and write the manifest that goes out with its three feeds; no feeds, no rows."""
    layout = fresh_layout(spark, "feed_manifest")
    export_run(spark, read_shop(spark, shop_dir), US, layout)
    return write_manifest(spark, layout, US.store, run_id_for(DEFAULT_RUN_TS))
