"""Rebuild a lost ledger from the shop's orders, as if every nightly run had recorded its lines.

No feed is written.  The rebuilt runs are committed to an empty ledger store,
where the next export run continues.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderloom.operators import lookups
from orderloom.operators.ledger_rows import subscription_rows
from orderloom.operators.lines import lines_with_header, with_attributes
from orderloom.operators.replay import first_run_after, recording_nights, run_time
from orderloom.plans.exports import ExportLayout, fresh_layout
from orderloom.profiles import US, StoreProfile
from orderloom.session import materialize
from orderloom.sources.ledger_store import LedgerStore
from orderloom.sources.shop import Shop, read_shop

NIGHTLY_AT = dt.time(2, 15)


def run_id_of(ts: F.Column) -> F.Column:
    """Run id of a run's time, e.g. '240101-02-15-00'."""
    text = ts.cast("string")
    date = F.concat(F.substring(text, 3, 2), F.substring(text, 6, 2), F.substring(text, 9, 2))
    return F.concat_ws("-", date, F.translate(F.substring(text, 12, 8), ":", "-"))


def rebuilt_rows(shop: Shop, profile: StoreProfile, at: dt.time = NIGHTLY_AT) -> DataFrame:
    """Every ledger row that nightly runs over the shop's history would have appended, with its ``run_id``.

    A run sees the orders dated before it.  Regular and shipping lines get a row
    each; the plan lines of an order get one row with its counters, if one of
    them has a plan SKU and the store tracks plans.  All other lines stay
    pending and count every night.  Runs are taken to record orders of any
    status, because past statuses are not known.
    """
    if profile.ledger_scope != "all":
        raise ValueError("past runs can only be rebuilt for ledger_scope='all'")
    # A staged SKU table makes the joins on it plain shuffles, whose hot products Spark can split.
    skus = materialize(lookups.skus(shop.post_meta))
    lines = materialize(lines_with_header(shop, skus).select("order_id", "order_item_id", "line_type", "post_date")
                        .withColumn("night", first_run_after(F.col("post_date"), at)).drop("post_date"))
    plans = lines.filter((F.col("line_type") == "subscription") & (F.col("order_id") != 0) & F.lit(profile.track_subscriptions))
    plans = materialize(with_attributes(plans, shop, skus).select("order_id", "order_item_id", "line_type", "night", "plan_sku"))
    planned = plans.filter(F.col("plan_sku") != "").select("order_id").distinct().withColumn("planned", F.lit(True))
    pairs = lines.groupBy("order_id", "line_type", "night").agg(F.count(F.lit(1)).alias("lines"))
    pairs = pairs.join(planned, "order_id", "left").withColumn(
        "recordable", (F.col("order_id") != 0) & ((F.col("line_type") != "subscription") | F.coalesce("planned", F.lit(False))))
    arrivals = pairs.groupBy("night").agg(F.sum(F.when(F.col("recordable"), F.col("lines")).otherwise(0)).alias("recordable"),
                                          F.sum(F.when(F.col("recordable"), 0).otherwise(F.col("lines"))).alias("stuck"))
    nights = materialize(recording_nights(arrivals, profile.min_pending_lines).filter("recorded_on IS NOT NULL"))

    # One row per date with orders, so it can go to every task.
    dated = F.broadcast(nights)
    single = lines.filter((F.col("line_type") != "subscription") & (F.col("order_id") != 0)).join(dated, "night")
    counters = subscription_rows(plans.withColumn("invoice_no", F.lit(None).cast("string")), lookups.subscription_state(shop.ledger.limit(0)),
                                 dt.datetime(1970, 1, 1))
    counters = counters.drop("invoice_no", "processed_date").join(plans.select("order_id", "night").distinct(), "order_id").join(dated, "night")
    none = F.lit(None).cast("int")
    rows = single.select("order_id", "order_item_id", F.col("line_type").alias("order_type"), "recorded_on", none.alias("order_qty"),
                         none.alias("processed_qty"), none.alias("remaining_qty")).unionByName(
        counters.select("order_id", "order_item_id", "order_type", "recorded_on", "order_qty", "processed_qty", "remaining_qty"))
    rows = materialize(rows)

    # Every run numbers its rows by item id, above the highest number of the runs before.
    earlier = Window.orderBy("recorded_on").rowsBetween(Window.unboundedPreceding, -1)
    before = rows.groupBy("recorded_on").agg(F.max("order_item_id").alias("highest")).select(
        "recorded_on", F.coalesce(F.sum("highest").over(earlier), F.lit(0)).alias("before"))
    ts = run_time(F.col("recorded_on"), at)
    return rows.join(F.broadcast(before), "recorded_on").select(
        (F.col("before") + F.col("order_item_id")).alias("ledger_seq"), "order_id",
        F.concat(F.lit(profile.invoice_prefix), F.col("order_id").cast("string")).alias("invoice_no"), F.lit("1").alias("processed"),
        ts.alias("processed_date"), "order_type", "order_qty", "processed_qty", "remaining_qty", run_id_of(ts).alias("run_id"))


def rebuild_ledger(spark: SparkSession, shop: Shop, profile: StoreProfile, layout: ExportLayout, at: dt.time = NIGHTLY_AT) -> LedgerStore:
    """Write the rebuilt ledger where the store's export runs keep theirs; the store must have no runs yet."""
    store = LedgerStore(spark, shop.ledger.limit(0), layout.ledger_runs(profile.store))
    store.restore(rebuilt_rows(shop, profile, at))
    return store


def rebuild_ledger_us(spark: SparkSession, shop_dir: str) -> DataFrame:
    """Rebuild the US ledger from an empty one; returns each recorded order and type, its run's time and its number of rows."""
    store = rebuild_ledger(spark, read_shop(spark, shop_dir), US, fresh_layout(spark, "rebuild_ledger_us"))
    return store.run_rows().groupBy("order_id", "order_type", "invoice_no", "processed_date").agg(F.count(F.lit(1)).alias("ledger_rows"))
