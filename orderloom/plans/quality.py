"""Data-quality jobs: the dirty rows and ambiguous cases that change what an export sends.

Each job names the rows that the export would treat in a surprising way --
repeated attributes, unparseable numbers, orphan lines, ledger rows that hide
unpaid or late lines -- so they can be reviewed or held back.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderloom.functions import as_decimal, as_integer, as_timestamp, is_decimal_text, is_integer_text, trimmed
from orderloom.operators import lookups
from orderloom.operators.lines import exportable_items, lines_with_header, open_lines, with_attributes
from orderloom.operators.ranking import global_position
from orderloom.plans.common import item_values, post_values, shop_orders
from orderloom.profiles import PAID_STATUSES
from orderloom.session import materialize, shared_work_root
from orderloom.sources.shop import read_shop, read_table


def attribute_rows(shop) -> DataFrame:
    """All three attribute tables as (source, meta_id, owner_id, meta_key, meta_value)."""
    parts = [("post_meta", shop.post_meta, "post_id"), ("item_meta", shop.item_meta, "order_item_id"),
             ("user_meta", shop.user_meta, "user_id")]
    frames = [df.select(F.lit(source).alias("source"), "meta_id", F.col(owner).alias("owner_id"),
                        "meta_key", "meta_value") for source, df, owner in parts]
    out = frames[0]
    for frame in frames[1:]:
        out = out.unionByName(frame)
    return out


def duplicate_attributes(spark: SparkSession, shop_dir: str) -> DataFrame:
    """Attribute keys stored more than once for one owner, which make lookups ambiguous."""
    rows = attribute_rows(read_shop(spark, shop_dir))
    counted = (rows.groupBy("source", "owner_id", "meta_key")
               .agg(F.count(F.lit(1)).alias("n"),
                    F.count_distinct("meta_value").alias("_values"),
                    F.max(F.col("meta_value").isNull().cast("int")).alias("_has_null"),
                    F.min("meta_id").alias("first_meta_id"),
                    F.max("meta_id").alias("last_meta_id"))
               .filter(F.col("n") >= 2))
    return counted.select("source", "owner_id", "meta_key", "n",
                          (F.col("_values") + F.col("_has_null")).alias("distinct_values"),
                          "first_meta_id", "last_meta_id")


def attribute_key_profile(spark: SparkSession, shop_dir: str) -> DataFrame:
    """Rows, owners, NULL and empty values, and longest value of every attribute key."""
    rows = attribute_rows(read_shop(spark, shop_dir))
    return (rows.groupBy("source", "meta_key")
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.count_distinct("owner_id").alias("owners"),
                 F.count_if(F.col("meta_value").isNull()).alias("null_values"),
                 F.count_if(trimmed("meta_value") == "").alias("empty_values"),
                 F.max(F.char_length("meta_value")).alias("max_length")))


def orphan_export_lines(spark: SparkSession, shop_dir: str) -> DataFrame:
    """Export lines without a shop-order header, with the reason: refund, other type or missing."""
    shop = read_shop(spark, shop_dir)
    posts = shop.posts.select(F.col("id").alias("order_id"), "post_type")
    lines = exportable_items(shop.order_items).join(posts, "order_id", "left")
    reason = (F.when(F.col("post_type").isNull(), "missing")
              .when(F.col("post_type") == "shop_order_refund", "refund")
              .otherwise("other_type"))
    return (lines.filter(F.col("post_type").isNull() | (F.col("post_type") != "shop_order"))
            .select("order_item_id", "order_id", "order_item_type", reason.alias("reason")))


# Attribute keys the export reads as numbers; the second set must be integers.
NUMERIC_ITEM_KEYS = ("_qty", "_line_total", "_line_subtotal", "_line_tax", "_product_id", "_variation_id", "cost")
NUMERIC_ORDER_KEYS = ("_order_total", "_order_tax", "_order_shipping", "_customer_user")
INTEGER_KEYS = ("_product_id", "_variation_id", "_customer_user")


def bad_numeric_rows(shop) -> DataFrame:
    """Rows of numeric attribute keys whose value is NULL, empty or does not parse."""
    items = shop.item_meta.filter(F.col("meta_key").isin(*NUMERIC_ITEM_KEYS)).select(
        F.lit("item_meta").alias("source"), "meta_id", F.col("order_item_id").alias("owner_id"),
        "meta_key", "meta_value")
    orders = shop.post_meta.filter(F.col("meta_key").isin(*NUMERIC_ORDER_KEYS)).select(
        F.lit("post_meta").alias("source"), "meta_id", F.col("post_id").alias("owner_id"),
        "meta_key", "meta_value")
    rows = items.unionByName(orders)
    good = F.when(F.col("meta_key").isin(*INTEGER_KEYS), is_integer_text("meta_value")) \
        .otherwise(is_decimal_text("meta_value"))
    problem = (F.when(F.col("meta_value").isNull(), "null")
               .when(trimmed("meta_value") == "", "empty")
               .when(~good, "not_numeric"))
    return rows.withColumn("problem", problem).filter(F.col("problem").isNotNull())


def quarantine_bad_numeric(spark: SparkSession, shop_dir: str, out_path: str) -> DataFrame:
    """Write the unparseable numeric attribute rows to a new table at ``out_path`` and return it.

    An existing table at ``out_path`` is never replaced; the write fails instead.
    """
    bad_numeric_rows(read_shop(spark, shop_dir)).write.mode("errorifexists").parquet(out_path)
    return spark.read.parquet(out_path)


def bad_numeric_attributes(spark: SparkSession, shop_dir: str) -> DataFrame:
    """Quarantine numeric attribute values that do not parse, in a new folder under the shared work folder."""
    out = f"{shared_work_root(spark)}/orderloom/quarantine/bad_numeric_attributes/{uuid.uuid4().hex}"
    return quarantine_bad_numeric(spark, shop_dir, out)


def recorded_unpaid_orders(spark: SparkSession, shop_dir: str) -> DataFrame:
    """Orders the ledger marks handled although their status kept them out of every feed."""
    shop = read_shop(spark, shop_dir)
    recorded = (shop.ledger.filter((F.col("processed") == "1") & F.col("order_type").isin("regular", "shipping"))
                .groupBy("order_id")
                .agg(F.min("processed_date").alias("first_processed_date"),
                     F.count(F.lit(1)).alias("ledger_rows")))
    unpaid = shop_orders(shop).filter(~F.col("post_status").isin(*PAID_STATUSES))
    return (recorded.join(unpaid, "order_id", "inner")
            .select("order_id", "post_status", "first_processed_date", "ledger_rows"))


def stuck_subscription_lines(spark: SparkSession, shop_dir: str) -> DataFrame:
    """Pending plan lines whose variation has no usable plan SKU, so they are never recorded."""
    shop = read_shop(spark, shop_dir)
    plans = materialize(open_lines(shop).filter(F.col("line_type") == "subscription"))
    lines = with_attributes(plans, shop)
    usable = (F.col("variation_ref") != 0) & (F.col("plan_sku") != "")
    return (lines.filter(~F.coalesce(usable, F.lit(False)))
            .select("order_item_id", "order_id", F.col("variation_ref").alias("variation_id")))


def plan_counter_anomalies(spark: SparkSession, shop_dir: str) -> DataFrame:
    """Orders whose latest plan counters are impossible: negative, over-delivered or unbalanced."""
    state = lookups.subscription_state(read_table(spark, shop_dir, "ledger"))
    problem = (F.when(F.col("remaining_qty") < 0, "negative_remaining")
               .when(F.col("processed_qty") > F.col("order_qty"), "over_delivered")
               .when(F.col("order_qty") != F.col("processed_qty") + F.col("remaining_qty"), "unbalanced"))
    return (state.withColumn("problem", problem).filter(F.col("problem").isNotNull())
            .select("order_id", "order_qty", "processed_qty", "remaining_qty", "problem"))


def ledger_unknown_orders(spark: SparkSession, shop_dir: str) -> DataFrame:
    """Ledger entries that name orders the shop no longer has."""
    shop = read_shop(spark, shop_dir)
    unknown = shop.ledger.join(shop.posts.select(F.col("id").alias("order_id")), "order_id", "left_anti")
    return (unknown.groupBy("order_id")
            .agg(F.count(F.lit(1)).alias("ledger_rows"),
                 F.array_sort(F.collect_set("order_type")).alias("order_types"),
                 F.max("processed_date").alias("last_processed_date")))


def late_added_lines(spark: SparkSession, shop_dir: str) -> DataFrame:
    """Orders that gained lines of an already recorded type, which will never be sent."""
    shop = read_shop(spark, shop_dir)
    lines = (lines_with_header(shop).filter(F.col("line_type").isin("regular", "shipping"))
             .groupBy("order_id", "line_type")
             .agg(F.count(F.lit(1)).alias("lines"), F.max("order_item_id").alias("last_item_id")))
    recorded = (shop.ledger.filter(F.col("processed") == "1")
                .groupBy("order_id", F.col("order_type").alias("line_type"))
                .agg(F.count(F.lit(1)).alias("ledger_rows")))
    return (lines.join(recorded, ["order_id", "line_type"], "inner")
            .filter(F.col("lines") > F.col("ledger_rows"))
            .select("order_id", "line_type", "lines", "ledger_rows", "last_item_id"))


def interleaved_pending_orders(spark: SparkSession, shop_dir: str) -> DataFrame:
    """Orders whose pending lines are not adjacent in item order, counting the lines between.

    With every pending line numbered by its position in item-id order, the
    lines of other orders inside an order's span are the span's length minus
    its own lines -- no range join needed.
    """
    lines = open_lines(read_shop(spark, shop_dir)).select("order_item_id", "order_id")
    ranked = global_position(lines, "order_item_id")
    spans = (ranked.groupBy("order_id")
             .agg(F.min("order_item_id").alias("first_item_id"),
                  F.max("order_item_id").alias("last_item_id"),
                  (F.max("position") - F.min("position") + 1 - F.count(F.lit(1))).alias("intruders")))
    return spans.filter(F.col("intruders") > 0)


def unknown_customers(spark: SparkSession, shop_dir: str) -> DataFrame:
    """Orders naming a customer account that has no stored attributes."""
    shop = read_shop(spark, shop_dir)
    customers = (shop_orders(shop).join(post_values(shop.post_meta, {"_customer_user": "customer_user"}),
                                        "order_id", "inner")
                 .withColumn("user_id", as_integer("customer_user"))
                 .filter(F.col("user_id").isNotNull() & (F.col("user_id") != 0)))
    users = shop.user_meta.select("user_id").distinct()
    return customers.join(users, "user_id", "left_anti").select("order_id", "customer_user", "user_id")


def shipping_cost_conflicts(spark: SparkSession, shop_dir: str) -> DataFrame:
    """Orders whose shipping items differ in cost, where every line is charged the last one's."""
    shop = read_shop(spark, shop_dir)
    shipping = shop.order_items.filter(F.col("order_item_type") == "shipping")
    costs = lookups.item_costs(shop.item_meta.join(shipping.select("order_item_id"), "order_item_id", "left_semi"))
    priced = shipping.join(costs, "order_item_id", "left").withColumn("cost_value", as_decimal("cost"))
    return (priced.groupBy("order_id")
            .agg(F.count(F.lit(1)).alias("shipping_items"),
                 F.count_distinct("cost_value").alias("distinct_costs"),
                 F.max_by("cost_value", "order_item_id").alias("charged_cost"))
            .filter((F.col("shipping_items") >= 2) & (F.col("distinct_costs") >= 2)))


def order_total_audit(spark: SparkSession, shop_dir: str) -> DataFrame:
    """Paid orders whose charged total is not what their items, tax and shipping add up to.

    Line totals are net of coupons.  Amounts that are missing or no number
    count as 0; a total that is no number is reported without a difference.
    """
    shop = read_shop(spark, shop_dir)
    orders = shop_orders(shop, paid_only=True).select("order_id")
    items = (shop.order_items.filter(F.col("order_item_type").isin("line_item", "fee"))
             .join(orders, "order_id", "left_semi").select("order_item_id", "order_id"))
    amounts = item_values(shop.item_meta, {"_line_total": "line_total"})
    items_total = (items.join(amounts, "order_item_id").groupBy("order_id")
                   .agg(F.sum(as_decimal("line_total", 18, 4)).alias("items_total")))
    charges = ("_order_tax", "_order_shipping", "_order_shipping_tax")
    values = post_values(shop.post_meta, {key: key for key in ("_order_total", *charges)})
    zero = F.lit(0).cast("decimal(18,4)")
    expected = F.col("items_total")
    for key in charges:
        expected = expected + F.coalesce(as_decimal(key, 18, 4), zero)
    audited = (orders.join(items_total, "order_id", "left").join(values, "order_id", "left")
               .withColumn("items_total", F.coalesce("items_total", zero).cast("decimal(28,4)"))
               .select("order_id", "items_total", expected.cast("decimal(28,4)").alias("expected"),
                       as_decimal("_order_total", 18, 4).alias("order_total"))
               .withColumn("difference", (F.col("order_total") - F.col("expected")).cast("decimal(28,4)")))
    return audited.filter(F.col("order_total").isNull() | (F.abs("difference") >= 0.01))


def resend_missed_lines(spark: SparkSession, shop_dir: str) -> DataFrame:
    """Paid lines that no feed carried although the ledger blocks them, with the reason.

    An order recorded before it was paid was never sent at all ('paid_later'),
    unless it is paid on delivery.  Of other orders, the lines beyond the
    recorded number were added after the export ('added_later').
    """
    shop = read_shop(spark, shop_dir)
    lines = (lines_with_header(shop)
             .filter(F.col("post_status").isin(*PAID_STATUSES) & (F.col("line_type") != "subscription"))
             .select("order_item_id", "order_id", "line_type"))
    recorded = (shop.ledger.filter(F.col("processed") == "1")
                .groupBy("order_id", F.col("order_type").alias("line_type"))
                .agg(F.max("processed_date").alias("recorded_at"), F.count(F.lit(1)).alias("recorded")))
    payments = post_values(shop.post_meta, {"_paid_date": "paid_date", "_payment_method": "payment_method"})
    paid_at = as_timestamp("paid_date")
    pairs = (lines.groupBy("order_id", "line_type").agg(F.count(F.lit(1)).alias("lines"))
             .join(recorded, ["order_id", "line_type"]).join(payments, "order_id", "left")
             .withColumn("unsent", F.coalesce((F.col("recorded_at") < paid_at)
                                              & ~F.col("payment_method").eqNullSafe("cod"), F.lit(False)))
             .filter("unsent or lines > recorded")
             .select("order_id", "line_type", "recorded_at", "unsent", (F.col("lines") - F.col("recorded")).alias("surplus")))
    # Only orders with missed lines reach the ranking, each no larger than one order.
    latest_first = Window.partitionBy("order_id", "line_type").orderBy(F.desc("order_item_id"))
    return (lines.join(pairs, ["order_id", "line_type"])
            .withColumn("place", F.row_number().over(latest_first))
            .filter("unsent or place <= surplus")
            .select("order_item_id", "order_id", "line_type", "recorded_at",
                    F.when(F.col("unsent"), "paid_later").otherwise("added_later").alias("reason")))
