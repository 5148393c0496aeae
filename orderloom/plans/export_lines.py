"""Jobs that expose each step of building export lines, one DataFrame per step.

They are the pieces of the export run, runnable on their own for inspection
and reconciliation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.functions import as_double, as_integer, card_brand, unit_price
from orderloom.operators import lookups
from orderloom.operators.eav import ITEM_KEYS, ORDER_KEYS, item_attributes
from orderloom.operators.lines import (
    item_codes,
    classified_lines,
    exportable_items as exportable,
    first_pending_items,
    order_headers,
    open_lines,
    order_lines,
    processed_keys,
    with_sku,
)
from orderloom.plans.common import item_values, post_values, shop_orders
from orderloom.profiles import CA, US, StoreProfile
from orderloom.session import materialize
from orderloom.sources.shop import Shop, read_shop, read_table


def has_enough_pending(lines: DataFrame, minimum: int) -> bool:
    """Whether at least ``minimum`` lines are pending; stops scanning once it knows."""
    return lines.limit(minimum).count() >= minimum


def exportable_items(spark: SparkSession, shop_dir: str) -> DataFrame:
    """Order items of type 'line_item' or 'shipping', columns unchanged."""
    items = exportable(read_table(spark, shop_dir, "order_items"))
    return items.select("order_item_id", "order_id", "order_item_name", "order_item_type")


def attach_order_header(spark: SparkSession, shop_dir: str) -> DataFrame:
    """Export lines with their order's date and status; refund and orphan lines drop out."""
    shop = read_shop(spark, shop_dir)
    return (exportable(shop.order_items).join(order_headers(shop.posts), "order_id", "inner")
            .select("order_item_id", "order_id", "order_item_type", "post_date", "post_status"))


def classify_lines(spark: SparkSession, shop_dir: str) -> DataFrame:
    """Ledger type of every export line: shipping, subscription or regular."""
    return classified_lines(read_shop(spark, shop_dir)).select("order_item_id", "order_id", "line_type")


def flatten_item_attributes(spark: SparkSession, shop_dir: str) -> DataFrame:
    """One row per order item with its eight export attributes as untrimmed text."""
    shop = read_shop(spark, shop_dir)
    attrs = item_attributes(shop.item_meta).select("order_item_id", *ITEM_KEYS.values())
    return shop.order_items.select("order_item_id").join(attrs, "order_item_id", "left")


def flatten_order_attributes(spark: SparkSession, shop_dir: str) -> DataFrame:
    """One row per shop order with its date, status and export attributes as untrimmed text."""
    shop = read_shop(spark, shop_dir)
    values = post_values(shop.post_meta.join(
        shop_orders(shop).select(F.col("order_id").alias("post_id")), "post_id", "left_semi"), ORDER_KEYS)
    return shop_orders(shop).join(values, "order_id", "left").select(
        "order_id", "post_date", "post_status", *ORDER_KEYS.values())


def product_skus(spark: SparkSession, shop_dir: str) -> DataFrame:
    """First and last stored SKU of every post that has one."""
    return lookups.skus(read_table(spark, shop_dir, "post_meta"))


def ledger_processed_keys(spark: SparkSession, shop_dir: str) -> DataFrame:
    """Distinct (order, type) pairs that earlier runs marked as handled."""
    keys = processed_keys(read_table(spark, shop_dir, "ledger"))
    return keys.select("order_id", F.col("line_type").alias("order_type"))


def pending_lines(spark: SparkSession, shop_dir: str) -> DataFrame:
    """Lines with an order header whose order and type the ledger has not marked processed."""
    return open_lines(read_shop(spark, shop_dir)).select(
        "order_item_id", "order_id", "order_item_type", "line_type", "post_status")


def run_summary_of(shop, ledger: DataFrame | None = None, minimum: int = 2) -> DataFrame:
    """One row: lines scanned, lines with a header, lines pending, and whether a run exports."""
    ledger = shop.ledger if ledger is None else ledger
    headers = order_headers(shop.posts).select("order_id", F.lit(True).alias("has_header"))
    done = processed_keys(ledger).withColumn("done", F.lit(True))
    lines = (classified_lines(shop).select("order_id", "line_type")
             .join(headers, "order_id", "left")
             .join(done, ["order_id", "line_type"], "left"))
    has_header = F.coalesce("has_header", F.lit(False))
    counts = lines.agg(F.count(F.lit(1)).alias("lines_scanned"),
                       F.count_if(has_header).alias("lines_with_header"),
                       F.count_if(has_header & F.col("done").isNull()).alias("lines_pending"))
    return counts.withColumn("should_run", F.col("lines_pending") >= minimum)


def run_summary(spark: SparkSession, shop_dir: str) -> DataFrame:
    """Counts that decide whether a run exports; the gate opens above one pending line."""
    return run_summary_of(read_shop(spark, shop_dir))


def payment_flags(spark: SparkSession, shop_dir: str) -> DataFrame:
    """'P' on each order's lowest pending item, 'NP' on its other pending lines."""
    lines = open_lines(read_shop(spark, shop_dir))
    firsts = first_pending_items(lines)
    return (lines.join(firsts, "order_id", "inner")
            .select("order_item_id", "order_id",
                    F.when(F.col("order_item_id") == F.col("first_item_id"), "P")
                    .otherwise("NP").alias("payment_flag")))


def payments_minimal_us(spark: SparkSession, shop_dir: str) -> DataFrame:
    """Paid orders not yet exported, and what was charged: a cut-down US payments feed.

    One row per paid order with pending lines, describing its lowest pending
    line.  Rows come back only when the run gate is open.
    """
    shop = read_shop(spark, shop_dir)
    lines = materialize(open_lines(shop))
    if not has_enough_pending(lines, US.min_pending_lines):
        lines = lines.limit(0)
    paid = lines.filter(F.col("post_status").isin(*US.payment_statuses))
    first = F.min_by(F.struct("order_item_id", "order_item_type", "post_date"), "order_item_id")
    firsts = materialize(paid.groupBy("order_id").agg(first.alias("f")).select("order_id", "f.*"))
    amounts = item_values(shop.item_meta.join(firsts.select("order_item_id"), "order_item_id", "left_semi"),
                          {"_qty": "qty", "_line_total": "line_total"})
    firsts = firsts.join(amounts, "order_item_id", "left")
    order_ids = firsts.select("order_id")
    totals = post_values(shop.post_meta.join(order_ids.withColumnRenamed("order_id", "post_id"),
                                             "post_id", "left_semi"), {"_order_total": "order_total"})
    shipping = lookups.order_shipping_price(shop.order_items.join(order_ids, "order_id", "left_semi"),
                                            shop.item_meta)
    is_shipping = F.col("order_item_type") == "shipping"
    return (firsts.join(totals, "order_id", "left").join(shipping, "order_id", "left")
            .select(F.concat(F.lit(US.invoice_prefix), F.col("order_id").cast("string")).alias("invoice_no"),
                    F.col("post_date").alias("order_date"),
                    "order_item_id",
                    F.when(is_shipping, F.lit("1")).otherwise(F.col("qty")).alias("qty"),
                    F.when(is_shipping, F.coalesce(as_double("shipping_cost"), F.lit(0.0)))
                    .otherwise(unit_price(F.col("line_total"), F.col("qty"))).alias("unit_price"),
                    "order_total"))


def order_lines_us(spark: SparkSession, shop_dir: str) -> DataFrame:
    """The enriched US order-line record, one row per pending line."""
    return order_lines(read_shop(spark, shop_dir), US)


def order_lines_ca(spark: SparkSession, shop_dir: str) -> DataFrame:
    """The enriched CA order-line record, one row per pending line."""
    return order_lines(read_shop(spark, shop_dir), CA)


def customer_roles(spark: SparkSession, shop_dir: str) -> DataFrame:
    """Each user's first role from the lowest-meta_id role map."""
    return lookups.customer_roles(read_table(spark, shop_dir, "user_meta"))


def line_models(shop, profile: StoreProfile) -> DataFrame:
    """(order_item_id, model, warehouse_sku) of every product line under a store's SKU rules."""
    lines = classified_lines(shop).filter(F.col("order_item_type") == "line_item")
    if profile.prefer_variation_sku:
        ids = item_values(shop.item_meta, {"_variation_id": "variation_id"})
        lines = lines.join(ids, "order_item_id", "left").withColumn("variation_ref", as_integer("variation_id"))
        lines = with_sku(lines, "variation_ref", lookups.skus(shop.post_meta), "variation_sku", "plan_sku")
    model, warehouse_sku = item_codes(profile)
    return lines.select("order_item_id", model.alias("model"), warehouse_sku.alias("warehouse_sku"))


def line_models_us(spark: SparkSession, shop_dir: str) -> DataFrame:
    """US report model and warehouse item code of each product line."""
    return line_models(read_shop(spark, shop_dir), US)


def line_models_ca(spark: SparkSession, shop_dir: str) -> DataFrame:
    """CA report model and warehouse item code of each product line."""
    return line_models(read_shop(spark, shop_dir), CA)


def order_tax_codes(spark: SparkSession, shop_dir: str) -> DataFrame:
    """Each order's tax code from the label of its lowest-id tax item."""
    return lookups.order_tax_codes(read_table(spark, shop_dir, "order_items"))


def order_shipping_price(spark: SparkSession, shop_dir: str) -> DataFrame:
    """Name and cost of each order's last shipping item, which prices all its shipping lines."""
    shop = read_shop(spark, shop_dir)
    return lookups.order_shipping_price(shop.order_items, shop.item_meta)


def order_coupons(spark: SparkSession, shop_dir: str) -> DataFrame:
    """The coupon code shown on every line of an order: its last coupon, '' if none."""
    items = read_table(spark, shop_dir, "order_items")
    is_coupon = F.col("order_item_type") == "coupon"
    last = F.max_by(F.when(is_coupon, F.col("order_item_name")), F.when(is_coupon, F.col("order_item_id")))
    return items.groupBy("order_id").agg(F.coalesce(last, F.lit("")).alias("coupon_code"))


def order_affiliate_amounts(spark: SparkSession, shop_dir: str) -> DataFrame:
    """Affiliate amount shown for an order: its last shop referral's amount."""
    return lookups.order_affiliate_amounts(read_table(spark, shop_dir, "referrals"))


def unit_prices(spark: SparkSession, shop_dir: str) -> DataFrame:
    """Unit price of each product line: total over quantity when the total is positive."""
    shop = read_shop(spark, shop_dir)
    items = shop.order_items.filter(F.col("order_item_type") == "line_item").select("order_item_id")
    return (items.join(item_attributes(shop.item_meta), "order_item_id", "left")
            .select("order_item_id", unit_price(F.col("line_total"), F.col("qty")).alias("unit_price")))


def invoice_numbers_of(posts: DataFrame, prefix: str) -> DataFrame:
    return order_headers(posts).select(
        "order_id", F.concat(F.lit(prefix), F.col("order_id").cast("string")).alias("invoice_no"))


def invoice_numbers(spark: SparkSession, shop_dir: str, prefix: str = US.invoice_prefix) -> DataFrame:
    """Invoice number of every shop order under a store prefix ('WUS-' by default)."""
    return invoice_numbers_of(read_table(spark, shop_dir, "posts"), prefix)


def party_names(spark: SparkSession, shop_dir: str) -> DataFrame:
    """Billing, shipping and payer names as the feeds print them, untrimmed."""
    shop = read_shop(spark, shop_dir)
    keys = {k: k.lstrip("_") for k in ("_billing_company", "_billing_first_name", "_billing_last_name",
                                       "_shipping_company", "_shipping_first_name", "_shipping_last_name")}
    values = post_values(shop.post_meta, keys)
    v = {name: F.coalesce(F.col(name), F.lit("")) for name in keys.values()}
    return shop_orders(shop).join(values, "order_id", "left").select(
        "order_id",
        F.concat_ws(" ", v["billing_company"], v["billing_first_name"], v["billing_last_name"]).alias("bill_name"),
        F.concat_ws(" ", v["shipping_company"], v["shipping_first_name"], v["shipping_last_name"]).alias("ship_name"),
        F.concat_ws(" ", v["billing_first_name"], v["billing_last_name"]).alias("payer_name"))


def card_brands(spark: SparkSession, shop_dir: str) -> DataFrame:
    """Card brand label of every shop order from its stored card type."""
    shop = read_shop(spark, shop_dir)
    values = post_values(shop.post_meta, {"_wc_moneris_card_type": "card_type"})
    return (shop_orders(shop).join(values, "order_id", "left")
            .select("order_id", "card_type", card_brand("card_type").alias("card_brand")))


def shipping_lines(spark: SparkSession, shop_dir: str) -> DataFrame:
    """Pending shipping items as the pseudo-product lines the feeds show (all shipping flat)."""
    return shipping_lines_of(read_shop(spark, shop_dir))


def shipping_lines_of(shop: Shop) -> DataFrame:
    """A line per pending shipping item; all of an order's lines cost what its last shipping item costs."""
    lines = materialize(open_lines(shop).filter(F.col("order_item_type") == "shipping"))
    items = shop.order_items.join(lines.select("order_id"), "order_id", "left_semi")
    prices = lookups.order_shipping_price(items, shop.item_meta)
    cost_or_zero = F.when(F.col("has_cost"), F.col("shipping_cost")).otherwise(F.lit("0"))
    return lines.join(prices, "order_id", "left").select(
        "order_item_id", "order_id",
        F.lit("SHIPPING - FLAT").alias("model"),
        F.lit("SHIPPING - FLAT").alias("warehouse_sku"),
        F.when(F.col("order_item_name") == "Flat Rate", F.col("order_item_name"))
        .otherwise(F.lit("Wholesale Flat Rate")).alias("description"),
        F.lit("1").alias("qty"),
        F.lit("0").alias("item_tax"),
        cost_or_zero.alias("line_total"),
        cost_or_zero.alias("unit_price"),
        "shipping_code")


def packaging_rows(shop, profile: StoreProfile) -> DataFrame:
    """Packaging rows placed before the first eligible line of each retail order.

    Eligible lines are pending lines of orders whose status feeds the
    warehouse.  An order triggers unless its customer's first role is the
    wholesale role; guests and users without a role trigger.
    """
    lines = open_lines(shop).filter(F.col("post_status").isin(*profile.feed_statuses))
    firsts = lines.groupBy("order_id").agg(F.min("order_item_id").alias("trigger_item_id"))
    customers = post_values(shop.post_meta.join(firsts.select(F.col("order_id").alias("post_id")),
                                                "post_id", "left_semi"), {"_customer_user": "customer_user"})
    roles = lookups.customer_roles(shop.user_meta, profile.role_key)
    triggers = (firsts.join(customers, "order_id", "left")
                .withColumn("customer_ref", as_integer("customer_user")))
    triggers = (triggers.join(roles, triggers.customer_ref == roles.user_id, "left")
                .filter(F.coalesce("role", F.lit("")) != profile.wholesale_role))
    skus = F.array(*[F.lit(s) for s in profile.packaging_skus])
    return (triggers.select("order_id", "trigger_item_id", F.posexplode(skus).alias("pos", "sku"))
            .select("order_id", "trigger_item_id", (F.col("pos") + 1).cast("int").alias("row_seq"),
                    F.col("sku").alias("item"), F.col("sku").alias("description"),
                    F.lit("1").alias("qty"), F.lit("0.00").alias("price"),
                    F.lit("0.00").alias("amount"), F.lit("0.00").alias("tax")))


def packaging_rows_us(spark: SparkSession, shop_dir: str) -> DataFrame:
    """US packaging rows (postcard, then retail box) before each retail order's first line."""
    return packaging_rows(read_shop(spark, shop_dir), US)


def packaging_rows_ca(spark: SparkSession, shop_dir: str) -> DataFrame:
    """CA packaging row (retail box) before each retail order's first line."""
    return packaging_rows(read_shop(spark, shop_dir), CA)


def subscription_plans(spark: SparkSession, shop_dir: str) -> DataFrame:
    """Plan terms of every post whose last SKU is set: months, bonus and total deliveries."""
    return lookups.subscription_plans(read_table(spark, shop_dir, "post_meta"))


def subscription_state(spark: SparkSession, shop_dir: str) -> DataFrame:
    """Current plan counters of each order: its latest subscription ledger row."""
    return lookups.subscription_state(read_table(spark, shop_dir, "ledger"))

