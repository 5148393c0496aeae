"""Lookup tables, each reduced to one row per key before anything joins it.

Reducing first (with ``min_by``/``max_by``) means a join never fans out and
the lookup side of a join never carries a hot key: repeated rows collapse in
the map-side partial aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.functions import as_integer, first_role, plan_terms, tax_code


def skus(post_meta: DataFrame) -> DataFrame:
    """(post_id, first_sku, last_sku) for every post with a '_sku' row.

    first_sku is the value with the lowest meta_id, last_sku the highest;
    both are kept as stored, NULL and empty included.
    """
    return (post_meta.filter(F.col("meta_key") == "_sku")
            .groupBy("post_id")
            .agg(F.min_by("meta_value", "meta_id").alias("first_sku"),
                 F.max_by("meta_value", "meta_id").alias("last_sku")))


def customer_roles(user_meta: DataFrame, role_key: str = "wp_capabilities") -> DataFrame:
    """(user_id, role): each user's first role from the lowest-meta_id role map."""
    return (user_meta.filter(F.col("meta_key") == role_key)
            .groupBy("user_id")
            .agg(F.min_by("meta_value", "meta_id").alias("capabilities"))
            .select("user_id", first_role("capabilities").alias("role")))


def order_tax_codes(order_items: DataFrame) -> DataFrame:
    """(order_id, tax_code) from the label of each order's lowest-id tax item."""
    return (order_items.filter(F.col("order_item_type") == "tax")
            .groupBy("order_id")
            .agg(F.min_by("order_item_name", "order_item_id").alias("tax_label"))
            .select("order_id", tax_code("tax_label").alias("tax_code")))


def last_item_names(order_items: DataFrame, item_type: str, name_col: str,
                    id_col: str | None = None) -> DataFrame:
    """(order_id, [id_col,] name_col): the name of each order's highest-id item of a type."""
    aggs = [F.max_by("order_item_name", "order_item_id").alias(name_col)]
    if id_col:
        aggs.append(F.max("order_item_id").alias(id_col))
    return (order_items.filter(F.col("order_item_type") == item_type)
            .groupBy("order_id").agg(*aggs))


def order_tax_and_coupon(order_items: DataFrame) -> DataFrame:
    """(order_id, tax_code, coupon_code) from one pass over tax and coupon items.

    The tax code comes from the lowest-id tax item's label, the coupon from
    the highest-id coupon item; either is NULL when the order has none.
    """
    is_tax = F.col("order_item_type") == "tax"
    is_coupon = F.col("order_item_type") == "coupon"
    name, item = F.col("order_item_name"), F.col("order_item_id")
    return (order_items.filter(F.col("order_item_type").isin("tax", "coupon"))
            .groupBy("order_id")
            .agg(F.min_by(F.when(is_tax, name), F.when(is_tax, item)).alias("tax_label"),
                 F.max_by(F.when(is_coupon, name), F.when(is_coupon, item)).alias("coupon_code"))
            .select("order_id", tax_code("tax_label").alias("tax_code"), "coupon_code"))


def last_shipping_of_lines(lines: DataFrame) -> DataFrame:
    """(order_id, ship_item_id, shipping_code, shipping_cost, shipping_has_cost) from shipping lines.

    ``lines`` must hold every shipping item of the orders concerned, with
    ``cost_last`` and ``has_cost`` from the item attributes; pending lines do,
    because lines are pending per order and type.
    """
    last = F.max_by(F.struct(F.col("order_item_id").alias("ship_item_id"),
                             F.col("order_item_name").alias("shipping_code"),
                             F.col("cost_last").alias("shipping_cost"),
                             F.col("has_cost").alias("shipping_has_cost")),
                    "order_item_id")
    return (lines.filter(F.col("order_item_type") == "shipping")
            .groupBy("order_id").agg(last.alias("s")).select("order_id", "s.*"))


def order_coupons(order_items: DataFrame) -> DataFrame:
    """(order_id, coupon_code): the name of each order's last coupon item."""
    return last_item_names(order_items, "coupon", "coupon_code")


def item_costs(item_meta: DataFrame) -> DataFrame:
    """(order_item_id, cost): the highest-meta_id 'cost' value of each item, as stored."""
    return (item_meta.filter(F.col("meta_key") == "cost")
            .groupBy("order_item_id")
            .agg(F.max_by("meta_value", "meta_id").alias("cost")))


def order_shipping_price(order_items: DataFrame, item_meta: DataFrame) -> DataFrame:
    """(order_id, ship_item_id, shipping_code, shipping_cost, has_cost) per order with shipping.

    Every shipping line of an order is priced from its last shipping item.
    """
    last = last_item_names(order_items, "shipping", "shipping_code", id_col="ship_item_id")
    costs = (item_costs(item_meta.join(last.select(F.col("ship_item_id").alias("order_item_id")),
                                       "order_item_id", "left_semi"))
             .withColumn("has_cost", F.lit(True)))
    return (last.join(costs, last.ship_item_id == costs.order_item_id, "left")
            .select("order_id", "ship_item_id", "shipping_code",
                    F.col("cost").alias("shipping_cost"),
                    F.coalesce("has_cost", F.lit(False)).alias("has_cost")))


def order_affiliate_amounts(referrals: DataFrame) -> DataFrame:
    """(order_id, affiliate_amount): the amount of each order's last shop referral.

    Only context 'woocommerce' with an integer reference counts; amounts are
    not summed, and a NULL amount shows as ''.
    """
    return (referrals.filter(F.col("context") == "woocommerce")
            .select(as_integer("reference").alias("order_id"), "amount", "referral_id")
            .filter(F.col("order_id").isNotNull())
            .groupBy("order_id")
            .agg(F.coalesce(F.max_by("amount", "referral_id"), F.lit("")).alias("affiliate_amount")))


def subscription_state(ledger: DataFrame) -> DataFrame:
    """Each order's latest subscription ledger row (highest ledger_seq), whatever its flag."""
    latest = F.max_by(F.struct("processed", "processed_date", "order_qty", "processed_qty",
                               "remaining_qty"), "ledger_seq")
    return (ledger.filter(F.col("order_type") == "subscription")
            .groupBy("order_id").agg(latest.alias("s"))
            .select("order_id", "s.*"))


def subscription_plans(post_meta: DataFrame) -> DataFrame:
    """(post_id, plan_sku, months, bonus, order_qty) from each post's last non-empty SKU."""
    return (skus(post_meta)
            .filter(F.col("last_sku").isNotNull() & (F.col("last_sku") != ""))
            .select("post_id", F.col("last_sku").alias("plan_sku"),
                    plan_terms("last_sku").alias("t"))
            .select("post_id", "plan_sku", "t.months", "t.bonus", "t.order_qty"))
