"""Reporting jobs over the shop tables: revenue, products, customers, affiliates, tax, shipping.

Every job reads the whole history.  Aggregations are algebraic (counts,
sums, min/max) so Spark combines them map-side before the shuffle; a hot
product, customer or e-mail costs one partial row per map task.  Distinct
counts expand into a (key, value) shuffle that spreads such keys out.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderloom.functions import as_decimal, as_double, as_integer, tax_code, trimmed
from orderloom.operators import lookups
from orderloom.operators.ledger_rows import ts_literal
from orderloom.operators.lines import open_lines
from orderloom.plans.common import item_values, month_of, post_values, shop_orders
from orderloom.session import materialize
from orderloom.sources.shop import read_shop, read_table

# Run time used by jobs that measure against "now" when none is given.
DEFAULT_RUN_TS = dt.datetime(2024, 1, 1, 0, 0, 0)


def _order_totals(shop, paid_only: bool = False, extra_keys: dict | None = None) -> DataFrame:
    keys = {"_order_total": "order_total", **(extra_keys or {})}
    values = post_values(shop.post_meta, keys)
    return (shop_orders(shop, paid_only).join(values, "order_id", "left")
            .withColumn("total", as_decimal("order_total")))


def daily_order_revenue(spark: SparkSession, shop_dir: str) -> DataFrame:
    """Orders and revenue per calendar day and status, from stored order totals."""
    orders = _order_totals(read_shop(spark, shop_dir))
    return (orders.groupBy(F.to_date("post_date").alias("day"), "post_status")
            .agg(F.count(F.lit(1)).alias("orders"),
                 F.sum("total").alias("revenue"),
                 F.count_if(F.col("total").isNull()).alias("missing_totals")))


def _paid_product_lines(shop, statuses_table: DataFrame) -> DataFrame:
    items = shop.order_items.filter(F.col("order_item_type") == "line_item")
    values = item_values(shop.item_meta, {"_product_id": "product_id_text", "_qty": "qty_text",
                                          "_line_total": "line_total_text"})
    return (items.join(statuses_table, "order_id", "inner")
            .join(values, "order_item_id", "left")
            .select("order_item_id", "order_id", "post_date",
                    as_integer("product_id_text").alias("product_id"),
                    as_decimal("qty_text", 18, 4).alias("qty"),
                    as_decimal("line_total_text").alias("line_total"))
            .filter(F.col("product_id").isNotNull()))


def product_sales(spark: SparkSession, shop_dir: str) -> DataFrame:
    """Units and line revenue per product over paid orders (variations count under their product)."""
    shop = read_shop(spark, shop_dir)
    lines = _paid_product_lines(shop, shop_orders(shop, paid_only=True))
    return (lines.groupBy("product_id")
            .agg(F.count(F.lit(1)).alias("lines"),
                 F.count_distinct("order_id").alias("orders"),
                 F.sum("qty").alias("units"),
                 F.sum("line_total").alias("revenue")))


def top_products_by_month(spark: SparkSession, shop_dir: str, top: int = 10) -> DataFrame:
    """The ``top`` best-selling products of each month by units; ties go to the lower product id."""
    shop = read_shop(spark, shop_dir)
    lines = _paid_product_lines(shop, shop_orders(shop, paid_only=True)).filter(F.col("qty").isNotNull())
    monthly = lines.groupBy(month_of("post_date").alias("month"), "product_id").agg(F.sum("qty").alias("units"))
    rank = F.row_number().over(Window.partitionBy("month").orderBy(F.desc("units"), "product_id"))
    return (monthly.withColumn("rank", rank).filter(F.col("rank") <= top)
            .select("month", "rank", "product_id", "units"))


def refunded_units_by_product(spark: SparkSession, shop_dir: str) -> DataFrame:
    """Units and amount refunded per product, from refund line items tied to their order."""
    shop = read_shop(spark, shop_dir)
    refunds = (shop.posts.filter(F.col("post_type") == "shop_order_refund")
               .select(F.col("id").alias("order_id"), "post_date", "post_parent"))
    lines = _paid_product_lines(shop, refunds.drop("post_parent")).join(
        refunds.select("order_id", "post_parent"), "order_id", "inner")
    return (lines.groupBy("product_id")
            .agg(F.count(F.lit(1)).alias("refund_lines"),
                 F.count_distinct("order_id").alias("refunds"),
                 F.count_distinct("post_parent").alias("orders"),
                 (-F.sum("qty")).alias("units"),
                 (-F.sum("line_total")).alias("amount")))


def customer_order_history(spark: SparkSession, shop_dir: str) -> DataFrame:
    """Per customer account: paid orders, first and last order, and spend (guests as id 0)."""
    shop = read_shop(spark, shop_dir)
    orders = (_order_totals(shop, paid_only=True, extra_keys={"_customer_user": "customer_user"})
              .withColumn("customer_id", as_integer("customer_user"))
              .filter(F.col("customer_id").isNotNull()))
    return (orders.groupBy("customer_id")
            .agg(F.count(F.lit(1)).alias("orders"),
                 F.min("post_date").alias("first_order"),
                 F.max("post_date").alias("last_order"),
                 F.sum("total").alias("spend")))


def affiliate_commissions_by_month(spark: SparkSession, shop_dir: str) -> DataFrame:
    """Commission owed to each affiliate per month and referral status, every context."""
    referrals = read_table(spark, shop_dir, "referrals")
    return (referrals.groupBy("affiliate_id", month_of("date").alias("month"), "status")
            .agg(F.count(F.lit(1)).alias("referrals"),
                 F.sum(as_decimal("amount")).alias("commission"),
                 F.count_distinct(trimmed("reference")).alias("orders")))


def coupon_usage(spark: SparkSession, shop_dir: str) -> DataFrame:
    """Uses, orders and total discount per coupon code (codes compared trimmed, lower-case)."""
    shop = read_shop(spark, shop_dir)
    coupons = (shop.order_items.filter(F.col("order_item_type") == "coupon")
               .join(shop_orders(shop).select("order_id"), "order_id", "left_semi"))
    discounts = item_values(shop.item_meta, {"discount_amount": "discount_text"})
    return (coupons.join(discounts, "order_item_id", "left")
            .groupBy(F.lower(trimmed("order_item_name")).alias("code"))
            .agg(F.count(F.lit(1)).alias("uses"),
                 F.count_distinct("order_id").alias("orders"),
                 F.sum(as_decimal("discount_text")).alias("discount")))


def tax_by_code_month(spark: SparkSession, shop_dir: str) -> DataFrame:
    """Tax and shipping tax collected per tax code and month over paid orders."""
    shop = read_shop(spark, shop_dir)
    taxes = (shop.order_items.filter(F.col("order_item_type") == "tax")
             .join(shop_orders(shop, paid_only=True), "order_id", "inner"))
    amounts = item_values(shop.item_meta, {"tax_amount": "tax_text",
                                           "shipping_tax_amount": "shipping_tax_text"})
    return (taxes.join(amounts, "order_item_id", "left")
            .groupBy(month_of("post_date").alias("month"), tax_code("order_item_name").alias("tax_code"))
            .agg(F.count(F.lit(1)).alias("items"),
                 F.sum(as_decimal("tax_text")).alias("tax"),
                 F.sum(as_decimal("shipping_tax_text")).alias("shipping_tax")))


def shipping_method_mix(spark: SparkSession, shop_dir: str) -> DataFrame:
    """Use and average charge of each shipping method name (trimmed, lower-case)."""
    shop = read_shop(spark, shop_dir)
    shipping = (shop.order_items.filter(F.col("order_item_type") == "shipping")
                .join(shop_orders(shop).select("order_id"), "order_id", "left_semi"))
    costs = lookups.item_costs(shop.item_meta.join(shipping.select("order_item_id"),
                                                   "order_item_id", "left_semi"))
    mix = (shipping.join(costs, "order_item_id", "left")
           .withColumn("cost_value", as_decimal("cost"))
           .groupBy(F.lower(trimmed("order_item_name")).alias("method"))
           .agg(F.count(F.lit(1)).alias("items"),
                F.count("cost_value").alias("with_cost"),
                F.sum("cost_value").alias("total_cost")))
    return mix.withColumn("avg_cost", F.when(F.col("with_cost") > 0,
                                             F.col("total_cost").cast("double") / F.col("with_cost")))


def _order_emails(shop, paid_only: bool) -> DataFrame:
    values = post_values(shop.post_meta, {"_billing_email": "billing_email",
                                          "_customer_user": "customer_user",
                                          "_order_total": "order_total"})
    return (shop_orders(shop, paid_only).join(values, "order_id", "left")
            .withColumn("email", F.lower(trimmed("billing_email")))
            .withColumn("customer", as_integer("customer_user")))


def buyer_accounts_by_email(spark: SparkSession, shop_dir: str) -> DataFrame:
    """Orders, guest orders and distinct accounts behind each billing e-mail."""
    orders = _order_emails(read_shop(spark, shop_dir), paid_only=False)
    orders = orders.filter(F.col("email").isNotNull() & (F.col("email") != ""))
    return (orders.groupBy("email")
            .agg(F.count(F.lit(1)).alias("orders"),
                 F.count_if(F.col("customer") == 0).alias("guest_orders"),
                 F.count_distinct(F.when(F.col("customer") != 0, F.col("customer"))).alias("accounts"),
                 F.min("post_date").alias("first_order")))


def wholesale_retail_mix(spark: SparkSession, shop_dir: str) -> DataFrame:
    """Monthly paid orders and revenue split into wholesale, retail and guest buyers."""
    shop = read_shop(spark, shop_dir)
    orders = _order_emails(shop, paid_only=True)
    roles = lookups.customer_roles(shop.user_meta)
    segment = (F.when(F.col("customer") == 0, "guest")
               .when(F.col("role") == "wholesale_subscriber", "wholesale")
               .otherwise("retail"))
    return (orders.join(roles, orders.customer == roles.user_id, "left")
            .groupBy(month_of("post_date").alias("month"), segment.alias("segment"))
            .agg(F.count(F.lit(1)).alias("orders"),
                 F.sum(as_decimal("order_total")).alias("revenue")))


def approx_distinct_buyers_by_month(spark: SparkSession, shop_dir: str, rsd: float = 0.01) -> DataFrame:
    """Paid orders per month (exact) and distinct buyer e-mails (HyperLogLog++ estimate)."""
    orders = _order_emails(read_shop(spark, shop_dir), paid_only=True)
    email = F.when(F.col("email") != "", F.col("email"))
    return (orders.groupBy(month_of("post_date").alias("month"))
            .agg(F.count(F.lit(1)).alias("orders"),
                 F.approx_count_distinct(email, rsd).alias("buyers")))


def approx_order_total_quantiles(spark: SparkSession, shop_dir: str, accuracy: int = 10000) -> DataFrame:
    """Order count and approximate median and 95th percentile of order totals per month."""
    orders = _order_totals(read_shop(spark, shop_dir))
    orders = orders.withColumn("total_value", as_double("order_total")).filter(F.col("total_value").isNotNull())
    q = F.percentile_approx("total_value", [0.5, 0.95], accuracy)
    return (orders.groupBy(month_of("post_date").alias("month"))
            .agg(F.count(F.lit(1)).alias("orders"), q.alias("q"))
            .select("month", "orders", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p95")))


def ledger_daily_throughput(spark: SparkSession, shop_dir: str) -> DataFrame:
    """Ledger rows written per day and type: each run's volume and the days without one."""
    ledger = read_table(spark, shop_dir, "ledger")
    return (ledger.groupBy(F.to_date("processed_date").alias("day"), "order_type")
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.count_distinct("order_id").alias("orders"),
                 F.count_if(F.col("processed") == "1").alias("processed_1")))


def export_backlog_age(spark: SparkSession, shop_dir: str,
                       run_ts: dt.datetime = DEFAULT_RUN_TS) -> DataFrame:
    """Whole days each order with pending lines has waited at ``run_ts`` (negative if dated later)."""
    pending = open_lines(read_shop(spark, shop_dir))
    waited = F.timestamp_diff("MICROSECOND", F.col("post_date"), ts_literal(run_ts))
    return (pending.groupBy("order_id", "post_status", "post_date")
            .agg(F.count(F.lit(1)).alias("pending_lines"))
            .select("order_id", "post_status", "pending_lines",
                    F.floor(waited / F.lit(86_400_000_000)).cast("int").alias("days_waiting")))


def refund_adjusted_product_sales(spark: SparkSession, shop_dir: str) -> DataFrame:
    """Units and revenue per product and month of the original order, net of refunds.

    Sales are line items of shop orders that were paid (completed or
    processing) or later refunded; refunds are line items of refund posts,
    of those orders, counted in the month of the order they refund.
    """
    shop = read_shop(spark, shop_dir)
    sold_statuses = shop_orders(shop).filter(
        F.col("post_status").isin("wc-completed", "wc-processing", "wc-refunded"))
    sales = (_paid_product_lines(shop, sold_statuses)
             .groupBy(month_of("post_date").alias("month"), "product_id")
             .agg(F.sum("qty").alias("sold_units"), F.sum("line_total").alias("sold_revenue")))
    parents = sold_statuses.select(F.col("order_id").alias("post_parent"), F.col("post_date").alias("order_date"))
    refund_posts = (shop.posts.filter(F.col("post_type") == "shop_order_refund")
                    .select(F.col("id").alias("order_id"), "post_parent")
                    .join(parents, "post_parent", "inner")
                    .select("order_id", F.col("order_date").alias("post_date")))
    refunds = (_paid_product_lines(shop, refund_posts)
               .groupBy(month_of("post_date").alias("month"), "product_id")
               .agg((-F.sum("qty")).alias("refunded_units"), (-F.sum("line_total")).alias("refunded_amount")))
    both = sales.join(refunds, ["month", "product_id"], "full")
    return both.select(
        "month", "product_id", "sold_units", "sold_revenue", "refunded_units", "refunded_amount",
        (F.coalesce("sold_units", F.lit(0)) - F.coalesce("refunded_units", F.lit(0)))
        .cast("decimal(28,4)").alias("net_units"),
        (F.coalesce("sold_revenue", F.lit(0)) - F.coalesce("refunded_amount", F.lit(0)))
        .cast("decimal(28,2)").alias("net_revenue"))


def products_bought_together(spark: SparkSession, shop_dir: str) -> DataFrame:
    """Pairs of products in the same paid order, and how much more often than chance (lift).

    A product counts once per order.  Pairs are only formed within an order,
    so the work grows with the number of orders.
    """
    shop = read_shop(spark, shop_dir)
    lines = shop.order_items.filter(F.col("order_item_type") == "line_item").join(
        shop_orders(shop, paid_only=True), "order_id", "left_semi")
    products = item_values(shop.item_meta, {"_product_id": "product"})
    bought = materialize(lines.join(products, "order_item_id")
                         .select("order_id", as_integer("product").alias("product"))
                         .filter(F.col("product").isNotNull()).distinct())
    sales = bought.groupBy("product").agg(F.count(F.lit(1)).alias("orders"))
    total = bought.agg(F.count_distinct("order_id").alias("all_orders"))
    pairs = (bought.withColumnRenamed("product", "product_a")
             .join(bought.withColumnRenamed("product", "product_b"), "order_id")
             .filter(F.col("product_a") < F.col("product_b"))
             .groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("orders")))
    lift = F.col("orders").cast("double") * total.scalar() / (F.col("orders_a").cast("double") * F.col("orders_b"))
    return (pairs.join(sales.toDF("product_a", "orders_a"), "product_a")
            .join(sales.toDF("product_b", "orders_b"), "product_b")
            .select("product_a", "product_b", "orders", "orders_a", "orders_b", lift.alias("lift")))


def account_retention_by_cohort(spark: SparkSession, shop_dir: str) -> DataFrame:
    """How many accounts order again in the months after their first paid order, by that order's month."""
    shop = read_shop(spark, shop_dir)
    accounts = post_values(shop.post_meta, {"_customer_user": "customer"})
    monthly = (shop_orders(shop, paid_only=True).join(accounts, "order_id")
               .select(as_integer("customer").alias("account"), month_of("post_date").alias("month"))
               .filter(F.col("account") != 0)
               .groupBy("account", "month").agg(F.count(F.lit(1)).alias("orders")))
    months = monthly.withColumn("cohort", F.min("month").over(Window.partitionBy("account")))
    since = (12 * (F.year("month") - F.year("cohort")) + F.month("month") - F.month("cohort")).cast("int")
    active = months.groupBy("cohort", since.alias("months_since")).agg(
        F.count(F.lit(1)).alias("active"), F.sum("orders").alias("orders"))
    # Every account is active in its cohort's first month, so that month has the cohort's size.
    size = F.max(F.when(F.col("months_since") == 0, F.col("active"))).over(Window.partitionBy("cohort"))
    return (active.withColumn("accounts", size)
            .select("cohort", "months_since", "accounts", "active", "orders",
                    (F.col("active") / F.col("accounts")).alias("share")))
