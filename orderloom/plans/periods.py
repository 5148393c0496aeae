"""Reports over periods: tax per rate, export delays, and distinct buyers for any range of months."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderloom.functions import as_decimal, as_integer, trimmed
from orderloom.plans.common import item_values, month_of, post_values, shop_orders
from orderloom.session import materialize, shared_work_root
from orderloom.sources.shop import Shop, read_shop

# A line's tax breakdown is nested text; its "total" group lists a rate and an amount in turn, for example
#   a:2:{s:5:"total";a:2:{i:4;s:4:"1.95";i:7;d:0.5;}s:8:"subtotal";a:1:{i:4;s:4:"1.95";}}
# The numbers before texts and groups are lengths, which are often wrong and not used.
_RATE = r'(?:i:([^;"{}]*)|s:[0-9]+:"([^"]*)")'
_AMOUNT = r'(?:s:[0-9]+:"([^"]*)"|[di]:([^;"{}]*))'
TAX_ENTRY = f"{_RATE};{_AMOUNT};"
TAX_TOTALS = r's:[0-9]+:"total";a:[0-9]+:\{((?:' + TAX_ENTRY.replace("(i", "(?:i").replace("([", "(?:[") + r")*+)\}"
EXPONENT = r"^-?[0-9]+(\.[0-9]*)?[eE][+-]?[0-9]+$"
# 2^14 registers put the estimate of distinct buyers within 1 % or so of the truth.
SKETCH_SIZE = 14


def _in_shared_folder(spark: SparkSession, job: str) -> str:
    return f"{shared_work_root(spark)}/orderloom/{job}/{uuid.uuid4().hex}"


def has_tax_totals(text: Column) -> Column:
    """Whether a stored tax breakdown has a complete "total" group, which may be empty."""
    return F.coalesce(text.rlike(TAX_TOTALS), F.lit(False))


def tax_totals(text: Column) -> Column:
    """The rates and amounts of a breakdown's "total" group, as text: array<struct<rate, amount>>."""
    group = F.regexp_extract(text, TAX_TOTALS, 1)

    def either(a: int, b: int) -> Column:  # the part that did not match is empty
        return F.zip_with(F.regexp_extract_all(group, F.lit(TAX_ENTRY), F.lit(a)),
                          F.regexp_extract_all(group, F.lit(TAX_ENTRY), F.lit(b)), lambda x, y: F.concat(x, y))
    return F.zip_with(either(1, 2), either(3, 4), lambda rate, amount: F.struct(rate.alias("rate"), amount.alias("amount")))


def _tax_amount(text: str) -> Column:
    """Numbers as text, also with an exponent; anything else counts as 0."""
    with_exponent = F.when(trimmed(text).rlike(EXPONENT), trimmed(text).try_cast("decimal(28,6)"))
    return F.coalesce(as_decimal(text, 28, 6), with_exponent, F.lit(0)).cast("decimal(28,6)")


def taxed_items(shop: Shop) -> DataFrame:
    """Lines, fees and tax items of paid orders with what they say about tax."""
    items = shop.order_items.filter(F.col("order_item_type").isin("line_item", "fee", "tax"))
    keys = {"_line_tax_data": "breakdown", "rate_id": "rate_text", "tax_amount": "amount_text"}
    return (items.join(shop_orders(shop, paid_only=True), "order_id").join(item_values(shop.item_meta, keys), "order_item_id", "left")
            .select("order_item_id", "order_id", month_of("post_date").alias("month"), F.col("order_item_type") == "tax", *keys.values())
            .toDF("order_item_id", "order_id", "month", "is_tax", *keys.values()))


def broken_breakdowns(items: DataFrame) -> DataFrame:
    """Lines whose stored breakdown cannot be read."""
    unread = ~F.col("is_tax") & F.col("breakdown").isNotNull() & ~has_tax_totals(F.col("breakdown"))
    return items.filter(unread).select("order_item_id", "order_id", "breakdown")


def tax_by_rate(items: DataFrame) -> DataFrame:
    """Tax per order and rate as the lines break it down, beside what the order's tax items say."""
    entries = items.filter(~F.col("is_tax") & has_tax_totals(F.col("breakdown"))).select(
        "order_id", "month", F.inline(tax_totals(F.col("breakdown"))))
    none = F.lit(None).cast("decimal(28,6)")
    lines = entries.select("order_id", "month", as_integer("rate").alias("rate_id"), _tax_amount("amount").alias("line_tax"), none.alias("item_tax"))
    taxes = items.filter("is_tax").select("order_id", "month", as_integer("rate_text").alias("rate_id"), none.alias("line_tax"),
                                          _tax_amount("amount_text").alias("item_tax"))
    return (lines.union(taxes).filter(F.col("rate_id").isNotNull()).groupBy("order_id", "rate_id", "month")
            .agg(F.sum("line_tax").cast("decimal(28,6)").alias("line_tax"), F.sum("item_tax").cast("decimal(28,6)").alias("item_tax")))


def line_tax_by_rate(spark: SparkSession, shop_dir: str) -> DataFrame:
    """Tax per paid order and rate from lines and from tax items; unreadable lines go to a table of their own."""
    items = materialize(taxed_items(read_shop(spark, shop_dir)))
    broken_breakdowns(items).write.parquet(_in_shared_folder(spark, "quarantine/line_tax_by_rate"))
    return tax_by_rate(items)


def export_delays(shop: Shop) -> DataFrame:
    """Per order, the first run that could have exported it, the day that did, and the days between.

    A run is a date with ledger rows and takes place at the earliest of them.
    An order's first possible run is that of its own date, if it came later in
    the day, or else that of the next date with a run.  The latter is looked up
    by date in a table as long as the calendar, so there is no range join.
    """
    orders = shop_orders(shop).select("order_id", "post_date", F.to_date("post_date").alias("day"))
    runs = shop.ledger.groupBy(F.to_date("processed_date").alias("day")).agg(F.min("processed_date").alias("run_at"))
    days = orders.select("day").distinct().join(runs, "day", "full")
    later = Window.orderBy("day").rowsBetween(1, Window.unboundedFollowing)
    calendar = days.withColumn("next_run", F.min(F.when(F.col("run_at").isNotNull(), F.col("day"))).over(later))
    exported = shop.ledger.filter(F.col("processed") == "1").groupBy("order_id").agg(F.to_date(F.min("processed_date")).alias("exported_on"))
    possible = F.when(F.col("run_at") > F.col("post_date"), F.col("day")).otherwise(F.col("next_run"))
    return (orders.join(calendar, "day").join(exported, "order_id", "left").withColumn("possible_on", possible)
            .select("order_id", "possible_on", "exported_on", F.date_diff("exported_on", "possible_on").alias("delay_days")))


def export_delay_by_order(spark: SparkSession, shop_dir: str) -> DataFrame:
    """How many days each order waited between its first possible export and the actual one."""
    return export_delays(read_shop(spark, shop_dir))


def monthly_buyer_summaries(shop: Shop) -> DataFrame:
    """(month, orders, sketch): paid orders, and a sketch of their buyers' e-mails of 16 kB at most."""
    emails = post_values(shop.post_meta, {"_billing_email": "email"})
    email = F.lower(trimmed("email"))
    return (shop_orders(shop, paid_only=True).join(emails, "order_id", "left").groupBy(month_of("post_date").alias("month"))
            .agg(F.count(F.lit(1)).alias("orders"), F.hll_sketch_agg(F.when(email != "", email), SKETCH_SIZE).alias("sketch")))


def buyers_between(summaries: DataFrame) -> DataFrame:
    """Orders and distinct buyers from each month to each later one, from the monthly summaries alone.

    Sketches are merged step by step: a period takes that of the month before
    and adds one.
    """
    starts = summaries.select(F.col("month").alias("from_month"))
    so_far = Window.partitionBy("from_month").orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    return (starts.join(summaries, F.col("month") >= F.col("from_month"))
            .select("from_month", F.col("month").alias("to_month"), F.sum("orders").over(so_far).alias("orders"),
                    F.hll_sketch_estimate(F.hll_union_agg("sketch").over(so_far)).alias("buyers")))


def buyers_for_any_period(spark: SparkSession, shop_dir: str) -> DataFrame:
    """Store a summary per month, and answer every period from the stored summaries."""
    path = _in_shared_folder(spark, "buyer_summaries")
    monthly_buyer_summaries(read_shop(spark, shop_dir)).coalesce(1).write.parquet(path)
    return buyers_between(spark.read.parquet(path))
