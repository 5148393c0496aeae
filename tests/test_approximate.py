"""Approximate jobs stay within their stated error against exact answers."""

from __future__ import annotations

from pyspark.sql import functions as F

from orderloom.plans import analytics
from orderloom.plans.common import month_of, post_values, shop_orders
from orderloom.functions import as_double
from orderloom.sources.shop import read_shop


def test_distinct_buyers_within_five_percent(spark, data_dir):
    shop_dir = f"{data_dir}/sf0.01"
    approx = {r["month"]: (r["orders"], r["buyers"])
              for r in analytics.approx_distinct_buyers_by_month(spark, shop_dir).collect()}
    shop = read_shop(spark, shop_dir)
    emails = post_values(shop.post_meta, {"_billing_email": "e"})
    exact = (shop_orders(shop, paid_only=True).join(emails, "order_id", "left")
             .withColumn("email", F.lower(F.trim("e")))
             .groupBy(month_of("post_date").alias("month"))
             .agg(F.count(F.lit(1)).alias("orders"),
                  F.count_distinct(F.when(F.col("email") != "", F.col("email"))).alias("buyers")))
    exact = {r["month"]: (r["orders"], r["buyers"]) for r in exact.collect()}
    assert approx.keys() == exact.keys()
    for month, (orders, buyers) in exact.items():
        assert approx[month][0] == orders
        assert abs(approx[month][1] - buyers) <= 0.05 * buyers


def test_order_total_quantiles_within_one_percent_rank(spark, data_dir):
    shop_dir = f"{data_dir}/sf0.01"
    approx = {r["month"]: r for r in analytics.approx_order_total_quantiles(spark, shop_dir).collect()}
    shop = read_shop(spark, shop_dir)
    totals = (shop_orders(shop).join(post_values(shop.post_meta, {"_order_total": "t"}), "order_id", "left")
              .select(month_of("post_date").alias("month"), as_double("t").alias("v"))
              .filter(F.col("v").isNotNull()))
    by_month = {}
    for r in totals.collect():
        by_month.setdefault(r["month"], []).append(r["v"])
    assert approx.keys() == by_month.keys()
    for month, values in by_month.items():
        values.sort()
        n = len(values)
        assert approx[month]["orders"] == n
        for q, got in ((0.5, approx[month]["p50"]), (0.95, approx[month]["p95"])):
            lo = sum(1 for v in values if v < got)
            hi = sum(1 for v in values if v <= got)
            target = q * n
            assert lo - 0.01 * n <= target <= hi + 0.01 * n + 1
