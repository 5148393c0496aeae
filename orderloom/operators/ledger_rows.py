"""Ledger rows a run appends: one per exported regular or shipping line, and plan counters.

Plan counters are order-dependent: the lines of one order are applied one
after another, each seeing the counters the previous line left.  That walk
is a fold over the order's plan lines in item-id order, run JVM-side with
``aggregate`` over the order's sorted lines.  A group holds only the plan
lines one order has in one run, which the shop's order size bounds.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.functions import plan_terms
from orderloom.profiles import StoreProfile

RECORDED_TYPES = ("regular", "shipping")


def ts_literal(ts: dt.datetime) -> Column:
    """A zone-less timestamp literal for ``ts``."""
    return F.lit(ts.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")


def recorded_statuses(profile: StoreProfile) -> tuple[str, ...]:
    """Statuses whose lines reach some feed of the store."""
    return tuple(dict.fromkeys(profile.feed_statuses + profile.payment_statuses))


def line_ledger_rows(lines: DataFrame, profile: StoreProfile, run_ts: dt.datetime) -> DataFrame:
    """One processed row per pending regular or shipping line (order id 0 is never recorded).

    With ``ledger_scope='exported'`` only lines of orders whose status lets
    them reach a feed are recorded, so unpaid orders are sent once paid.
    """
    rows = lines.filter(F.col("line_type").isin(*RECORDED_TYPES) & (F.col("order_id") != 0))
    if profile.ledger_scope == "exported":
        rows = rows.filter(F.col("status").isin(*recorded_statuses(profile)))
    return rows.select(
        "order_item_id", "order_id", "invoice_no", F.lit("1").alias("processed"),
        ts_literal(run_ts).alias("processed_date"), F.col("line_type").alias("order_type"),
        F.lit(None).cast("int").alias("order_qty"), F.lit(None).cast("int").alias("processed_qty"),
        F.lit(None).cast("int").alias("remaining_qty"))


_STATE = "struct<has:boolean,processed:string,processed_date:timestamp_ntz,order_qty:int,processed_qty:int,remaining_qty:int>"


def _step(run_ts: dt.datetime):
    def step(acc: Column, line: Column) -> Column:
        opened = F.struct(
            F.lit(True).alias("has"), F.lit("1").alias("processed"),
            ts_literal(run_ts).alias("processed_date"), line["order_qty"].alias("order_qty"),
            F.lit(1).alias("processed_qty"), (line["order_qty"] - 1).alias("remaining_qty"))
        delivered = F.coalesce(acc["processed_qty"], F.lit(0)) + 1
        remaining = F.coalesce(acc["remaining_qty"], F.lit(0)) - 1
        bonus_due = delivered == line["months"]
        advanced = F.struct(
            F.lit(True).alias("has"), acc["processed"].alias("processed"),
            acc["processed_date"].alias("processed_date"), acc["order_qty"].alias("order_qty"),
            F.when(bonus_due, delivered + line["bonus"]).otherwise(delivered).alias("processed_qty"),
            F.when(bonus_due, F.lit(0)).otherwise(remaining).alias("remaining_qty"))
        return F.when(acc["has"], advanced).otherwise(opened).cast(_STATE)
    return step


def subscription_rows(lines: DataFrame, state: DataFrame, run_ts: dt.datetime) -> DataFrame:
    """Final plan counters of each order touched by the run, with ``opened``.

    ``lines`` are the run's order lines, carrying each line's ``plan_sku`` (the
    variation's last stored SKU), and ``state`` each order's latest
    subscription ledger row.  Lines whose variation has no plan SKU are not
    recorded.  Without prior state the first line opens the plan; every
    further line advances it, and reaching the plan's months adds its bonus
    and clears the remainder.
    """
    plan_lines = (lines.filter((F.col("line_type") == "subscription") & (F.col("order_id") != 0)
                               & F.col("plan_sku").isNotNull() & (F.col("plan_sku") != ""))
                  .withColumn("terms", plan_terms("plan_sku"))
                  .select("order_id", "invoice_no", "order_item_id", "terms.months", "terms.bonus",
                          "terms.order_qty"))
    per_order = plan_lines.groupBy("order_id", "invoice_no").agg(
        F.array_sort(F.collect_list(F.struct("order_item_id", "months", "bonus", "order_qty"))).alias("steps"),
        F.max("order_item_id").alias("order_item_id"))
    prior = state.select("order_id", F.struct(
        F.lit(True).alias("has"), "processed", "processed_date", "order_qty", "processed_qty",
        "remaining_qty").cast(_STATE).alias("prior"))
    joined = per_order.join(prior, "order_id", "left")
    start = F.coalesce(F.col("prior"), F.struct(
        F.lit(False).alias("has"), F.lit(None).cast("string").alias("processed"),
        F.lit(None).cast("timestamp_ntz").alias("processed_date"), F.lit(None).cast("int").alias("order_qty"),
        F.lit(None).cast("int").alias("processed_qty"), F.lit(None).cast("int").alias("remaining_qty")
    ).cast(_STATE))
    final = F.aggregate("steps", start, _step(run_ts))
    return joined.select(
        "order_item_id", "order_id", "invoice_no",
        final["processed"].alias("processed"), final["processed_date"].alias("processed_date"),
        F.lit("subscription").alias("order_type"),
        final["order_qty"].alias("order_qty"), final["processed_qty"].alias("processed_qty"),
        final["remaining_qty"].alias("remaining_qty"),
        F.col("prior").isNull().alias("opened"))


def with_sequence(rows: DataFrame, after_seq: int | Column) -> DataFrame:
    """Give appended rows ledger_seq values above every existing one.

    Each appended row stems from one order line (a plan row from its order's
    last plan line), so ``after_seq + order_item_id`` is unique within the
    run, greater than all earlier rows, and the same on every retry.
    """
    base = after_seq if isinstance(after_seq, Column) else F.lit(after_seq)
    return rows.withColumn("ledger_seq", base + F.col("order_item_id"))
