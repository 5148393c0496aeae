"""A rebuilt ledger against one that nightly runs wrote, on a small hand-written shop."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from orderloom.operators.lines import open_lines
from orderloom.plans.exports import ExportLayout, export_run
from orderloom.plans.rebuild import rebuild_ledger
from orderloom.profiles import CA, US
from orderloom.sources.ledger_store import LedgerStore
from shopdata import ShopBuilder


def at(day, hour=12, minute=0):
    return dt.datetime(2024, 3, day, hour, minute)


@pytest.fixture(scope="module")
def history():
    """Six orders: the first night has one line and records nothing, a plan without terms stays pending."""
    b = ShopBuilder().product(900, "AB:1").product(901, "CD:2-sub").product(910, "CD:2/2m+1", "product_variation")
    b.order(1, "wc-pending", date=at(1)).line(10, 1, "Serum", 900)
    b.order(2, "wc-processing", date=at(3, 2, 14)).line(20, 2, "Serum", 900)
    b.order(3, "wc-processing", date=at(3, 2, 15)).line(30, 3, "plan", 901, 910).line(31, 3, "plan", 901, 0)
    b.item(32, 3, "shipping", "Flat Rate").item(33, 3, "shipping", "Express")
    b.order(4, "wc-completed", date=at(5)).line(40, 4, "plan", 901)
    b.order(5, "wc-failed", date=at(6)).line(50, 5, "Serum", 900)
    b.order(6, "wc-failed", date=at(7)).item(60, 6, "tax", "CA-ON-HST-1")
    return b


def rows(store):
    return sorted(tuple(r) for r in store.run_rows().collect())


def test_rebuilt_ledger_equals_nightly_runs(spark, scratch, history):
    shop = history.build(spark)
    layout = ExportLayout(f"{scratch}/nightly")
    for day in range(2, 9):
        ts = at(day, 2, 15)
        export_run(spark, shop.with_tables(posts=shop.posts.filter(F.col("post_date") < F.lit(ts.isoformat()).cast("timestamp_ntz"))), US, layout, ts)
    nightly = LedgerStore(spark, shop.ledger, layout.ledger_runs("US"))
    rebuilt = rebuild_ledger(spark, shop, US, ExportLayout(f"{scratch}/rebuilt"))
    assert rows(rebuilt) == rows(nightly)
    found = {(r.order_id, r.order_type): (r.processed_date, r.order_qty, r.processed_qty, r.remaining_qty) for r in rebuilt.run_rows().collect()}
    assert found == {
        (1, "regular"): (at(3, 2, 15), None, None, None), (2, "regular"): (at(3, 2, 15), None, None, None),
        (3, "subscription"): (at(4, 2, 15), 3, 1, 2), (3, "shipping"): (at(4, 2, 15), None, None, None),
        (5, "regular"): (at(7, 2, 15), None, None, None)}
    assert [r.order_id for r in open_lines(shop, rebuilt.read()).collect()] == [4]


def test_a_store_with_runs_is_left_alone(spark, scratch, history):
    shop, layout = history.build(spark), ExportLayout(scratch)
    rebuild_ledger(spark, shop, US, layout)
    with pytest.raises(ValueError):
        rebuild_ledger(spark, shop, US, layout)


def test_a_store_without_plan_counters_never_records_plans(spark, scratch, history):
    store = rebuild_ledger(spark, history.build(spark), CA, ExportLayout(scratch))
    assert {(r.order_id, r.order_type) for r in store.run_rows().collect()} == {
        (1, "regular"), (2, "regular"), (3, "shipping"), (5, "regular")}


def test_an_empty_shop_gives_an_empty_ledger(spark, scratch):
    assert rebuild_ledger(spark, ShopBuilder().build(spark), US, ExportLayout(scratch)).run_rows().count() == 0
