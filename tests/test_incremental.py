"""Loads into one snapshot: only new rows are read, and the result equals a full read."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from orderloom.sources.incremental import ShopSnapshot, TableLoad, rows_above
from orderloom.sources.shop import SHOP_TABLES, read_table
from shopdata import ShopBuilder, golden_shop


def rows(shop):
    return {name: sorted(map(repr, shop.table(name).collect())) for name in SHOP_TABLES}


@pytest.fixture()
def days(spark):
    """The shop on three days: on the second an order is paid and one is added, on the third nothing happens."""
    before, after = golden_shop(), golden_shop()
    posts = after.rows["posts"]
    at = next(i for i, row in enumerate(posts) if row[0] == 103)
    posts[at] = (*posts[at][:2], "wc-processing", *posts[at][3:])
    after.post(950, "product", title=None).order(951, "wc-processing").line(40, 951, "Serum", 900).ledger(2, 101, "regular")
    return before.build(spark), after.build(spark), after.build(spark)


def test_two_loads_equal_one_full_read(spark, scratch, days):
    snapshot = ShopSnapshot(spark, scratch)
    first = {x.table_name: x for x in snapshot.load(days[0])}
    assert first["posts"] == TableLoad("posts", None, 10, 0)
    second = {x.table_name: x for x in snapshot.load(days[1])}
    assert second["posts"] == TableLoad("posts", 911, 2, 1)
    assert second["order_items"] == TableLoad("order_items", 13, 1, 0)
    assert second["referrals"] == TableLoad("referrals", 2, 0, 0)
    assert rows(snapshot.read()) == rows(days[1])
    assert rows(snapshot.read(1)) == rows(days[0])
    assert not any(x.new_rows or x.changed_rows for x in snapshot.load(days[2])) and snapshot.versions() == [1, 2]


def test_a_stopped_load_leaves_the_last_version(spark, scratch, days):
    snapshot = ShopSnapshot(spark, scratch)
    snapshot.load(days[0])
    broken = days[1].with_tables(ledger=days[1].ledger.withColumn("invoice_no", F.raise_error(F.lit("lost connection")).cast("string")))
    with pytest.raises(Exception, match="lost connection"):
        snapshot.load(broken)
    assert snapshot.versions() == [1] and rows(snapshot.read()) == rows(days[0])
    snapshot.load(days[1])
    assert rows(snapshot.read()) == rows(days[1])


def test_empty_tables_fill_later(spark, scratch, days):
    snapshot = ShopSnapshot(spark, scratch)
    empty = ShopBuilder().build(spark)
    assert {(x.mark, x.new_rows) for x in snapshot.load(empty)} == {(None, 0)}
    assert rows(snapshot.read()) == rows(empty)
    snapshot.load(days[0])
    assert rows(snapshot.read()) == rows(days[0])


def test_the_mark_reaches_the_scan(spark, data_dir):
    plan = rows_above(read_table(spark, f"{data_dir}/sf0.001", "item_meta"), "item_meta", 77)._jdf.queryExecution().toString()
    assert "GreaterThan(meta_id,77)" in plan
