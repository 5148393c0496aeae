"""Hand-written cases for tax breakdowns, export delays and buyers per period."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from orderloom.plans import periods
from shopdata import ShopBuilder


@pytest.mark.parametrize("text,entries", [
    ('a:2:{s:5:"total";a:2:{i:4;s:4:"1.95";i:7;d:0.5;}s:8:"subtotal";a:1:{i:9;s:1:"3";}}', [("4", "1.95"), ("7", "0.5")]),
    ('a:2:{s:8:"subtotal";a:1:{i:9;s:1:"3";}s:99:"total";a:1:{s:1:"4";i:2;}}', [("4", "2")]),
    ('a:2:{s:5:"total";a:0:{}s:8:"subtotal";a:0:{}}', []),
    ('a:1:{s:5:"total";a:2:{i:4;s:0:"";i:5;s:3:"a;b";}', [("4", ""), ("5", "a;b")]),
    ('a:2:{s:5:"total";a:1:{i:4;s:4:"1.9', None),  # deliberately broken from here on
    ('a:1:{s:8:"subtotal";a:1:{i:4;s:4:"1.95";}}', None),
    ("", None), (None, None),
])
def test_tax_breakdown(spark, text, entries):
    row = spark.createDataFrame([(text,)], "t string").select(periods.has_tax_totals(F.col("t")), periods.tax_totals(F.col("t"))).first()
    assert row[0] == (entries is not None)
    if entries is not None:
        assert [tuple(e) for e in row[1]] == entries


def test_long_breakdown(spark):
    text = 'a:1:{s:5:"total";a:1:{' + 'i:4;s:4:"1.00";' * 20_000 + "}}"
    shop = ShopBuilder().order(1, "wc-completed").item(10, 1, "line_item", "Serum", _line_tax_data=text).build(spark)
    assert periods.tax_by_rate(periods.taxed_items(shop)).first().line_tax == 20_000


def test_tax_of_lines_and_tax_items(spark):
    b = ShopBuilder().order(1, "wc-completed").order(2, "wc-pending")
    b.item(10, 1, "line_item", "a", _line_tax_data='a:1:{s:5:"total";a:2:{i:4;s:4:"1.95";i:7;s:1:"x";}}')
    b.item(11, 1, "fee", "b", _line_tax_data='a:1:{s:5:"total";a:1:{s:1:"4";d:1.0E-2;}}')
    b.item(12, 1, "line_item", "c", _line_tax_data="a:1:{broken").item(13, 1, "shipping", "d", _line_tax_data='a:1:{s:5:"total";a:1:{i:4;i:9;}}')
    b.item(14, 1, "tax", "e", rate_id=" 4 ", tax_amount="1.96").item(15, 1, "tax", "f", rate_id="8").item(16, 1, "tax", "g", rate_id="none", tax_amount="1")
    b.item(20, 2, "tax", "h", rate_id="4", tax_amount="5")
    items = periods.taxed_items(b.build(spark))
    assert {(r.rate_id, r.line_tax, r.item_tax) for r in periods.tax_by_rate(items).collect()} == {
        (4, Decimal("1.96"), Decimal("1.96")), (7, Decimal(0), None), (8, None, Decimal(0))}
    assert [r.order_item_id for r in periods.broken_breakdowns(items).collect()] == [12]


def test_export_delay(spark):
    def at(day, hour):
        return dt.datetime(2024, 5, day, hour)
    b = ShopBuilder()
    for order, date in ((1, at(1, 1)), (2, at(1, 2)), (3, at(1, 23)), (4, at(9, 0)), (5, at(3, 5))):
        b.order(order, "wc-failed", date=date)
    ledger = [(1, at(1, 2), "1"), (9, at(4, 2), "0"), (3, at(6, 2), "1"), (3, at(4, 3), "0"), (4, at(4, 2), "1"), (5, at(4, 2), "1")]
    b.rows["ledger"] = [(i, order, "x", flag, ts, "regular", None, None, None) for i, (order, ts, flag) in enumerate(ledger)]
    found = {r.order_id: (r.possible_on and r.possible_on.day, r.exported_on and r.exported_on.day, r.delay_days)
             for r in periods.export_delays(b.build(spark)).collect()}
    assert found == {1: (1, 1, 0), 2: (4, None, None), 3: (4, 6, 2), 4: (None, 4, None), 5: (4, 4, 0)}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_buyers_of_every_period_are_close(spark, data_dir, folder):
    from orderloom.plans.common import month_of, post_values, shop_orders
    from orderloom.sources.shop import read_shop
    shop = read_shop(spark, f"{data_dir}/{folder}")
    orders = shop_orders(shop, paid_only=True).join(post_values(shop.post_meta, {"_billing_email": "email"}), "order_id", "left")
    rows = orders.select(month_of("post_date").alias("month"), "email").collect()
    months = sorted({r.month for r in rows})
    found = {(r.from_month, r.to_month): (r.orders, r.buyers) for r in periods.buyers_for_any_period(spark, f"{data_dir}/{folder}").collect()}
    assert set(found) == {(a, b) for a in months for b in months if a <= b}
    for (a, b), (n, buyers) in found.items():
        own = [(r.email or "").strip(" \t\n\r\x0b\f").lower() for r in rows if a <= r.month <= b]
        exact = len(set(own) - {""})
        assert n == len(own) and abs(buyers - exact) <= 0.05 * exact
