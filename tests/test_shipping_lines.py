"""Shipping lines of hand-written orders."""

from orderloom.plans.export_lines import shipping_lines_of
from shopdata import ShopBuilder


def test_all_shipping_lines_take_the_last_items_price(spark):
    b = ShopBuilder()
    for order in (1, 2, 3):
        b.order(order, "wc-processing")
    b.item(11, 1, "shipping", "Flat Rate", cost="4.00").item(12, 1, "shipping", "Express", cost="9.50")
    b.item(21, 2, "shipping", "Express", cost="4.00").item(22, 2, "shipping", "Pickup")
    b.item(31, 3, "shipping", "Flat Rate", cost="7.00").ledger(1, 3, "shipping")
    rows = {r.order_item_id: r for r in shipping_lines_of(b.build(spark)).collect()}
    assert {i: (r.description, r.line_total, r.unit_price, r.shipping_code) for i, r in rows.items()} == {
        11: ("Flat Rate", "9.50", "9.50", "Express"),
        12: ("Wholesale Flat Rate", "9.50", "9.50", "Express"),
        21: ("Wholesale Flat Rate", "0", "0", "Pickup"),
        22: ("Wholesale Flat Rate", "0", "0", "Pickup"),
    }
