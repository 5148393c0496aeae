"""Build small shop tables in a test, with meta ids assigned in row order."""

from __future__ import annotations

import datetime as dt

from orderloom.schemas import SHOP_SCHEMAS
from orderloom.sources.shop import Shop

DAY = dt.datetime(2023, 12, 1, 9, 30, 0)


class ShopBuilder:
    def __init__(self):
        self.rows = {name: [] for name in SHOP_SCHEMAS}
        self._meta_id = 1000

    def _next(self) -> int:
        self._meta_id += 1
        return self._meta_id

    def post(self, id, post_type, status="publish", date=DAY, parent=0, title=None):
        self.rows["posts"].append((id, date, status, post_type, parent, title))
        return self

    def post_meta(self, post_id, key, value):
        self.rows["post_meta"].append((self._next(), post_id, key, value))
        return self

    def product(self, id, sku, post_type="product"):
        self.post(id, post_type)
        return self.post_meta(id, "_sku", sku)

    def order(self, id, status, customer="0", first="Sam", last="Doe", company=None, total="100.00",
              card="visa", post_type="shop_order", date=DAY, **extra):
        self.post(id, post_type, status, date)
        values = {"_billing_first_name": first, "_billing_last_name": last, "_shipping_first_name": first,
                  "_shipping_last_name": last, "_customer_user": customer, "_order_total": total,
                  "_billing_email": f"buyer{id}@example.test", "_wc_moneris_card_type": card}
        if company is not None:
            values["_billing_company"] = company
            values["_shipping_company"] = company
        values.update(extra)
        for key, value in values.items():
            self.post_meta(id, key, value)
        return self

    def item(self, item_id, order_id, item_type, name, **meta):
        self.rows["order_items"].append((item_id, name, item_type, order_id))
        for key, value in meta.items():
            self.rows["item_meta"].append((self._next(), item_id, key, value))
        return self

    def line(self, item_id, order_id, name, product, variation="0", qty="1", total="10.00"):
        return self.item(item_id, order_id, "line_item", name, _product_id=str(product),
                         _variation_id=str(variation), _qty=qty, _line_total=total, _line_subtotal=total,
                         _line_tax="0.00")

    def user(self, user_id, capabilities, key="wp_capabilities"):
        self.rows["user_meta"].append((self._next(), user_id, key, capabilities))
        return self

    def referral(self, referral_id, reference, amount, context="woocommerce", affiliate=3):
        self.rows["referrals"].append((referral_id, affiliate, reference, context, amount, "unpaid", DAY))
        return self

    def ledger(self, seq, order_id, order_type, processed="1", counters=(None, None, None), prefix="WUS-"):
        self.rows["ledger"].append((seq, order_id, f"{prefix}{order_id}", processed, DAY, order_type,
                                    *counters))
        return self

    def build(self, spark) -> Shop:
        return Shop(**{name: spark.createDataFrame(rows, SHOP_SCHEMAS[name]) for name, rows in self.rows.items()})

    def write(self, spark, folder: str) -> str:
        for name, df in vars(self.build(spark)).items():
            df.coalesce(1).write.mode("overwrite").parquet(f"{folder}/{name}.parquet")
        return folder


CUSTOMER = 'a:1:{s:8:"customer";b:1;}'
WHOLESALE = 'a:1:{s:20:"wholesale_subscriber";b:1;}'


def golden_shop() -> ShopBuilder:
    """The hand-traced case: six orders, four SKUs, thirteen items (all values made up)."""
    b = ShopBuilder()
    b.product(900, "AB:1-reg").product(901, "CD:2-sub")
    b.product(910, "CD:2/2m+1", "product_variation").product(911, "AB:1-reg/L", "product_variation")
    b.user(1, CUSTOMER).user(2, WHOLESALE)
    b.order(101, "wc-processing", customer="1")
    b.order(102, "wc-completed", customer="2")
    b.order(103, "wc-pending", customer="0")
    b.order(104, "wc-processing", customer="1")
    b.order(105, "wc-completed", post_type="shop_order_refund")
    b.order(106, "wc-processing", customer="0")
    b.referral(1, "101", "7.00").referral(2, "102", "3.00", context="other")
    b.ledger(1, 104, "regular")
    b.line(1, 101, "Serum", 900, qty="3", total="100.00")
    b.line(2, 101, "Cream plan", 901, 910, qty="1", total="40.00")
    b.item(3, 101, "shipping", "Express", cost="9.50")
    b.item(4, 101, "tax", "CA-ON-HST-1")
    b.item(5, 101, "coupon", "first")
    b.item(6, 101, "coupon", "second")
    b.line(7, 102, "Serum L", 900, 911, qty="2", total="25.00")
    b.item(8, 102, "shipping", "Flat Rate", cost="5.00")
    b.line(9, 103, "Serum", 900, qty="1", total="30.00")
    b.line(10, 104, "Serum", 900, qty="1", total="30.00")
    b.line(11, 105, "Serum", 900, qty="-1", total="-30.00")
    b.line(12, 106, "Cream plan", 901, 910, qty="1", total="0")
    b.line(13, 106, "Cream plan", 901, 910, qty="1", total="40.00")
    return b
