"""The three feeds of a run -- warehouse pick list, order report, payments -- from order lines.

Each feed is a projection of the order-line record (plus packaging rows for
the pick list) into a fixed layout.  Header spelling and column order are
what the receiving systems read, so they are written out here in full.
Rows carry their sort keys (``order_item_id``, ``row_seq``) until the sink
orders and drops them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.profiles import StoreProfile

SORT_KEYS = ("order_item_id", "row_seq")


def _text(name: str) -> Column:
    return F.coalesce(F.col(name).cast("string"), F.lit(""))


def _name(*parts: str) -> Column:
    """Name parts joined by single spaces, NULL read as '' and nothing trimmed."""
    return F.concat_ws(" ", *[_text(p) for p in parts])


def _blank() -> Column:
    return F.lit("")


def address_block() -> list[tuple[str, Column]]:
    """The 18 leading columns shared by the warehouse feed and the order report."""
    return [
        ("Date", F.date_format("order_ts", "yyyy-MM-dd HH:mm:ss")),
        ("Invoice Number", _text("invoice_no")),
        ("Invoice to Name", _name("bill_company", "bill_first", "bill_last")),
        ("Invoice To Address 1", _text("bill_addr1")),
        ("Invoice to Address 2", _text("bill_addr2")),
        ("Invoice To Address 3", _blank()),
        ("Invoice To City", _text("bill_city")),
        ("Invoice To State", _text("bill_state")),
        ("Invoice To PostalCode", _text("bill_zip")),
        ("Invoice To Country", _text("bill_country")),
        ("Ship To Name", _name("ship_company", "ship_first", "ship_last")),
        ("Ship To Address1", _text("ship_addr1")),
        ("Ship To Address2", _text("ship_addr2")),
        ("Ship To Address 3", _blank()),
        ("Ship To City", _text("ship_city")),
        ("Ship To State", _text("ship_state")),
        ("Ship To PostalCode", _text("ship_zip")),
        ("Ship To Country", _text("ship_country")),
    ]


def _item_block(item_col: str, price_header: str) -> list[tuple[str, Column]]:
    return [
        ("PO Number", _blank()),
        ("Ship Date", _blank()),
        ("Ship Via", _text("shipping_method")),
        ("Qty", _text("quantity")),
        ("Item", _text(item_col)),
        ("Description", _text("description")),
        (price_header, _text("unit_price_text")),
        ("Amount", _text("line_total")),
        ("Tax", _text("item_tax")),
    ]


def _contact_block() -> list[tuple[str, Column]]:
    return [("Email", _text("email")), ("Phone", _text("telephone"))]


def warehouse_layout(profile: StoreProfile) -> list[tuple[str, Column]]:
    if profile.warehouse_layout == "customer_number":
        return address_block() + _item_block("warehouse_sku", "Price") + [("CustomerNum", _text("customer_id"))]
    return address_block() + _contact_block() + _item_block("warehouse_sku", "Price Each")


def report_layout(profile: StoreProfile) -> list[tuple[str, Column]]:
    tail = [("Coupon", _text("coupon_code"))]
    if profile.report_has_tax_code:
        tail.append(("TaxCode", _text("tax_code")))
    tail.append(("Affiliate Amount", F.when(F.col("is_first"), _text("affiliate_amount")).otherwise(_blank())))
    return address_block() + _contact_block() + _item_block("model", "Price Each") + tail


def payments_layout(profile: StoreProfile) -> list[tuple[str, Column]]:
    return [
        ("OrderID", _text("invoice_no")),
        ("OrderDate", F.date_format("order_ts", "yyyy-MM-dd HH:mm:ss")),
        ("ISBN/UPC", _text("model")),
        ("QtyOrdered", _text("quantity")),
        ("ListPrice", _text("unit_price_text")),
        ("Net Price", _text("line_total")),
        ("ShipVia", _text("shipping_method")),
        ("ShipCost", _text("shipping_fee")),
        ("TaxAmt", _text("order_tax")),
        ("OrderTot", _text("order_total")),
        ("TaxCode", _text("tax_code")),
        ("Source code", F.lit("WEB")),
        ("list code", _blank()),
        ("comments", _text("status")),
        ("Bill2ID", _text("customer_id")),
        ("Bill2Name", _name("bill_first", "bill_last")),
        ("Bill2addr1", _text("bill_addr1")),
        ("Bill2addr2", _text("bill_addr2")),
        ("Bill2city", _text("bill_city")),
        ("bill2state", _text("bill_state")),
        ("bill2zip", _text("bill_zip")),
        ("bill2country", _text("bill_country")),
        ("bill2phone", _text("telephone")),
        ("bill2email", _text("email")),
        ("ship2id", _text("customer_id")),
        ("ship2name", _text("ship_last")),
        ("ship2first", _text("ship_first")),
        ("ship2addr1", _text("ship_addr1")),
        ("ship2addr2", _text("ship_addr2")),
        ("ship2city", _text("ship_city")),
        ("ship2state", _text("ship_state")),
        ("ship2zip", _text("ship_zip")),
        ("ship2country", _text("ship_country")),
        ("ship2phone", _text("telephone")),
        ("ship2email", _text("email")),
        ("cctype", _text("card_type")),
        ("ccnum", _text("card_last4")),
        ("ccexp", _text("card_expiry")),
        ("ccamt", _text("order_total")),
        ("group", _blank()),
        ("payment_flag", _text("payment_flag")),
        ("bank_code", F.lit(profile.bank_label)),
    ]


def headers(layout: list[tuple[str, Column]]) -> list[str]:
    return [h for h, _ in layout]


def _project(df: DataFrame, layout: list[tuple[str, Column]]) -> DataFrame:
    return df.select(*[F.col(k) for k in SORT_KEYS], *[expr.alias(h) for h, expr in layout])


def feed_lines(lines: DataFrame, statuses) -> DataFrame:
    """Lines of orders whose status admits them to a feed."""
    return lines.filter(F.col("status").isin(*statuses))


def warehouse_rows(lines: DataFrame, profile: StoreProfile) -> DataFrame:
    """Pick-list rows: eligible lines plus packaging rows ahead of each retail order's first line.

    The first eligible line of an order whose buyer is not wholesale carries
    one packaging row per packaging SKU (``row_seq`` 0, 1, ...); the line
    itself follows.  Where the store leaves flat-rate shipping off the pick
    list, that happens after packaging was placed, so a shipping-only order
    still gets its packaging.
    """
    eligible = feed_lines(lines, profile.feed_statuses)
    skus = list(profile.packaging_skus)
    triggers = eligible.filter(F.col("is_first") & (F.col("user_role") != profile.wholesale_role))
    if skus:
        packaging = (triggers.select("*", F.posexplode(F.array(*[F.lit(s) for s in skus])).alias("row_seq", "_sku"))
                     .withColumn("quantity", F.lit("1"))
                     .withColumn("warehouse_sku", F.col("_sku"))
                     .withColumn("description", F.col("_sku"))
                     .withColumn("unit_price_text", F.lit("0.00"))
                     .withColumn("line_total", F.lit("0.00"))
                     .withColumn("item_tax", F.lit("0.00"))
                     .drop("_sku"))
    real = eligible.withColumn("row_seq", F.lit(len(skus)))
    if profile.warehouse_drops_flat_shipping:
        real = real.filter(F.col("warehouse_sku") != "SHIPPING - FLAT")
    layout = warehouse_layout(profile)
    rows = _project(real, layout)
    if skus:
        rows = _project(packaging, layout).unionByName(rows)
    return rows


def report_rows(lines: DataFrame, profile: StoreProfile) -> DataFrame:
    """Order-report rows: every eligible line, shipping included; affiliate amount on the first."""
    return _project(feed_lines(lines, profile.feed_statuses).withColumn("row_seq", F.lit(0)),
                    report_layout(profile))


def payment_rows(lines: DataFrame, profile: StoreProfile) -> DataFrame:
    """Payments rows: one per eligible order, from its first pending line."""
    firsts = feed_lines(lines, profile.payment_statuses).filter(F.col("payment_flag") == "P")
    return _project(firsts.withColumn("row_seq", F.lit(0)), payments_layout(profile))


FEEDS = {
    "warehouse": warehouse_rows,
    "report": report_rows,
    "payments": payment_rows,
}


def ordered(rows: DataFrame) -> DataFrame:
    """Feed rows in file order (item id, then packaging before its line), sort keys dropped."""
    return rows.orderBy(*SORT_KEYS).drop(*SORT_KEYS)
