"""Export lines: find the order lines not yet handled and build their full record.

The plan follows the shape of the data rather than the order of the fields:

1. items of the two exportable types get their product's SKU, which decides
   the line type;
2. lines without a shop-order header are dropped and the ledger's processed
   (order, type) pairs are removed with an anti-join -- before any other
   lookup, so attributes and enrichment are only read for pending lines;
3. everything known per order (attributes, tax code, coupon, shipping price,
   affiliate amount, customer role, first pending line) is assembled into
   one order-keyed context, restricted to pending orders by semi-joins, and
   joined to the lines once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.functions import (
    as_double,
    as_integer,
    card_brand,
    cut_at_slash,
    number_text,
    strip_markers,
    unit_price,
)
from orderloom.operators import lookups
from orderloom.operators.eav import flatten_attributes, item_attributes, order_attributes
from orderloom.profiles import StoreProfile
from orderloom.session import materialize
from orderloom.sources.shop import Shop

EXPORT_ITEM_TYPES = ("line_item", "shipping")
FLAT_SHIPPING_SKU = "SHIPPING - FLAT"
SHIPPING_SKU = "SHIPPING"
FLAT_RATE_NAMES = ("Flat Rate", "Wholesale Flat Rate")

# The order-line record, in order: (field, column it comes from).  Fields
# computed in ``order_lines`` name themselves as their source.
RECORD_FIELDS = [
    ("store", "store"), ("order_item_id", "order_item_id"), ("order_id", "order_id"),
    ("invoice_no", "invoice_no"), ("order_item_type", "order_item_type"), ("line_type", "line_type"),
    ("product_id_text", "product_id"), ("variation_id_text", "variation_id"),
    ("product_id", "product_ref"), ("variation_id", "variation_ref"),
    ("order_ts", "post_date"), ("status", "post_status"), ("order_total", "order_total"),
    ("order_tax", "order_tax"), ("shipping_fee", "order_shipping"), ("currency_code", "order_currency"),
    ("payment_method", "payment_method"), ("paid_date", "paid_date"), ("customer_id", "customer_user"),
    ("user_role", "user_role"), ("email", "billing_email"), ("telephone", "billing_phone"),
    ("bill_company", "billing_company"), ("bill_first", "billing_first_name"),
    ("bill_last", "billing_last_name"), ("bill_addr1", "billing_address_1"),
    ("bill_addr2", "billing_address_2"), ("bill_city", "billing_city"), ("bill_state", "billing_state"),
    ("bill_zip", "billing_postcode"), ("bill_country", "billing_country"),
    ("ship_company", "shipping_company"), ("ship_first", "shipping_first_name"),
    ("ship_last", "shipping_last_name"), ("ship_addr1", "shipping_address_1"),
    ("ship_addr2", "shipping_address_2"), ("ship_city", "shipping_city"), ("ship_state", "shipping_state"),
    ("ship_zip", "shipping_postcode"), ("ship_country", "shipping_country"),
    ("sku", "product_sku"), ("variation_sku", "variation_sku"), ("plan_sku", "plan_sku"),
    ("model", "model"), ("warehouse_sku", "warehouse_sku"), ("description", "description"),
    ("quantity", "quantity"), ("sub_total", "line_subtotal"), ("line_total", "line_total"),
    ("item_tax", "item_tax"), ("unit_price", "unit_price"), ("unit_price_text", "unit_price_text"),
    ("retail_price", "price"), ("wholesale_price", "wholesale_price"),
    ("tax_code", "coalesce(tax_code, '')"), ("coupon_code", "coalesce(coupon_code, '')"),
    ("affiliate_amount", "coalesce(affiliate_amount, '')"), ("shipping_method", "shipping_method"),
    ("shipping_code", "coalesce(shipping_code, '')"), ("card_type", "wc_moneris_card_type"),
    ("card_last4", "wc_moneris_account_four"), ("card_expiry", "wc_moneris_card_expiry_date"),
    ("receipt_id", "wc_moneris_receipt_id"), ("reference_num", "wc_moneris_reference_num"),
    ("card_brand", "card_brand"), ("is_first", "is_first"),
    ("payment_flag", "CASE WHEN order_item_id = first_item_id THEN 'P' ELSE 'NP' END"),
]


def exportable_items(order_items: DataFrame) -> DataFrame:
    """Order items the export handles: product lines and shipping items (exact type match)."""
    return order_items.filter(F.col("order_item_type").isin(*EXPORT_ITEM_TYPES))


def order_headers(posts: DataFrame) -> DataFrame:
    """(order_id, post_date, post_status) of every post of type 'shop_order'."""
    return (posts.filter(F.col("post_type") == "shop_order")
            .select(F.col("id").alias("order_id"), "post_date", "post_status"))


def line_type(item_type: Column, product_sku: Column) -> Column:
    """'shipping' for shipping items; 'subscription' when the product SKU contains '-sub'
    (case-sensitive, anywhere); otherwise 'regular', including a missing SKU."""
    return (F.when(item_type == "shipping", "shipping")
            .when(product_sku.contains("-sub"), "subscription")
            .otherwise("regular"))


def with_sku(lines: DataFrame, ref: str, skus: DataFrame, first: str, last: str) -> DataFrame:
    """Add the first and last stored SKU of the post that ``ref`` names.

    Lines without a usable id match nothing.  They get a key of their own, so
    that they spread over all tasks instead of meeting in one.
    """
    key = F.when(F.col(ref) > 0, F.col(ref)).otherwise(-F.col("order_item_id"))
    lookup = skus.where("post_id > 0").select(F.col("post_id").alias("_post"), F.col("first_sku").alias(first),
                                              F.col("last_sku").alias(last))
    return lines.withColumn("_ref", key).join(lookup, F.col("_ref") == F.col("_post"), "left").drop("_ref", "_post")


def classified_lines(shop: Shop, skus: DataFrame | None = None) -> DataFrame:
    """Every exportable item with its product's id and SKU, and its line type.

    Only the product id is read from the item attributes.  Lines are kept
    whether or not their order has a header.  ``skus`` may be a staged copy of
    ``lookups.skus``.
    """
    products = flatten_attributes(shop.item_meta, "order_item_id", {"_product_id": "_product"})
    lines = (exportable_items(shop.order_items).join(products, "order_item_id", "left")
             .withColumn("product_ref", as_integer("_product")).drop("_product"))
    skus = lookups.skus(shop.post_meta) if skus is None else skus
    lines = with_sku(lines, "product_ref", skus, "product_sku", "product_last_sku")
    return lines.withColumn("line_type", line_type(F.col("order_item_type"), F.col("product_sku")))


def with_attributes(lines: DataFrame, shop: Shop, skus: DataFrame | None = None) -> DataFrame:
    """Classified ``lines`` with their attribute text and their variation's SKUs.

    Attributes are read for these lines only.
    """
    attrs = item_attributes(shop.item_meta.join(lines.select("order_item_id"), "order_item_id", "left_semi"))
    lines = lines.join(attrs, "order_item_id", "left").withColumn("variation_ref", as_integer("variation_id"))
    skus = lookups.skus(shop.post_meta) if skus is None else skus
    return with_sku(lines, "variation_ref", skus, "variation_first_sku", "plan_sku")


def lines_with_header(shop: Shop, skus: DataFrame | None = None) -> DataFrame:
    """Classified lines whose order is a 'shop_order' post, with its date and status."""
    return classified_lines(shop, skus).join(order_headers(shop.posts), "order_id", "inner")


def processed_keys(ledger: DataFrame) -> DataFrame:
    """Distinct (order_id, line_type) pairs that the ledger marks processed ('1').

    Deduplicating first leaves one row per key, so the anti-join below never
    meets a hot key on its ledger side, and the aggregation's hash
    partitioning already suits that join.
    """
    return (ledger.filter(F.col("processed") == "1")
            .select("order_id", F.col("order_type").alias("line_type"))
            .dropDuplicates(["order_id", "line_type"]))


def open_lines(shop: Shop, ledger: DataFrame | None = None, skus: DataFrame | None = None) -> DataFrame:
    """Classified lines with a header whose (order, type) the ledger has not marked processed.

    The match is on order and type, not on the item, so a line added later to
    an order whose type is already recorded is not pending.
    """
    ledger = shop.ledger if ledger is None else ledger
    return lines_with_header(shop, skus).join(processed_keys(ledger), ["order_id", "line_type"], "left_anti")


def pending_lines(shop: Shop, ledger: DataFrame | None = None, skus: DataFrame | None = None) -> DataFrame:
    """The open lines with all attributes that an export needs."""
    return with_attributes(materialize(open_lines(shop, ledger, skus)), shop, skus)


def first_pending_items(pending: DataFrame) -> DataFrame:
    """(order_id, first_item_id, pending_lines): each order's lowest pending item id.

    An aggregation rather than a window, so an order with very many lines is
    pre-aggregated map-side instead of landing in one task.
    """
    return pending.groupBy("order_id").agg(F.min("order_item_id").alias("first_item_id"),
                                           F.count(F.lit(1)).alias("pending_lines"))


def pending_order_attributes(shop: Shop, pending: DataFrame) -> DataFrame:
    """The order attributes of the orders that have pending lines."""
    post_ids = first_pending_items(pending).select(F.col("order_id").alias("post_id"))
    return order_attributes(shop.post_meta.join(post_ids, "post_id", "left_semi"))


def order_context(shop: Shop, pending: DataFrame, profile: StoreProfile, sent_before: bool = False,
                  attributes: DataFrame | None = None) -> DataFrame:
    """Everything known per pending order, one row per order_id.

    Each lookup input is first semi-joined to the pending orders, so a run
    over a long history only pivots and reduces the rows of orders it exports.
    Shipping is priced from the pending lines, which hold all shipping items of
    their orders, unless some were ``sent_before``.  ``attributes`` may be a
    materialized copy of ``pending_order_attributes``.
    """
    firsts = first_pending_items(pending)
    order_ids = firsts.select("order_id")
    attrs = pending_order_attributes(shop, pending) if attributes is None else attributes
    items = shop.order_items.join(order_ids, "order_id", "left_semi")
    affiliates = lookups.order_affiliate_amounts(shop.referrals).join(order_ids, "order_id", "left_semi")
    shipping = (lookups.order_shipping_price(items, shop.item_meta).withColumnRenamed("has_cost", "shipping_has_cost") if sent_before
                else lookups.last_shipping_of_lines(pending))
    context = (firsts.join(attrs, "order_id", "left")
               .join(lookups.order_tax_and_coupon(items), "order_id", "left")
               .join(shipping, "order_id", "left")
               .join(affiliates, "order_id", "left"))
    roles = lookups.customer_roles(shop.user_meta, profile.role_key)
    # Guests have no role; a key of their own spreads them over all tasks.
    customer = as_integer("customer_user")
    context = context.withColumn("customer_ref", F.when(customer > 0, customer).otherwise(-F.col("order_id")))
    return (context.join(roles.where("user_id > 0"), F.col("customer_ref") == F.col("user_id"), "left")
            .drop("user_id", "customer_ref")
            .withColumn("user_role", F.coalesce("role", F.lit(""))))


def item_codes(profile: StoreProfile) -> tuple[Column, Column]:
    """(model, warehouse_sku) of a product line under the store's SKU rules."""
    product = strip_markers(F.col("product_sku"))
    variation = F.col("variation_sku")
    if profile.cut_sku_at_slash:
        product, variation = cut_at_slash(product), cut_at_slash(variation)
    if profile.prefer_variation_sku:
        model = F.coalesce(F.when(variation != "", variation), product, F.lit(""))
    else:
        model = F.coalesce(product, F.lit(""))
    return model, F.translate(model, ":", "-")


def unit_price_text(total_text: Column, qty_text: Column) -> Column:
    """Unit price as the feeds print it: '0' for a non-positive total, '' when the
    quantity is zero, otherwise the quotient to 14 significant digits."""
    price = unit_price(total_text, qty_text)
    total = as_double(total_text)
    return (F.when(~(total > 0) | total.isNull(), F.lit("0"))
            .when(price.isNull(), F.lit(""))
            .otherwise(number_text(price)))


def order_lines(shop: Shop, profile: StoreProfile, ledger: DataFrame | None = None,
                pending: DataFrame | None = None, skus: DataFrame | None = None, sent_before: bool = False,
                context: DataFrame | None = None) -> DataFrame:
    """The enriched record of every pending line, about sixty fields, for one store.

    ``pending`` may be a materialized copy of ``pending_lines``; otherwise the
    pending lines are computed and checkpointed to the session's checkpoint
    folder (when one is set), because the order context reads them several
    times.  ``sent_before`` says that an order's earlier lines may be missing
    from them because they are sent already.  ``context`` may be a materialized
    copy of ``order_context`` under the store's role key.
    """
    if pending is None:
        pending = materialize(pending_lines(shop, ledger, skus))
    if context is None:
        context = order_context(shop, pending, profile, sent_before)
    lines = pending.join(context, "order_id", "inner")
    if profile.prefer_variation_sku:
        lines = lines.withColumn("variation_sku", F.col("variation_first_sku"))
    else:
        lines = lines.withColumn("variation_sku", F.lit(None).cast("string"))

    is_shipping = F.col("order_item_type") == "shipping"
    if profile.all_shipping_flat:
        is_flat = is_shipping
        shipping_description = F.when(F.col("order_item_name") == "Flat Rate", F.col("order_item_name")) \
            .otherwise(F.lit("Wholesale Flat Rate"))
    else:
        is_flat = is_shipping & F.col("order_item_name").isin(*FLAT_RATE_NAMES)
        shipping_description = F.col("order_item_name")
    priced_by_cost = is_flat & F.coalesce(F.col("shipping_has_cost"), F.lit(False))
    model, warehouse_sku = item_codes(profile)
    shipping_sku = F.when(is_flat, F.lit(FLAT_SHIPPING_SKU)).otherwise(F.lit(SHIPPING_SKU))
    own_price = unit_price(F.col("line_total"), F.col("qty"))

    computed = {
        "store": F.lit(profile.store),
        "invoice_no": F.concat(F.lit(profile.invoice_prefix), F.col("order_id").cast("string")),
        "model": F.when(is_shipping, shipping_sku).otherwise(model),
        "warehouse_sku": F.when(is_shipping, shipping_sku).otherwise(warehouse_sku),
        "description": F.when(is_shipping, shipping_description).otherwise(F.col("order_item_name")),
        "quantity": F.when(is_shipping, F.lit("1")).otherwise(F.col("qty")),
        "line_total": (F.when(priced_by_cost, F.col("shipping_cost"))
                       .when(is_shipping, F.lit("0")).otherwise(F.col("line_total"))),
        "item_tax": F.when(is_shipping, F.lit("0")).otherwise(F.col("line_tax")),
        "unit_price": (F.when(priced_by_cost, F.coalesce(as_double("shipping_cost"), F.lit(0.0)))
                       .when(is_flat, F.lit(0.0)).otherwise(own_price)),
        "unit_price_text": (F.when(priced_by_cost, F.col("shipping_cost")).when(is_flat, F.lit("0"))
                            .otherwise(unit_price_text(F.col("line_total"), F.col("qty")))),
        "shipping_method": F.lit(profile.ship_via),
        "card_brand": card_brand("wc_moneris_card_type"),
        "is_first": F.col("order_item_id") == F.col("first_item_id"),
    }
    # Computed fields get a temporary prefix; one SQL projection then names
    # and orders every field of the record.
    lines = lines.withColumns({f"_rec_{name}": expr for name, expr in computed.items()})
    return lines.selectExpr(*[f"`_rec_{out}` AS `{out}`" if out in computed
                              else f"{source if ' ' in source or '(' in source else '`' + source + '`'} AS `{out}`"
                              for out, source in RECORD_FIELDS])
