"""Turn key/value attribute rows into one wide row per owner."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Item attributes the export reads, by meta_key, with their column names.
ITEM_KEYS = {
    "_product_id": "product_id",
    "_variation_id": "variation_id",
    "_line_subtotal": "line_subtotal",
    "_line_subtotal_tax": "line_subtotal_tax",
    "_line_tax": "line_tax",
    "_line_total": "line_total",
    "cost": "cost",
    "_qty": "qty",
}

# Order attributes the export reads, by meta_key; columns drop the leading underscore.
ORDER_META_KEYS = [
    "_billing_email", "_billing_first_name", "_billing_last_name", "_billing_company",
    "_billing_address_1", "_billing_address_2", "_billing_city", "_billing_state",
    "_billing_postcode", "_billing_country", "_billing_phone",
    "_shipping_first_name", "_shipping_last_name", "_shipping_company",
    "_shipping_address_1", "_shipping_address_2", "_shipping_city", "_shipping_state",
    "_shipping_postcode", "_shipping_country",
    "_order_total", "_order_tax", "_order_shipping", "_order_currency",
    "_price", "_wholesale_price", "_paid_date", "_payment_method", "_customer_user",
    "_wc_moneris_card_type", "_wc_moneris_card_expiry_date", "_wc_moneris_receipt_id",
    "_wc_moneris_account_four", "_wc_moneris_reference_num",
]
ORDER_KEYS = {key: key.lstrip("_") for key in ORDER_META_KEYS}


def flatten_attributes(meta: DataFrame, owner: str, keys: Mapping[str, str],
                       pick: str = "first", owner_alias: str | None = None) -> DataFrame:
    """One row per owner with a column per attribute key.

    ``meta`` has (meta_id, <owner>, meta_key, meta_value).  Keys are matched
    exactly.  When a key repeats for an owner, ``pick='first'`` keeps the
    value with the lowest meta_id and ``'last'`` the highest, even when that
    value is NULL; a missing key gives NULL.

    The key filter reaches the Parquet scan.  The first aggregation keeps one
    (meta_id, value) per (owner, key) -- its map-side step collapses repeated
    keys before the shuffle, so a heavily repeated owner costs no more than
    any other -- and the second gathers each owner's at most ``len(keys)``
    entries into a map that the columns read from.
    """
    chooser = {"first": F.min, "last": F.max}[pick]
    key_list = list(keys)
    chosen = (meta.filter(F.col("meta_key").isin(key_list))
              .groupBy(owner, "meta_key")
              .agg(chooser(F.struct("meta_id", "meta_value")).alias("entry")))
    wide = chosen.groupBy(owner).agg(
        F.map_from_entries(F.collect_list(F.struct("meta_key", F.col("entry.meta_value")))).alias("attrs"))
    return wide.selectExpr(f"`{owner}` AS `{owner_alias or owner}`",
                           *[f"attrs['{key}'] AS `{name}`" for key, name in keys.items()])


def item_attributes(item_meta: DataFrame) -> DataFrame:
    """The eight export attributes of each order item (lowest meta_id per key), as untrimmed text.

    Two extra columns serve shipping items, which are priced by their
    highest-meta_id cost: ``cost_last`` and ``has_cost`` (whether any cost row
    exists, even one holding NULL).  Both come out of the same aggregation.
    """
    key_list = list(ITEM_KEYS)
    entry = F.struct("meta_id", "meta_value")
    chosen = (item_meta.filter(F.col("meta_key").isin(key_list))
              .groupBy("order_item_id", "meta_key")
              .agg(F.min(entry).alias("first"), F.max(entry).alias("last")))
    wide = chosen.groupBy("order_item_id").agg(
        F.map_from_entries(F.collect_list(F.struct("meta_key", F.col("first.meta_value")))).alias("attrs"),
        F.max(F.when(F.col("meta_key") == "cost", F.col("last"))).alias("last_cost"))
    return wide.selectExpr("order_item_id",
                           *[f"attrs['{key}'] AS `{name}`" for key, name in ITEM_KEYS.items()],
                           "last_cost.meta_value AS cost_last",
                           "last_cost IS NOT NULL AS has_cost")


def order_attributes(post_meta: DataFrame) -> DataFrame:
    """The export's order attributes of each post, keyed by ``order_id``."""
    return flatten_attributes(post_meta, "post_id", ORDER_KEYS, owner_alias="order_id")
