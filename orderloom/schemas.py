"""Declared schemas of the seven shop tables.

Attribute values are text exactly as the shop stores them; they are parsed
where they are used.  Timestamps are zone-less wall-clock time.
"""

from pyspark.sql import types as T

_L, _S, _TS, _I = T.LongType(), T.StringType(), T.TimestampNTZType(), T.IntegerType()


def _struct(*fields):
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


POSTS = _struct(("id", _L), ("post_date", _TS), ("post_status", _S), ("post_type", _S),
                ("post_parent", _L), ("post_title", _S))
POST_META = _struct(("meta_id", _L), ("post_id", _L), ("meta_key", _S), ("meta_value", _S))
ORDER_ITEMS = _struct(("order_item_id", _L), ("order_item_name", _S), ("order_item_type", _S),
                      ("order_id", _L))
ITEM_META = _struct(("meta_id", _L), ("order_item_id", _L), ("meta_key", _S), ("meta_value", _S))
USER_META = _struct(("meta_id", _L), ("user_id", _L), ("meta_key", _S), ("meta_value", _S))
REFERRALS = _struct(("referral_id", _L), ("affiliate_id", _L), ("reference", _S), ("context", _S),
                    ("amount", _S), ("status", _S), ("date", _TS))
LEDGER = _struct(("ledger_seq", _L), ("order_id", _L), ("invoice_no", _S), ("processed", _S),
                 ("processed_date", _TS), ("order_type", _S), ("order_qty", _I),
                 ("processed_qty", _I), ("remaining_qty", _I))

SHOP_SCHEMAS = {
    "posts": POSTS,
    "post_meta": POST_META,
    "order_items": ORDER_ITEMS,
    "item_meta": ITEM_META,
    "user_meta": USER_META,
    "referrals": REFERRALS,
    "ledger": LEDGER,
}

LEDGER_COLUMNS = [f.name for f in LEDGER.fields]
