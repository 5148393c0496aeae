"""Building blocks shared by the named jobs."""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.operators.eav import flatten_attributes
from orderloom.operators.lines import order_headers
from orderloom.profiles import PAID_STATUSES
from orderloom.sources.shop import Shop

_SQL_DIR = Path(__file__).resolve().parent


def reference_sql(name: str) -> str | None:
    """DuckDB SQL stating what job ``name`` returns, when it can be stated exactly.

    The text reads the shop tables as views named after them.
    """
    path = _SQL_DIR / f"{name}.sql"
    return path.read_text() if path.exists() else None


def all_reference_sql() -> dict[str, str]:
    return {p.stem: p.read_text() for p in sorted(_SQL_DIR.glob("*.sql"))}


def month_of(ts: str) -> F.Column:
    """First day of the calendar month of a timestamp column, as DATE."""
    return F.trunc(F.to_date(F.col(ts)), "month")


def shop_orders(shop: Shop, paid_only: bool = False) -> DataFrame:
    """(order_id, post_date, post_status) of 'shop_order' posts, optionally paid ones only."""
    orders = order_headers(shop.posts)
    if paid_only:
        orders = orders.filter(F.col("post_status").isin(*PAID_STATUSES))
    return orders


def post_values(post_meta: DataFrame, keys: dict[str, str], pick: str = "first",
                owner_alias: str = "order_id") -> DataFrame:
    """Selected post attributes, one row per post, lowest (or highest) meta_id per key."""
    return flatten_attributes(post_meta, "post_id", keys, pick=pick, owner_alias=owner_alias)


def item_values(item_meta: DataFrame, keys: dict[str, str], pick: str = "first") -> DataFrame:
    """Selected item attributes, one row per order item."""
    return flatten_attributes(item_meta, "order_item_id", keys, pick=pick)
