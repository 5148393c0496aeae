"""Sources and sinks: shop tables in, run snapshots, feed files and ledger commits out."""

from orderloom.sources.shop import SHOP_TABLES, Shop, read_shop, read_table, table_path

__all__ = ["SHOP_TABLES", "Shop", "read_shop", "read_table", "table_path"]
