"""Stage the shop tables once per run so every step, and any retry, reads identical data.

A live shop keeps changing while an export runs.  Staging copies each table,
read with its declared schema, to ``<root>/run_id=<id>/<table>``; a table
whose copy finished (``_SUCCESS`` present) is reused instead of read again,
so a restarted run continues from the same snapshot.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.schemas import SHOP_SCHEMAS
from orderloom.sources import fs
from orderloom.sources.shop import SHOP_TABLES, Shop, read_table


def snapshot_folder(root: str, run_id: str, table: str) -> str:
    return f"{root.rstrip('/')}/run_id={run_id}/{table}"


def stage_snapshot(spark: SparkSession, source: str | Shop, root: str, run_id: str) -> Shop:
    """Copy the seven tables for ``run_id`` (unless already staged) and return the copies."""
    tables = {}
    for name in SHOP_TABLES:
        folder = snapshot_folder(root, run_id, name)
        if not fs.is_complete(spark, folder):
            df = source.table(name) if isinstance(source, Shop) else read_table(spark, source, name)
            df.write.mode("overwrite").parquet(folder)
        tables[name] = spark.read.schema(SHOP_SCHEMAS[name]).parquet(folder)
    return Shop(**tables)


def table_counts(shop: Shop) -> DataFrame:
    """(table_name, row_count) for the seven tables, every row counted, in one job."""
    parts = [shop.table(name).agg(F.count(F.lit(1)).alias("row_count"))
             .select(F.lit(name).alias("table_name"), "row_count") for name in SHOP_TABLES]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out
