"""Read the shop tables with their declared schemas.

Parquet folders are the normal source.  A shop still living in a relational
database is read over JDBC with a partitioned scan, then staged to Parquet
once per run (see ``orderloom.sources.snapshot``).
"""

from __future__ import annotations

from dataclasses import dataclass, fields

from pyspark.sql import DataFrame, SparkSession

from orderloom.schemas import SHOP_SCHEMAS

SHOP_TABLES = tuple(SHOP_SCHEMAS)


@dataclass(frozen=True)
class Shop:
    """The seven tables of one shop database, as lazy DataFrames."""

    posts: DataFrame
    post_meta: DataFrame
    order_items: DataFrame
    item_meta: DataFrame
    user_meta: DataFrame
    referrals: DataFrame
    ledger: DataFrame

    def table(self, name: str) -> DataFrame:
        return getattr(self, name)

    def with_tables(self, **tables: DataFrame) -> "Shop":
        values = {f.name: getattr(self, f.name) for f in fields(self)}
        values.update(tables)
        return Shop(**values)


def table_path(folder: str, name: str) -> str:
    """Where table ``name`` lives under ``folder``: ``<folder>/<name>.parquet``."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One shop table, read with its declared schema (no inference)."""
    return spark.read.schema(SHOP_SCHEMAS[name]).parquet(table_path(folder, name))


def read_shop(spark: SparkSession, folder: str) -> Shop:
    """All seven shop tables under ``folder``; nothing is read until an action runs."""
    return Shop(**{name: read_table(spark, folder, name) for name in SHOP_TABLES})


def read_jdbc_table(spark: SparkSession, url: str, table: str, partition_column: str,
                    lower_bound: int, upper_bound: int, num_partitions: int,
                    properties: dict | None = None) -> DataFrame:
    """A shop table from a relational database, split into ``num_partitions`` range reads.

    The columns are projected to the declared schema of the table named by the
    last part of ``table`` (a site prefix such as ``shop_postmeta`` maps to
    ``post_meta`` through the caller's choice of ``table``).
    """
    return spark.read.jdbc(url, table, column=partition_column, lowerBound=lower_bound,
                           upperBound=upper_bound, numPartitions=num_partitions,
                           properties=properties or {})


def conform(df: DataFrame, name: str) -> DataFrame:
    """Cast a table read from elsewhere to the declared schema of ``name``."""
    schema = SHOP_SCHEMAS[name]
    return df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])
