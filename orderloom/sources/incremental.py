"""Keep a snapshot of the shop current by loading only what is new.

Rows of the shop's tables are only ever added, and their ids grow; posts may
also change, for instance when an order is paid.  So a load reads the rows above
the highest id that the snapshot has, and all posts.

A version lists, for each table, the folders that hold its rows.  Loads write
new folders and never touch older ones, and the list is written last.  So a load
that stops halfway changes nothing, and earlier versions stay readable.
One load at a time is assumed.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.schemas import SHOP_SCHEMAS
from orderloom.sources import fs
from orderloom.sources.shop import SHOP_TABLES, Shop

CHANGING = ("posts",)
VERSION_SCHEMA = "table_name string, folder string, mark long"


@dataclass(frozen=True)
class TableLoad:
    """What one load did to one table: its highest id before, and the rows added and changed."""

    table_name: str
    mark: int | None
    new_rows: int
    changed_rows: int


def id_column(table: str) -> str:
    """The growing id that leads each shop table."""
    return SHOP_SCHEMAS[table].fields[0].name


def rows_above(df: DataFrame, table: str, mark: int | None) -> DataFrame:
    """Rows with an id above ``mark``; the filter reaches the source."""
    return df if mark is None else df.filter(F.col(id_column(table)) > mark)


def changed_rows(now: DataFrame, before: DataFrame, key: str) -> int:
    """How many rows of ``before`` have other values in ``now``; NULL equals NULL."""
    values = [c for c in now.columns if c != key]
    old = before.select(key, F.struct(*values).alias("_old"))
    return now.select(key, F.struct(*values).alias("_new")).join(old, key).filter(~F.col("_new").eqNullSafe(F.col("_old"))).count()


class ShopSnapshot:
    """The versions of one snapshot under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def versions(self) -> list[int]:
        """Numbers of the finished versions, oldest first."""
        folder = f"{self.root}/versions"
        return sorted(int(n) for n in fs.child_names(self.spark, folder) if n.isdigit() and fs.is_complete(self.spark, f"{folder}/{n}"))

    def _contents(self, version: int | None) -> dict[str, list]:
        """Each table's folders with their highest ids; a version has one row per table and load."""
        found = {name: [] for name in SHOP_TABLES}
        if version is not None:
            for row in self.spark.read.schema(VERSION_SCHEMA).parquet(f"{self.root}/versions/{version}").collect():
                found[row.table_name].append((row.folder, row.mark))
        return found

    def _table(self, name: str, folders: list) -> DataFrame:
        if not folders:
            return self.spark.createDataFrame([], SHOP_SCHEMAS[name])
        return self.spark.read.schema(SHOP_SCHEMAS[name]).parquet(*[f"{self.root}/{folder}" for folder, _ in folders])

    def read(self, version: int | None = None) -> Shop:
        """The shop as of a version, by default the newest."""
        version = version or max(self.versions())
        return Shop(**{name: self._table(name, folders) for name, folders in self._contents(version).items()})

    def load(self, shop: Shop) -> list[TableLoad]:
        """Bring the snapshot up to date with ``shop`` as a new version, unless nothing is new."""
        done = self.versions()
        contents = self._contents(done[-1] if done else None)
        attempt, loads = uuid.uuid4().hex, []
        for name in SHOP_TABLES:
            key, held = id_column(name), contents[name]
            mark = max((m for _, m in held if m is not None), default=None)
            whole = name in CHANGING
            folder = f"{name}/{attempt}"
            (shop.table(name) if whole else rows_above(shop.table(name), name, mark)).write.parquet(f"{self.root}/{folder}")
            written = self._table(name, [(folder, None)])
            fresh = rows_above(written, name, mark)
            new, highest = fresh.agg(F.count(F.lit(1)), F.max(key)).first()
            changed = changed_rows(written, self._table(name, held), key) if whole and held else 0
            if new or changed:
                entry = (folder, mark if highest is None else highest)
                contents[name] = [entry] if whole else [*held, entry]
            else:
                fs.remove_own_folder(self.spark, f"{self.root}/{folder}")
            loads.append(TableLoad(name, mark, new, changed))
        if not done or any(x.new_rows or x.changed_rows for x in loads):
            number = max((int(n) for n in fs.child_names(self.spark, f"{self.root}/versions") if n.isdigit()), default=0) + 1
            rows = [(name, *entry) for name, entries in contents.items() for entry in entries]
            self.spark.createDataFrame(rows, VERSION_SCHEMA).coalesce(1).write.parquet(f"{self.root}/versions/{number}")
        return loads
