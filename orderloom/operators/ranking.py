"""Global positions of rows in key order without funnelling every row through one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def global_position(df: DataFrame, key: str, width: int = 1_000_000, name: str = "position") -> DataFrame:
    """Add ``name``: the 1-based position of each row in ascending ``key`` order.

    ``key`` must be a unique integer.  Rows are numbered inside ranges of
    ``width`` key values, and each range is shifted by the row count of the
    ranges before it.  A row's range depends on its key alone, so every part of
    the plan cuts the rows alike, and no range holds more than ``width`` rows.
    """
    ranged = df.withColumn("_range", F.floor(F.col(key) / width))
    local = ranged.withColumn("_local", F.row_number().over(Window.partitionBy("_range").orderBy(key)))
    sizes = ranged.groupBy("_range").agg(F.count(F.lit(1)).alias("_size"))
    offsets = sizes.select("_range", (F.sum("_size").over(Window.orderBy("_range")) - F.col("_size"))
                           .alias("_offset"))
    return (local.join(offsets, "_range", "inner")
            .withColumn(name, F.col("_offset") + F.col("_local"))
            .drop("_range", "_local", "_offset"))
