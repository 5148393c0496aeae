"""Connected components of a large link table, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.llm.staging import staged


def _towards_minimum(edges: DataFrame) -> DataFrame:
    """Relink each node's neighbours to the smallest node seen from it.

    ``edges`` is (u, v).  The minimum per node is an aggregation with map-side
    combine and is joined back.  One task joins all links of a node, row by row
    and sorted on disk, so they need not fit in its memory.
    """
    lowest = edges.groupBy("u").agg(F.min("v").alias("low"))
    return edges.join(lowest, "u").select("u", "v", F.least("u", "low").alias("low"))


def components(links: DataFrame) -> DataFrame:
    """Label every node of ``links`` (a, b) with the smallest node it can reach.

    Returns (node, root) for nodes that have a link to another node; self links
    and rows with a null end are ignored.  The number of passes grows with the
    logarithm of the largest component, and each pass is a written table.
    """
    edges = staged(links.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
                   .distinct(), "links")
    seen = None
    while True:
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = _towards_minimum(both).where("v > u").select(F.col("v").alias("u"), F.col("low").alias("v"))
        small = _towards_minimum(large.where("u <> v").distinct())
        small = small.select("v", "low").union(small.select("u", "low")).toDF("u", "v").where("u <> v").distinct()
        edges = staged(small, "links")
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == seen:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("root")).union(
                edges.select("v", "v").distinct())
        seen = state
