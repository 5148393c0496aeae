"""Assign documents to weighted shards by rendezvous hashing of their keys.

Every shard draws a score from the record's key; the best score wins.  A new
shard can only win records for itself, so few records move when one is added.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderloom.llm.staging import staged

# Rows that one task numbers at a time.
SLOT_RUN = 1 << 17


def rendezvous_shard(key: Column, weights: Sequence[float]) -> Column:
    """The shard, from 0, that wins ``key``; each wins a share in proportion to its weight.

    A shard's score is -ln(u) / weight with u uniform in (0, 1) from a hash of
    key and shard number, and the lowest score wins; a tie goes to the lower number.
    """
    def score(shard: int, weight: float) -> Column:
        uniform = (F.shiftrightunsigned(F.xxhash64(key, F.lit(shard)), 11) + 0.5) / float(1 << 53)
        return F.struct((-F.ln(uniform) / float(weight)).alias("score"), F.lit(shard).alias("shard"))

    live = [score(i, w) for i, w in enumerate(weights) if w > 0]
    if not live:
        raise ValueError("at least one shard needs a positive weight")
    return (F.least(*live) if len(live) > 1 else live[0]).getField("shard")


def assign_shards(docs: DataFrame, weights: Sequence[float], grown: Sequence[float] | None = None) -> DataFrame:
    """Place each row of ``docs`` (doc_id, text) in a shard and number the rows of each shard.

    Returns (doc_id, size, text_crc32, shard, slot, grown_shard).  ``size`` is
    the text's UTF-8 bytes plus 8, ``slot`` counts from 0 without gaps, and
    ``grown_shard`` is the place under the weights ``grown``.  Rows with the same
    doc_id share a shard; rows without one are placed by their text.  A null
    text counts as empty.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    key = F.coalesce(F.col("doc_id").cast("string"), F.concat(F.lit("text:"), text))
    placed = docs.select("doc_id", text.alias("text"), key.alias("key")).select(
        "doc_id",
        (F.octet_length("text") + 8).cast("long").alias("size"),
        F.crc32(F.encode("text", "UTF-8")).alias("text_crc32"),
        rendezvous_shard(F.col("key"), weights).alias("shard"),
        (rendezvous_shard(F.col("key"), grown) if grown else F.lit(None).cast("int")).alias("grown_shard"),
        F.monotonically_increasing_id().alias("at"))
    # The written row numbers stay as they are when a task is repeated.
    placed = staged(placed, "shards").withColumn("run", F.floor(F.col("at") / SLOT_RUN))
    before = Window.partitionBy("shard").orderBy("run").rowsBetween(Window.unboundedPreceding, -1)
    starts = placed.groupBy("shard", "run").count().select(
        "shard", "run", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("start"))
    within = F.row_number().over(Window.partitionBy("shard", "run").orderBy("at")) - 1
    return placed.withColumn("within", within).join(starts, ["shard", "run"]).select(
        "doc_id", "size", "text_crc32", "shard", (F.col("start") + F.col("within")).cast("long").alias("slot"), "grown_shard")


def document_shards(spark, folder: str) -> DataFrame:
    """All ``documents`` in 24 equal shards, and where each would be with one shard more."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    placed = assign_shards(docs, [1.0] * 24, [1.0] * 25)
    return placed.select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard")
