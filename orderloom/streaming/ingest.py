"""Export order lines continuously as order items arrive.

Order items are read with Structured Streaming from a file source; the other
shop tables are a static snapshot.  Every micro-batch:

1. stages its items under ``arrived/batch_id=<n>`` (rewritten, not appended,
   when a batch is replayed after a restart);
2. notes which blocks of order ids it holds, so that a later batch finds the
   earlier items of its orders without reading all that ever arrived;
3. runs the ordinary export, as run ``batch-<n>``, over the arrived items of
   the orders this batch touches and of those still waiting since the last
   committed batch: lines that the ledger handled before the stream, or that
   an earlier batch carried, are skipped; a batch left with at most one
   pending line waits for later items, and otherwise feeds are written before
   the ledger rows are committed.

The ledger is the only export state, and a run id is committed at most
once, so a restart from the stream checkpoint neither loses nor repeats a
batch.  There is no watermark: an item that arrives late is still exported.
"""

from __future__ import annotations

import datetime as dt
import uuid
from bisect import bisect_left

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.operators import lookups
from orderloom.operators.ledger_rows import recorded_statuses
from orderloom.plans.exports import DEFAULT_RUN_TS, ExportLayout, export_run
from orderloom.profiles import US, StoreProfile
from orderloom.schemas import ORDER_ITEMS
from orderloom.session import shared_work_root
from orderloom.sources import fs
from orderloom.sources.ledger_store import LedgerStore
from orderloom.sources.shop import Shop, read_shop, table_path

ITEM_COLUMNS = [f.name for f in ORDER_ITEMS.fields]
# Neighbouring order ids noted together.  Orders of one time lie close to each other.
BLOCK_ORDERS = 1000
# Arriving files are taken together up to this size.  Each batch reads the static
# tables, so its cost must not be paid for every small file.
BATCH_SIZE = 256 << 20


def batch_run_id(batch_id: int) -> str:
    return f"batch-{batch_id:08d}"


def start_export_stream(spark: SparkSession, items_source: str, shop: Shop, profile: StoreProfile,
                        layout: ExportLayout, checkpoint: str, batch_size: int = BATCH_SIZE,
                        clock=lambda: dt.datetime.now().replace(microsecond=0), available_now: bool = True):
    """Start the streaming export; returns the running query.

    A micro-batch takes the files that have arrived, up to ``batch_size`` bytes
    of them and one at least.
    """
    skus_path = f"{layout.root}/skus/{uuid.uuid4().hex}"
    lookups.skus(shop.post_meta).write.parquet(skus_path)
    skus = spark.read.parquet(skus_path)

    def export_batch(batch: DataFrame, batch_id: int) -> None:
        keep_arrived(batch, layout, batch_id)
        _export_arrived(spark, shop, profile, layout, clock(), batch_run_id(batch_id), skus)

    stream = (spark.readStream.schema(ORDER_ITEMS)
              .option("maxBytesPerTrigger", batch_size)
              .parquet(items_source))
    writer = stream.writeStream.foreachBatch(export_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def order_block() -> Column:
    return F.floor(F.col("order_id") / BLOCK_ORDERS).cast("long").alias("block")


def keep_arrived(batch: DataFrame, layout: ExportLayout, batch_id: int) -> None:
    """Stage a batch's items, and the blocks of order ids in it."""
    path = f"{layout.root}/arrived/batch_id={batch_id}"
    batch.select(*ITEM_COLUMNS).write.mode("overwrite").parquet(path)
    items = batch.sparkSession.read.schema(ORDER_ITEMS).parquet(path)
    items.select(order_block()).distinct().repartition(1).write.mode("overwrite").parquet(f"{layout.root}/arrived_blocks/batch_id={batch_id}")


def arrived_items(spark: SparkSession, layout: ExportLayout, batches: list[int]) -> DataFrame:
    """The staged items of some batches."""
    if not batches:
        return spark.createDataFrame([], ORDER_ITEMS)
    return spark.read.schema(ORDER_ITEMS).parquet(*[f"{layout.root}/arrived/batch_id={n}" for n in batches])


def batches_with_orders_of(spark: SparkSession, layout: ExportLayout, items: DataFrame, up_to: int) -> list[int]:
    """Batches up to a number that can hold orders of ``items``, by their blocks of order ids."""
    if up_to < 0:
        return []
    noted = spark.read.schema("block long, batch_id int").parquet(f"{layout.root}/arrived_blocks").filter(F.col("batch_id") <= up_to)
    near = noted.join(items.select(order_block()).distinct(), "block", "left_semi").select("batch_id").distinct()
    return sorted(row.batch_id for row in near.collect())


def _export_arrived(spark: SparkSession, shop: Shop, profile: StoreProfile, layout: ExportLayout,
                    run_ts: dt.datetime, run_id: str, skus: DataFrame | None = None) -> dict:
    """Export the arrived lines of all orders touched since the last committed batch."""
    store = LedgerStore(spark, shop.ledger, layout.ledger_runs(profile.store))
    committed = last_committed_batch(store)
    fresh = arrived_items(spark, layout, [n for n in arrived_batches(spark, layout) if n > committed])
    touched = fresh.select("order_id").distinct()
    earlier = batches_with_orders_of(spark, layout, fresh, committed)
    items = fresh.unionByName(arrived_items(spark, layout, earlier).join(touched, "order_id", "left_semi"))
    attributes = shop.item_meta.join(items.select("order_item_id"), "order_item_id", "left_semi")
    # The first run at or after a batch carried its lines.
    runs = [run for run in stream_runs(store) if run != run_id]
    last_batches = [int(run.split("-")[1]) for run in runs]
    carried = sorted({runs[at] for at in (bisect_left(last_batches, n) for n in earlier) if at < len(runs)})
    columns = "order_item_id long, order_id long, status string"
    lines = [f"{layout.work(profile.store, run)}/lines" for run in carried]
    sent = spark.read.schema(columns).parquet(*lines) if lines else spark.createDataFrame([], columns)
    if profile.ledger_scope == "exported":
        sent = sent.filter(F.col("status").isin(*recorded_statuses(profile)))
    sent = sent.select("order_item_id", "order_id")
    return export_run(spark, shop.with_tables(order_items=items, item_meta=attributes), profile, layout, run_ts=run_ts,
                      run_id=run_id, sent=sent.join(touched, "order_id", "left_semi"), skus=skus)


def flush_export_stream(spark: SparkSession, shop: Shop, profile: StoreProfile, layout: ExportLayout,
                        run_ts: dt.datetime) -> None:
    """Export the single line that may still wait after a drained stream, unless nothing else was pending."""
    store = LedgerStore(spark, shop.ledger, layout.ledger_runs(profile.store))
    if stream_runs(store):
        newest = max(arrived_batches(spark, layout))
        if newest > last_committed_batch(store):
            _export_arrived(spark, shop, profile.with_options(min_pending_lines=1), layout, run_ts, f"{batch_run_id(newest)}-rest")


def arrived_batches(spark: SparkSession, layout: ExportLayout) -> list[int]:
    """Numbers of the staged batches."""
    return [int(name.removeprefix("batch_id=")) for name in fs.child_names(spark, f"{layout.root}/arrived") if name.startswith("batch_id=")]


def stream_runs(store: LedgerStore) -> list[str]:
    """Committed runs of the stream."""
    return sorted(run for run in store.committed_runs() if run.startswith("batch-"))


def last_committed_batch(store: LedgerStore) -> int:
    """Id of the newest batch that a committed run covers, -1 before the first."""
    return max((int(run.split("-")[1]) for run in stream_runs(store)), default=-1)


def processed_pairs(spark: SparkSession, shop: Shop, layout: ExportLayout, store: str) -> DataFrame:
    """Distinct (order_id, order_type) pairs the ledger now marks processed."""
    ledger = LedgerStore(spark, shop.ledger, layout.ledger_runs(store)).read()
    return (ledger.filter(F.col("processed") == "1")
            .select("order_id", "order_type").dropDuplicates())


def export_stream_ingest(spark: SparkSession, shop_dir: str) -> DataFrame:
    """Drain the order-item stream of ``shop_dir`` through the export; return the processed pairs."""
    layout = ExportLayout(f"{shared_work_root(spark)}/orderloom/export_stream_ingest/{uuid.uuid4().hex}")
    shop = read_shop(spark, shop_dir)
    # A glob naming exactly the table's file lets the file source watch it like a folder.
    items_source = f"{shop_dir.rstrip('/')}/{{{table_path('', 'order_items').lstrip('/')}}}"
    query = start_export_stream(spark, items_source, shop, US, layout,
                                checkpoint=f"{layout.root}/stream-checkpoint")
    query.awaitTermination()
    flush_export_stream(spark, shop, US, layout, DEFAULT_RUN_TS)
    return processed_pairs(spark, shop, layout, US.store)
