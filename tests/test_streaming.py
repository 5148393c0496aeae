"""The streaming export over several arriving files, including a restart from its checkpoint."""

from __future__ import annotations

import datetime as dt

from orderloom.plans.exports import ExportLayout
from orderloom.profiles import US
from orderloom.sources.ledger_store import LedgerStore
from orderloom.streaming.ingest import arrived_batches, processed_pairs, start_export_stream
from shopdata import ShopBuilder



def CLOCK():
    return dt.datetime(2024, 1, 1)


def _shop():
    b = ShopBuilder().product(900, "AB:1")
    for order in (1, 2, 3, 4):
        b.order(order, "wc-processing")
    b.ledger(1, 4, "regular")
    return b


def _drop(spark, folder, rows):
    """Write one arriving file of order items."""
    spark.createDataFrame(rows, "order_item_id long, order_item_name string, order_item_type string, order_id long") \
        .coalesce(1).write.mode("overwrite").parquet(folder)


def test_stream_batches_wait_export_and_resume(spark, scratch):
    b = _shop()
    b.line(10, 1, "a", 900).line(11, 1, "b", 900).line(20, 2, "c", 900).line(30, 3, "d", 900)
    b.line(31, 3, "e", 900).line(40, 4, "late", 900)
    shop = b.build(spark)
    incoming = f"{scratch}/incoming"
    source = f"{incoming}/*/part-*.parquet"
    layout = ExportLayout(f"{scratch}/out")
    checkpoint = f"{scratch}/ckpt"
    profile = US.with_options(track_subscriptions=False)

    _drop(spark, f"{incoming}/f1", [(10, "a", "line_item", 1)])
    query = start_export_stream(spark, source, shop, profile, layout, checkpoint, clock=CLOCK)
    query.awaitTermination()
    store = LedgerStore(spark, shop.ledger, layout.ledger_runs("US"))
    assert store.committed_runs() == []

    _drop(spark, f"{incoming}/f2", [(11, "b", "line_item", 1), (20, "c", "line_item", 2)])
    query = start_export_stream(spark, source, shop, profile, layout, checkpoint, clock=CLOCK)
    query.awaitTermination()
    assert len(store.committed_runs()) == 1

    # Order 4's regular type is already recorded, so only item 30 is pending and it waits.
    _drop(spark, f"{incoming}/f3", [(30, "d", "line_item", 3), (40, "late", "line_item", 4)])
    query = start_export_stream(spark, source, shop, profile, layout, checkpoint, clock=CLOCK)
    query.awaitTermination()
    assert len(store.committed_runs()) == 1

    _drop(spark, f"{incoming}/f4", [(31, "e", "line_item", 3)])
    query = start_export_stream(spark, source, shop, profile, layout, checkpoint, clock=CLOCK)
    query.awaitTermination()
    query = start_export_stream(spark, source, shop, profile, layout, checkpoint, clock=CLOCK)
    query.awaitTermination()

    rows = store.run_rows().collect()
    assert len(store.committed_runs()) == 2
    assert sorted(r["order_id"] for r in rows) == [1, 1, 2, 3, 3]
    pairs = sorted(tuple(r) for r in processed_pairs(spark, shop, layout, "US").collect())
    assert pairs == [(1, "regular"), (2, "regular"), (3, "regular"), (4, "regular")]


def test_small_files_are_exported_together(spark, scratch):
    b = _shop().line(20, 2, "a", 900).line(30, 3, "b", 900)
    shop, layout = b.build(spark), ExportLayout(f"{scratch}/out")
    for item, order in ((20, 2), (30, 3)):
        _drop(spark, f"{scratch}/incoming/{item}", [(item, "made-up line", "line_item", order)])
    start_export_stream(spark, f"{scratch}/incoming/*/part-*.parquet", shop, US, layout, f"{scratch}/ckpt", clock=CLOCK).awaitTermination()
    assert arrived_batches(spark, layout) == [0]
    pairs = sorted(tuple(r) for r in processed_pairs(spark, shop, layout, "US").collect())
    assert pairs == [(2, "regular"), (3, "regular"), (4, "regular")]
