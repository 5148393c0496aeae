"""Lines that arrive after their order was exported, and a line left over at the end of a stream."""

from __future__ import annotations

import datetime as dt

from orderloom.plans.exports import ExportLayout
from orderloom.profiles import US
from orderloom.sources import fs
from orderloom.sources.feed_sink import read_feed
from orderloom.sources.ledger_store import LedgerStore
from orderloom.streaming.ingest import arrived_items, batches_with_orders_of, flush_export_stream, start_export_stream, stream_runs
from shopdata import ShopBuilder

NOW = dt.datetime(2024, 1, 1)
ITEMS = "order_item_id long, order_item_name string, order_item_type string, order_id long"


def test_late_and_last_lines_are_exported_once(spark, scratch):
    b = ShopBuilder().product(900, "AB:1")
    for order in (1, 2, 3):
        b.order(order, "wc-processing")
    files = [[(10, 1), (20, 2)], [(11, 1), (12, 1)], [(30, 3)]]
    for item, order in sum(files, []):
        b.line(item, order, "made-up line", 900)
    shop, layout = b.build(spark), ExportLayout(f"{scratch}/late-out")
    store = LedgerStore(spark, shop.ledger, layout.ledger_runs("US"))
    for number, rows in enumerate(files):
        arriving = [(item, "made-up line", "line_item", order) for item, order in rows]
        spark.createDataFrame(arriving, ITEMS).coalesce(1).write.parquet(f"{scratch}/late-in/{number}")
        start_export_stream(spark, f"{scratch}/late-in/*/part-*.parquet", shop, US, layout, f"{scratch}/late-ckpt",
                            clock=lambda: NOW).awaitTermination()
    assert len(stream_runs(store)) == 2
    for _ in range(2):  # a repeated flush exports nothing more
        flush_export_stream(spark, shop, US, layout, NOW)

    runs = stream_runs(store)
    lines = [sorted(r.order_item_id for r in spark.read.parquet(f"{layout.work('US', run)}/lines").collect()) for run in runs]
    assert lines == [[10, 20], [11, 12], [30]]
    payments = [read_feed(spark, layout.feed("payments", "US", run)).count() for run in runs]
    assert payments == [2, 0, 1]  # order 1 is charged once
    assert store.run_rows().count() == 5


def _arrive(spark, shop, layout, scratch, number, rows):
    spark.createDataFrame(rows, ITEMS).coalesce(1).write.parquet(f"{scratch}/in/{number}")
    start_export_stream(spark, f"{scratch}/in/*/part-*.parquet", shop, US, layout, f"{scratch}/ckpt", clock=lambda: NOW).awaitTermination()


def test_a_late_shipping_item_costs_what_the_orders_last_one_does(spark, scratch):
    b = ShopBuilder().product(900, "AB:1").order(1, "wc-processing").order(5000, "wc-processing")
    b.item(11, 1, "shipping", "Express", cost="5.00").item(12, 1, "shipping", "Express", cost="9.00")
    b.line(10, 1, "a", 900).line(50, 5000, "b", 900).line(51, 5000, "c", 900)
    shop, layout = b.build(spark), ExportLayout(f"{scratch}/out")
    _arrive(spark, shop, layout, scratch, 0, [(10, "a", "line_item", 1), (12, "Express", "shipping", 1)])
    _arrive(spark, shop, layout, scratch, 1, [(50, "b", "line_item", 5000), (51, "c", "line_item", 5000)])
    _arrive(spark, shop, layout, scratch, 2, [(11, "Express", "shipping", 1)])
    flush_export_stream(spark, shop, US, layout, NOW)
    runs = stream_runs(LedgerStore(spark, shop.ledger, layout.ledger_runs("US")))
    assert runs == ["batch-00000000", "batch-00000001", "batch-00000002-rest"]
    lines = [{r.order_item_id: r.line_total for r in spark.read.parquet(f"{layout.work('US', run)}/lines").collect()} for run in runs]
    assert lines == [{10: "10.00", 12: "9.00"}, {50: "10.00", 51: "10.00"}, {11: "9.00"}]
    # a batch looks only at earlier ones with orders near its own
    late = arrived_items(spark, layout, [2])
    assert batches_with_orders_of(spark, layout, late, 1) == [0]
    assert not fs.exists(spark, f"{layout.work('US', runs[1])}/skus")
