"""Run gate, file format, ledger commit and retry behaviour on small built shops."""

from __future__ import annotations

import datetime as dt
import glob

from orderloom.operators.lines import order_lines
from orderloom.plans.exports import ExportLayout, export_run
from orderloom.profiles import US
from orderloom.sources.ledger_store import LedgerStore
from shopdata import CUSTOMER, ShopBuilder

RUN = dt.datetime(2024, 1, 1)
RUN_ID = "240101-00-00-00"


def _files(path):
    return sorted(glob.glob(f"{path}/part-*.csv"))


def test_single_pending_line_does_nothing(spark, scratch):
    b = ShopBuilder().product(900, "AB:1").order(1, "wc-processing")
    b.line(10, 1, "Serum", 900)
    layout = ExportLayout(scratch)
    summary = export_run(spark, b.build(spark), US, layout, RUN)
    assert summary["lines_pending"] == 1 and not summary["exported"]
    assert _files(layout.feed("payments", "US", RUN_ID)) == []
    assert LedgerStore(spark, None, layout.ledger_runs("US")).committed_runs() == []


def test_unpaid_lines_give_header_only_files_and_are_recorded(spark, scratch):
    b = ShopBuilder().product(900, "AB:1").order(1, "wc-pending").order(2, "wc-pending")
    b.line(10, 1, "Serum", 900).line(20, 2, "Serum", 900)
    layout = ExportLayout(scratch)
    export_run(spark, b.build(spark), US, layout, RUN)
    for feed, first in (("warehouse", '"Date"'), ("report", '"Date"'), ("payments", '"OrderID"')):
        files = _files(layout.feed(feed, "US", RUN_ID))
        assert len(files) == 1
        raw = open(files[0], "rb").read().decode()
        assert raw.startswith(first) and raw.endswith("\r\n") and raw.count("\r\n") == 1
    rows = LedgerStore(spark, None, layout.ledger_runs("US")).run_rows(RUN_ID).collect()
    assert sorted((r["order_id"], r["order_type"]) for r in rows) == [(1, "regular"), (2, "regular")]


def test_quotes_are_doubled_and_spaces_kept(spark, scratch):
    b = ShopBuilder().product(900, "AB:1").user(5, CUSTOMER)
    b.order(1, "wc-processing", customer="5", first=" Ann ", last="O'Neil")
    b.line(10, 1, 'say "x", y', 900).line(11, 1, "plain", 900)
    layout = ExportLayout(scratch)
    export_run(spark, b.build(spark), US, layout, RUN)
    raw = open(_files(layout.feed("report", "US", RUN_ID))[0], "rb").read().decode()
    assert '"say ""x"", y"' in raw
    assert '"  Ann  O\'Neil"' in raw
    lines = raw.split("\r\n")
    assert lines[-1] == "" and all(line.count('","') == 30 for line in lines[:-1])


def test_retry_after_stop_commits_once(spark, scratch):
    b = ShopBuilder().product(900, "AB:1").order(1, "wc-processing").order(2, "wc-completed")
    b.line(10, 1, "Serum", 900).line(11, 1, "Serum", 900).line(20, 2, "Serum", 900)
    b.item(12, 1, "shipping", "Flat Rate", cost="4.00")
    shop = b.build(spark)
    layout = ExportLayout(scratch)
    export_run(spark, shop, US, layout, RUN, stop_before_commit=True)
    store = LedgerStore(spark, shop.ledger, layout.ledger_runs("US"))
    assert store.committed_runs() == []
    export_run(spark, shop, US, layout, RUN)
    export_run(spark, shop, US, layout, RUN)
    assert store.committed_runs() == [RUN_ID]
    rows = store.run_rows().collect()
    assert sorted((r["order_id"], r["order_type"]) for r in rows) == [
        (1, "regular"), (1, "regular"), (1, "shipping"), (2, "regular")]
    assert len({r["ledger_seq"] for r in rows}) == 4
    assert len(_files(layout.feed("warehouse", "US", RUN_ID))) == 1


def test_two_costs_price_every_shipping_line_at_the_last(spark):
    b = ShopBuilder().order(1, "wc-processing")
    b.item(10, 1, "shipping", "Flat Rate", cost="4").item(11, 1, "shipping", "Express", cost="6")
    lines = order_lines(b.build(spark), US).collect()
    assert sorted(r["line_total"] for r in lines) == ["6", "6"]


def test_first_line_per_order_even_when_interleaved(spark):
    b = ShopBuilder().product(900, "AB:1").order(1, "wc-processing").order(2, "wc-processing")
    b.line(10, 1, "a", 900).line(11, 2, "b", 900).line(12, 1, "c", 900)
    flags = {r["order_item_id"]: r["payment_flag"] for r in order_lines(b.build(spark), US).collect()}
    assert flags == {10: "P", 11: "P", 12: "NP"}


def test_plan_advances_and_bonus(spark, scratch):
    b = ShopBuilder().product(901, "CD:2-sub").product(910, "CD:2/3m+1", "product_variation")
    b.order(1, "wc-processing")
    for i in range(4):
        b.line(10 + i, 1, "plan", 901, 910)
    layout = ExportLayout(scratch)
    export_run(spark, b.build(spark), US, layout, RUN)
    rows = LedgerStore(spark, None, layout.ledger_runs("US")).run_rows(RUN_ID).collect()
    assert [(r["order_qty"], r["processed_qty"], r["remaining_qty"]) for r in rows] == [(4, 5, -1)]


def test_no_plan_sku_means_no_counter_row(spark, scratch):
    b = ShopBuilder().product(901, "CD:2-sub").product(912, "A", "product_variation")
    b.order(1, "wc-processing").order(2, "wc-processing")
    b.line(10, 1, "plan", 901, 912).line(20, 2, "plan", 901, 0)
    layout = ExportLayout(scratch)
    export_run(spark, b.build(spark), US, layout, RUN)
    rows = LedgerStore(spark, None, layout.ledger_runs("US")).run_rows(RUN_ID).collect()
    assert [(r["order_id"], r["order_qty"], r["processed_qty"], r["remaining_qty"]) for r in rows] == [
        (1, 0, 1, -1)]


def test_long_feed_splits_into_ordered_parts(spark, scratch):
    from orderloom.sources.feed_sink import write_feed
    rows = spark.createDataFrame([(i, 0, f"row {i}") for i in range(40, 0, -1)],
                                 "order_item_id long, row_seq int, Description string")
    path = write_feed(rows, f"{scratch}/feed", expected_rows=40, rows_per_file=10)
    parts = _files(path)
    assert len(parts) == 4
    seen = []
    for part in parts:
        lines = open(part, "rb").read().decode().split("\r\n")
        assert lines[0] == '"Description"' and lines[-1] == ""
        seen += [line.strip('"') for line in lines[1:-1]]
    assert seen == [f"row {i}" for i in range(1, 41)]


def test_feed_reconciliation_counts_match(spark, data_dir):
    from orderloom.plans.exports import feed_reconciliation
    rows = {r["item"]: r for r in feed_reconciliation(spark, f"{data_dir}/sf0.001").collect()}
    assert set(rows) == {"warehouse", "report", "payments", "ledger"}
    assert all(r["matches"] for r in rows.values())
    assert rows["payments"]["written"] > 0


def test_recommitting_a_run_replaces_only_that_run(spark, scratch):
    from orderloom.schemas import LEDGER
    store = LedgerStore(spark, spark.createDataFrame([], LEDGER), f"{scratch}/ledger")

    def rows(order_ids):
        return spark.createDataFrame([(i, o, f"WUS-{o}", "1", RUN, "regular", None, None, None)
                                      for i, o in enumerate(order_ids)], LEDGER)

    store.commit(rows([1, 2]), "run-a")
    store.commit(rows([3]), "run-b")
    store.commit(rows([4]), "run-a")
    got = sorted((r["run_id"], r["order_id"]) for r in store.run_rows().collect())
    assert got == [("run-a", 4), ("run-b", 3)]
    assert sorted(r["order_id"] for r in store.read().collect()) == [3, 4]


def _two_paid_orders():
    return (ShopBuilder().product(900, "AB:1").order(1, "wc-processing").order(2, "wc-processing")
            .line(10, 1, "Serum", 900).line(20, 2, "Serum", 900))


def test_retry_after_another_run_sends_and_records_nothing_twice(spark, scratch):
    shop, layout = _two_paid_orders().build(spark), ExportLayout(scratch)
    export_run(spark, shop, US, layout, RUN, run_id="a", stop_before_commit=True)
    export_run(spark, shop, US, layout, RUN, run_id="b")
    retried = export_run(spark, shop, US, layout, RUN, run_id="a")
    assert retried["lines_pending"] == 0 and not retried["exported"]
    rows = LedgerStore(spark, None, layout.ledger_runs("US")).run_rows()
    assert rows.count() == 2 and rows.where("run_id = 'a'").count() == 0
    for feed in ("warehouse", "report", "payments"):
        assert sum(len(open(f).readlines()) for f in _files(layout.feed(feed, "US", "a"))) <= 1


def test_closed_gate_opens_when_another_line_arrives(spark, scratch):
    b = ShopBuilder().product(900, "AB:1").order(1, "wc-processing").line(10, 1, "Serum", 900)
    layout = ExportLayout(scratch)
    assert not export_run(spark, b.build(spark), US, layout, RUN)["exported"]
    b.order(2, "wc-processing").line(20, 2, "Serum", 900)
    assert export_run(spark, b.build(spark), US, layout, RUN)["lines_pending"] == 2


def test_run_without_ledger_rows_counts_as_committed(spark, scratch):
    store = LedgerStore(spark, None, f"{scratch}/runs")
    store.commit(store.run_rows().drop("run_id"), "empty")
    assert store.committed("empty") and store.run_rows().count() == 0
