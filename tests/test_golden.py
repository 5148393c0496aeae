"""The hand-traced golden case, for both stores and two consecutive runs."""

from __future__ import annotations

import csv
import datetime as dt
import glob
import io

import pytest

from orderloom.operators.lines import order_lines
from orderloom.plans.exports import ExportLayout, export_run
from orderloom.profiles import CA, US
from orderloom.sources.ledger_store import LedgerStore
from shopdata import golden_shop

RUN_1 = dt.datetime(2024, 1, 1, 0, 0, 0)
RUN_2 = dt.datetime(2024, 1, 2, 0, 0, 0)


def read_csv(path: str) -> list[list[str]]:
    parts = sorted(glob.glob(f"{path}/part-*.csv"))
    rows = []
    for part in parts:
        with open(part, newline="", encoding="utf-8") as fh:
            rows.extend(list(csv.reader(io.StringIO(fh.read())))[1:])
    return rows


@pytest.fixture(scope="module")
def shop(spark):
    return golden_shop().build(spark)


@pytest.mark.parametrize("profile", [US, CA])
def test_golden_lines(spark, shop, profile):
    lines = {r["order_item_id"]: r for r in order_lines(shop, profile).collect()}
    assert sorted(lines) == [1, 2, 3, 7, 8, 9, 12, 13]
    expected_types = {1: "regular", 2: "subscription", 3: "shipping", 7: "regular", 8: "shipping",
                      9: "regular", 12: "subscription", 13: "subscription"}
    assert {k: v["line_type"] for k, v in lines.items()} == expected_types
    model_7 = "AB:1-reg" if profile is US else "AB:1"
    expected_models = {1: "AB:1", 2: "CD:2", 3: "SHIPPING - FLAT", 7: model_7, 8: "SHIPPING - FLAT",
                       9: "AB:1", 12: "CD:2", 13: "CD:2"}
    assert {k: v["model"] for k, v in lines.items()} == expected_models
    expected_prices = {1: "33.333333333333", 2: "40", 3: "9.50", 7: "12.5", 8: "5.00", 9: "30",
                       12: "0", 13: "40"}
    assert {k: v["unit_price_text"] for k, v in lines.items()} == expected_prices
    assert lines[3]["description"] == "Wholesale Flat Rate"
    assert lines[8]["description"] == "Flat Rate"
    flags = {k: v["payment_flag"] for k, v in lines.items()}
    assert flags == {1: "P", 2: "NP", 3: "NP", 7: "P", 8: "NP", 9: "P", 12: "P", 13: "NP"}
    assert lines[1]["tax_code"] == "HST" and lines[1]["coupon_code"] == "second"
    assert lines[1]["affiliate_amount"] == "7.00" and lines[7]["affiliate_amount"] == ""
    assert lines[1]["invoice_no"] == f"{profile.invoice_prefix}101"


def _items(rows, item_col, invoice_col=1):
    return [(r[invoice_col], r[item_col]) for r in rows]


def test_golden_us_runs(spark, shop, scratch):
    layout = ExportLayout(scratch)
    summary = export_run(spark, shop, US, layout, RUN_1)
    assert summary["lines_scanned"] == 10 and summary["lines_pending"] == 8 and summary["exported"]
    run_id = "240101-00-00-00"
    warehouse = read_csv(layout.feed("warehouse", "US", run_id))
    assert len(warehouse[0]) == 28
    assert _items(warehouse, 22) == [
        ("WUS-101", "POSTCARD"), ("WUS-101", "RETAIL-BOX"), ("WUS-101", "AB-1"), ("WUS-101", "CD-2"),
        ("WUS-102", "AB-1-reg"), ("WUS-106", "POSTCARD"), ("WUS-106", "RETAIL-BOX"),
        ("WUS-106", "CD-2"), ("WUS-106", "CD-2")]
    assert warehouse[0][2] == " Sam Doe"
    report = read_csv(layout.feed("report", "US", run_id))
    assert len(report[0]) == 31
    assert [r[25] for r in report] == ["Serum", "Cream plan", "Wholesale Flat Rate", "Serum L",
                                       "Flat Rate", "Cream plan", "Cream plan"]
    assert [r[30] for r in report] == ["7.00", "", "", "", "", "", ""]
    payments = read_csv(layout.feed("payments", "US", run_id))
    assert len(payments[0]) == 42
    assert [(r[0], r[2], r[4]) for r in payments] == [
        ("WUS-101", "AB:1", "33.333333333333"), ("WUS-102", "AB:1-reg", "12.5"), ("WUS-106", "CD:2", "0")]

    store = LedgerStore(spark, shop.ledger, layout.ledger_runs("US"))
    added = store.run_rows(run_id).collect()
    recorded = sorted((r["order_id"], r["order_type"]) for r in added if r["order_type"] != "subscription")
    assert recorded == [(101, "regular"), (101, "shipping"), (102, "regular"), (102, "shipping"),
                        (103, "regular")]
    plans = {r["order_id"]: (r["order_qty"], r["processed_qty"], r["remaining_qty"])
             for r in added if r["order_type"] == "subscription"}
    assert plans == {101: (3, 1, 2), 106: (3, 3, 0)}

    second = export_run(spark, shop, US, layout, RUN_2)
    assert second["lines_pending"] == 0 and not second["exported"]


def test_golden_ca_runs(spark, shop, scratch):
    layout = ExportLayout(scratch)
    export_run(spark, shop, CA, layout, RUN_1)
    run_id = "240101-00-00-00"
    warehouse = read_csv(layout.feed("warehouse", "CA", run_id))
    assert len(warehouse[0]) == 29
    assert _items(warehouse, 24) == [
        ("WCA-101", "RETAIL-BOX"), ("WCA-101", "AB-1"), ("WCA-101", "CD-2"),
        ("WCA-101", "SHIPPING - FLAT"), ("WCA-106", "RETAIL-BOX"), ("WCA-106", "CD-2"), ("WCA-106", "CD-2")]
    report = read_csv(layout.feed("report", "CA", run_id))
    assert len(report[0]) == 32
    assert [r[30] for r in report][:1] == ["HST"]
    assert len(report) == 5
    payments = read_csv(layout.feed("payments", "CA", run_id))
    assert [r[0] for r in payments] == ["WCA-101", "WCA-102", "WCA-106"]
    store = LedgerStore(spark, shop.ledger, layout.ledger_runs("CA"))
    assert store.run_rows(run_id).filter("order_type = 'subscription'").count() == 0
    second = export_run(spark, shop, CA, layout, RUN_2)
    assert second["lines_pending"] == 3
    lines = order_lines(shop, CA, store.read()).select("order_item_id").collect()
    assert sorted(r[0] for r in lines) == [2, 12, 13]
