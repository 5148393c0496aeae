"""Jobs that combine runs or stores agree with the single ones."""

from __future__ import annotations

from pyspark.sql import functions as F

from orderloom.plans import export_lines, exports


def test_retry_after_other_run_records_nothing_again(spark, data_dir):
    shop_dir = f"{data_dir}/sf0.001"
    rows = exports.export_retry_after_other_run(spark, shop_dir).collect()
    alone = {r.order_id: r["count"] for r in exports.ledger_append_us(spark, shop_dir).groupBy("order_id").count().collect()}
    assert len({(r.run, r.order_id) for r in rows}) == len(rows)
    assert {r.order_id: r.ledger_rows for r in rows if r.run == "B" and r.ledger_rows} == alone
    assert all(r.ledger_rows == 0 for r in rows if r.run == "A")
    assert all(r.payment_rows == (r.report_rows > 0) for r in rows)


def test_joint_lines_equal_each_store(spark, data_dir):
    shop_dir = f"{data_dir}/sf0.001"
    joint = exports.order_lines_both_stores(spark, shop_dir)
    assert joint.inputFiles() == []  # the shop's tables are read once for both stores, before the last join
    columns = ["order_item_id", "invoice_no", "model", "warehouse_sku", "unit_price", "tax_code", "payment_flag"]
    for store, lines in (("US", export_lines.order_lines_us), ("CA", export_lines.order_lines_ca)):
        own, one = joint.where(F.col("store") == store).select(columns), lines(spark, shop_dir).select(columns)
        assert own.count() > 0
        assert own.exceptAll(one).isEmpty() and one.exceptAll(own).isEmpty()
