"""Plan shape and invariants: no Python UDFs or cartesian products, partition-independent results."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from orderloom.operators.lines import open_lines, order_lines, pending_lines
from orderloom.operators.ranking import global_position
from orderloom.profiles import US
from orderloom.sources.shop import read_shop


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_order_lines_plan_has_no_udf_or_cartesian(spark, data_dir):
    shop = read_shop(spark, f"{data_dir}/sf0.001")
    plan = _plan(order_lines(shop, US))
    for banned in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert banned not in plan


def test_scans_prune_columns_and_push_filters(spark, data_dir):
    shop = read_shop(spark, f"{data_dir}/sf0.001")
    attributes = _plan(pending_lines(shop))
    assert "PushedFilters: [In(meta_key" in attributes or "PushedFilters: [IsNotNull(meta_key), In(meta_key" in attributes
    plan = _plan(open_lines(shop).select("order_item_id"))
    assert "EqualTo(meta_key,_product_id)" in plan and "EqualTo(meta_key,_sku)" in plan
    assert "ReadSchema: struct<id:bigint,post_type:string>" in plan


def test_enrichment_keeps_one_row_per_pending_line(spark, data_dir):
    shop = read_shop(spark, f"{data_dir}/odd")
    pending = pending_lines(shop)
    lines = order_lines(shop, US)
    assert lines.count() == pending.count() == lines.select("order_item_id").distinct().count()
    per_order = lines.groupBy("order_id").agg(F.count_if(F.col("payment_flag") == "P").alias("p"))
    assert per_order.filter(F.col("p") != 1).count() == 0


def test_results_do_not_depend_on_input_partitioning(spark, data_dir):
    shop = read_shop(spark, f"{data_dir}/sf0.001")
    shuffled = shop.with_tables(item_meta=shop.item_meta.repartition(7),
                                post_meta=shop.post_meta.repartition(5, "meta_key"),
                                order_items=shop.order_items.repartition(3))
    cols = ["order_item_id", "model", "unit_price_text", "payment_flag", "shipping_code", "user_role"]
    a = sorted(tuple(r) for r in order_lines(shop, US).select(*cols).collect())
    b = sorted(tuple(r) for r in order_lines(shuffled, US).select(*cols).collect())
    assert a == b


def test_global_position_matches_sorting(spark):
    keys = random.Random(7).sample(range(10_000_000), 5000)
    df = spark.createDataFrame([(k,) for k in keys], "k long")
    got = {r["k"]: r["position"] for r in global_position(df, "k", width=1000).collect()}
    assert got == {k: i + 1 for i, k in enumerate(sorted(keys))}


def test_global_position_is_exact_on_many_rows_with_other_columns(spark):
    df = spark.range(400_000).select((F.col("id") * 7).alias("k"), F.col("id").alias("rank"), F.hash("id").alias("other"))
    ranked = global_position(df.repartition(13, "other"), "k", width=50_000)
    assert ranked.where("position <> rank + 1").count() == 0 and ranked.count() == 400_000
