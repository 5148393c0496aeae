"""Order volume windows while orders arrive late, and after a restart."""

from __future__ import annotations

import datetime as dt

from orderloom.schemas import SHOP_SCHEMAS
from orderloom.sources import fs
from orderloom.streaming.volume import latest_windows, start_volume_stream


def test_late_orders_correct_published_windows(spark, scratch):
    source, target = f"{scratch}/posts", f"{scratch}/windows"

    def arrive(*orders):
        rows = [(i, date, status, kind, 0, None) for i, date, status, kind in orders]
        spark.createDataFrame(rows, SHOP_SCHEMAS["posts"]).coalesce(1).write.mode("append").parquet(source)
        start_volume_stream(spark, source, target, f"{scratch}/checkpoint").awaitTermination()
        return {r.window_start: (r.orders, r.paid, r.failed) for r in latest_windows(spark, target).collect()}

    noon = dt.datetime(2024, 3, 31, 12)
    hour = dt.timedelta(hours=1)
    first = arrive((1, noon, "wc-completed", "shop_order"), (2, noon, "publish", "product"), (3, None, "wc-failed", "shop_order"))
    assert first == {noon - n * hour: (1, 1, 0) for n in range(24)}
    weeks_later = noon + dt.timedelta(days=30)
    arrive((4, weeks_later, "wc-pending", "shop_order"))
    last = arrive((5, noon + dt.timedelta(minutes=59), "wc-failed", "shop_order"), (6, noon - hour, "wc-processing", "shop_order"))
    assert last[noon] == (2, 1, 1) and last[noon - hour] == (3, 2, 1) and last[noon - 24 * hour] == (1, 1, 0)
    assert last[weeks_later] == (1, 0, 0) and len(last) == 25 + 24


def test_small_files_are_counted_together(spark, scratch):
    rows = [(i, dt.datetime(2024, 3, 1, i), "wc-completed", "shop_order", 0, None) for i in range(6)]
    spark.createDataFrame(rows, SHOP_SCHEMAS["posts"]).repartition(3).write.parquet(f"{scratch}/posts")
    found = []
    for target, size in (("together", {}), ("alone", {"batch_size": 1})):
        target = f"{scratch}/{target}"
        start_volume_stream(spark, f"{scratch}/posts", target, f"{target}-checkpoint", **size).awaitTermination()
        found.append((len(fs.child_names(spark, target)), sorted(map(tuple, latest_windows(spark, target).collect()))))
    assert [batches for batches, _ in found] == [1, 3]
    assert found[0][1] == found[1][1] and len(found[0][1]) == 29
