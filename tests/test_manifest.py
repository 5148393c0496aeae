"""The feed manifest of a hand-traced run, and what its digest notices."""

from __future__ import annotations

import hashlib

import pytest

from orderloom.plans.exports import DEFAULT_RUN_TS, export_run, fresh_layout, run_id_for
from orderloom.plans.manifest import feed_summary, write_manifest
from orderloom.profiles import US
from orderloom.sources.feed_sink import read_feed
from shopdata import golden_shop


def plain_digest(columns, records) -> str:
    sums = [0] * 4
    for record in records:
        hexed = hashlib.sha256("".join(f"{len(f or '')}:{f or ''}" for f in record).encode()).hexdigest()
        sums = [s + int(hexed[15 * i:15 * i + 15], 16) for i, s in enumerate(sums)]
    return hashlib.sha256("\n".join([*columns, str(len(records)), *map(str, sums)]).encode()).hexdigest()


def test_manifest_of_a_run(spark):
    layout, run_id = fresh_layout(spark, "manifest-test"), run_id_for(DEFAULT_RUN_TS)
    summary = export_run(spark, golden_shop().build(spark), US, layout)
    rows = {r.feed: r for r in write_manifest(spark, layout, US.store, run_id).collect()}
    assert {f: r.row_count for f, r in rows.items()} == {
        "warehouse": summary["warehouse_rows"], "report": summary["report_rows"], "payments": summary["payment_rows"]}
    assert rows["payments"].order_count == rows["payments"].row_count == rows["report"].order_count == 3
    for feed, row in rows.items():
        records = read_feed(spark, layout.feed(feed, US.store, run_id))
        assert row.digest == plain_digest(records.columns, [tuple(r) for r in records.collect()])


@pytest.mark.parametrize("changed", [
    [("1", "a", "b"), ("2", "c", "e")], [("1", "a", "b")], [("1", "a", "b"), ("2", "c", "d"), ("2", "c", "d")],
    [("1", "a", "b"), ("2", "c", "d")] * 2, [("1", "ab", ""), ("2", "c", "d")], [("1", "a", "b"), ("2", "d", "c")], []])
def test_digest_notices_every_change(spark, changed):
    columns = "id string, x string, y string"

    def digest(rows, parts=1):
        return feed_summary(spark.createDataFrame(rows, columns).repartition(parts), "f", "id").first().digest
    same = [("1", "a", "b"), ("2", "c", "d")]
    assert digest(same) == digest(same[::-1], 3) != digest(changed)


def test_no_feeds_no_manifest(spark):
    assert write_manifest(spark, fresh_layout(spark, "manifest-test"), US.store, "none").count() == 0
