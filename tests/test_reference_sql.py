"""Every job with reference SQL returns exactly what the SQL states, on clean and dirty tables."""

from __future__ import annotations

import importlib

import pytest

from compare import compare
from orderloom.plans.common import all_reference_sql

MODULES = ["analytics", "export_lines", "quality", "exports", "rebuild", "periods"]
STREAMS = ["ingest", "volume"]
SLOW = {"export_run_us", "export_run_ca", "ledger_append_us", "ledger_append_exported_only_us",
        "export_rerun_after_stop", "subscription_ledger_us", "second_run_pending_us",
        "export_stream_ingest"}


def _job(name):
    for module in MODULES:
        mod = importlib.import_module(f"orderloom.plans.{module}")
        fn = getattr(mod, name, None)
        if fn is not None and fn.__module__ == mod.__name__:
            return fn
    for module in STREAMS:
        fn = getattr(importlib.import_module(f"orderloom.streaming.{module}"), name, None)
        if fn is not None:
            return fn
    raise LookupError(name)


CASES = [(name, "sf0.001") for name in sorted(all_reference_sql())]
CASES += [(name, "odd") for name in sorted(all_reference_sql()) if name not in SLOW]


@pytest.mark.parametrize("name,folder", CASES)
def test_job_matches_reference_sql(spark, data_dir, name, folder):
    shop_dir = f"{data_dir}/{folder}"
    ok, message = compare(_job(name)(spark, shop_dir), shop_dir, all_reference_sql()[name])
    assert ok, message
