"""Cutting batches of texts, on made-up rows."""

import pyarrow as pa

from orderloom.llm import batches


def test_long_texts_are_handled_in_small_runs(monkeypatch):
    monkeypatch.setattr(batches, "RUN_BYTES", 100)
    texts = ["x" * 30] * 50 + [None, "", "y" * 1000, "z"]
    part = pa.RecordBatch.from_arrays([pa.array(range(len(texts))), pa.array(texts)], ["id", "text"])
    runs = list(batches.text_runs(iter([part, part.slice(0, 0)]), 1))
    assert pa.Table.from_batches(runs) == pa.Table.from_batches([part])
    assert max(run.num_rows for run in runs) <= 4
