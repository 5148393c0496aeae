"""Arrow batches cut into pieces of bounded size, so that a worker holds few long texts at a time."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Texts handled at a time, in bytes.
RUN_BYTES = 1 << 18


def text_runs(parts: Iterator[pa.RecordBatch], column: int) -> Iterator[pa.RecordBatch]:
    """The rows in runs whose texts, in ``column``, have about RUN_BYTES bytes; a longer text ends its run."""
    for part in parts:
        sizes = pc.fill_null(pc.binary_length(part.column(column)), 0).to_numpy(zero_copy_only=False)
        run = np.cumsum(sizes, dtype=np.int64) // RUN_BYTES
        edges = [0, *(np.flatnonzero(np.diff(run)) + 1).tolist(), part.num_rows]
        yield from (part.slice(low, high - low) for low, high in zip(edges[:-1], edges[1:]) if high > low)
