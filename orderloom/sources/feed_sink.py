"""Write feeds as quoted CSV: header row, every field double-quoted, CRLF, NULL as ''.

Quotes inside values are doubled (RFC 4180) and leading or trailing spaces
are kept, so names such as ' Sam Doe' survive.  An empty feed still gets a
file holding the header row.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame

from orderloom.operators.feeds import SORT_KEYS

CSV_OPTIONS = {
    "header": "true",
    "quoteAll": "true",
    "escape": '"',
    "lineSep": "\r\n",
    "nullValue": "",
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# Rows per written part file.  A feed is range-partitioned on its sort keys
# into ceil(rows / ROWS_PER_FILE) ordered part files, each with its own
# header, so no task handles more than about this many rows; a small feed is
# one file.
ROWS_PER_FILE = 500_000


def feed_path(root: str, feed: str, store: str, run_id: str) -> str:
    """``<root>/<feed>/store=<store>/run_id=<run_id>``: one folder per feed, store and run."""
    return f"{root.rstrip('/')}/{feed}/store={store}/run_id={run_id}"


def write_feed(rows: DataFrame, path: str, expected_rows: int | None = None,
               rows_per_file: int = ROWS_PER_FILE) -> str:
    """Write feed rows (carrying the sort keys) in file order to ``path``, replacing any earlier copy.

    Part files follow the key ranges, so reading them in name order gives the
    feed in order.  Without ``expected_rows`` the session's default
    parallelism sets the number of parts.
    """
    keys = list(SORT_KEYS)
    if expected_rows is None:
        parts = rows.sparkSession.sparkContext.defaultParallelism
    else:
        parts = max(1, math.ceil(expected_rows / rows_per_file))
    ordered = rows.repartitionByRange(parts, *keys).sortWithinPartitions(*keys)
    ordered.drop(*keys).write.mode("overwrite").options(**CSV_OPTIONS).csv(path)
    return path


def read_feed(spark, path: str) -> DataFrame:
    """Read a written feed back with every column as text."""
    return (spark.read.options(**{k: v for k, v in CSV_OPTIONS.items() if k != "lineSep"})
            .option("multiLine", "true").csv(path))
