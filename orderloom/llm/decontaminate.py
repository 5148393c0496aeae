"""Find benchmark passages in documents by greedy string tiling.

A document and a benchmark item that share a run of words are compared in full:
the longest common run that overlaps no earlier one is marked, again and again.
The share of the item's words that get marked does not depend on their order, so
passages whose sentences were moved around are found as well.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WORD = re.compile(r"\w+")
# Words of benchmark text that are searched for in one pass over the documents.
PASS_WORDS = 2_000_000
STEP = np.uint64(0x9E3779B97F4A7C15)
BACK = np.uint64(pow(int(STEP), -1, 1 << 64))
SPREAD = np.uint64(0xD6E8FEB86659FD93)


def run_hashes(numbers: np.ndarray, size: int) -> np.ndarray:
    """A running Karp-Rabin hash, modulo 2**64, of every run of ``size`` word numbers."""
    count = len(numbers) - size + 1
    if count <= 0:
        return np.zeros(0, np.uint64)
    letters = (numbers.astype(np.uint64) + np.uint64(1)) * SPREAD
    letters ^= letters >> np.uint64(29)
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(letters * _powers(STEP, len(numbers)), dtype=np.uint64)])
    return (sums[size:] - sums[:-size]) * _powers(BACK, count)


_known_powers: dict[int, np.ndarray] = {}


def _powers(base: np.uint64, count: int) -> np.ndarray:
    known = _known_powers.get(int(base))
    if known is None or len(known) < count:
        known = np.full(max(count, 1 << 15), base)
        known[0] = 1
        known = _known_powers[int(base)] = np.cumprod(known, dtype=np.uint64)
    return known[:count]


def tile(text: np.ndarray, item: np.ndarray, least: int) -> list[tuple[int, int, int]]:
    """Non-overlapping common runs (text start, item start, length) of at least ``least`` words, longest first.

    Equal lengths are taken in the text's order, then the item's.  Runs of one
    length are found by comparing hashes of all free runs of that length.
    """
    free_text, free_item = np.ones(len(text), bool), np.ones(len(item), bool)
    tiles: list[tuple[int, int, int]] = []
    size = min(len(text), len(item))
    while size >= least:
        size = _longest_common(text, item, free_text, free_item, least, size)
        if size < least:
            break
        in_text = _free_runs(text, free_text, size)
        places: dict[int, list[int]] = {}
        for at, key in zip(*_free_runs(item, free_item, size)):
            places.setdefault(int(key), []).append(int(at))
        for at, key in zip(*in_text):
            for start in places.get(int(key), ()):
                if (free_text[at:at + size].all() and free_item[start:start + size].all()
                        and (text[at:at + size] == item[start:start + size]).all()):
                    free_text[at:at + size] = free_item[start:start + size] = False
                    tiles.append((int(at), start, size))
                    break
        size -= 1
    return tiles


def _free_runs(numbers: np.ndarray, free: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Starts and hashes of the runs of ``size`` words without a marked word."""
    hashes = run_hashes(numbers, size)
    taken = np.concatenate([[0], np.cumsum(~free)])
    starts = np.flatnonzero(taken[size:] == taken[:-size])
    return starts, hashes[starts]


def _longest_common(text, item, free_text, free_item, least: int, most: int) -> int:
    """The length of the longest common free run, at most ``most``; below ``least`` if there is none."""
    low, high = least - 1, most
    while low < high:  # a common run of some length contains one of every smaller length
        middle = (low + high + 1) // 2
        if np.isin(_free_runs(item, free_item, middle)[1], _free_runs(text, free_text, middle)[1]).any():
            low = middle
        else:
            high = middle - 1
    return low


class BenchmarkPart:
    """Benchmark items as word numbers, with the places of their shortest runs."""

    def __init__(self, items: list[tuple[int, list[str]]], least: int):
        self.least, self.numbers, self.items = least, {}, []
        seeds, owners = [], []
        for item_id, words in items:
            found = np.array([self.numbers.setdefault(w, len(self.numbers)) for w in words], np.int64)
            runs = run_hashes(found, min(least, len(found)))
            seeds.append(runs)
            owners.append(np.full(len(runs), len(self.items)))
            self.items.append((item_id, found))
        keys = np.concatenate(seeds) if seeds else np.zeros(0, np.uint64)
        order = np.argsort(keys, kind="stable")
        self.seeds, self.owners = keys[order], np.concatenate(owners)[order] if seeds else np.zeros(0, np.int64)
        self.short = sorted({len(n) for _, n in self.items if len(n) < least})

    def shared(self, numbers: np.ndarray) -> set[int]:
        """Items that have a seed run in common with a document."""
        found: set[int] = set()
        for size in {self.least, *self.short}:
            if len(numbers) < size:
                continue
            known = np.concatenate([[0], np.cumsum(numbers >= 0)])
            whole = known[size:] - known[:-size] == size  # runs of benchmark words only
            if not whole.any():
                continue
            hashes = run_hashes(numbers, size)[whole]
            start, end = np.searchsorted(self.seeds, hashes), np.searchsorted(self.seeds, hashes, "right")
            for a, b in zip(start[end > start], end[end > start]):
                found.update(self.owners[a:b].tolist())
        return found

    def matches(self, text: str | None, coverage: float) -> Iterator[tuple[int, float, int, int]]:
        """(item_id, covered share, longest run, number of runs) for each item covered enough."""
        numbers = np.array([*map(self._number, WORD.findall((text or "").lower()))], np.int64)
        for owner in sorted(self.shared(numbers)):
            item_id, item = self.items[owner]
            tiles = tile(numbers, item, min(self.least, len(item)))
            share = sum(size for _, _, size in tiles) / len(item)
            if share >= coverage:
                yield item_id, share, max(size for _, _, size in tiles), len(tiles)

    def _number(self, word: str) -> int:
        return self.numbers.get(word, -1)


def _parts(benchmark: DataFrame, least: int) -> Iterator[BenchmarkPart]:
    """The benchmark in parts of bounded size, so that each can be sent to all tasks."""
    part, size = [], 0
    for item_id, text in benchmark.select("item_id", F.col("text").cast("string")).toLocalIterator():
        words = WORD.findall((text or "").lower())
        if item_id is None or not words:
            continue
        part.append((item_id, words))
        size += len(words)
        if size >= PASS_WORDS:
            yield BenchmarkPart(part, least)
            part, size = [], 0
    yield BenchmarkPart(part, least)


def benchmark_matches(docs: DataFrame, benchmark: DataFrame, least: int = 5, coverage: float = 0.6) -> DataFrame:
    """Pairs (doc_id, item_id) where the document holds at least ``coverage`` of the item's words.

    Only runs of ``least`` or more words count; a shorter item must occur whole.
    Also returns coverage, longest_run and n_runs.  Case and punctuation are
    ignored.  Null and wordless texts match nothing, nor do items without an id;
    repeated rows give repeated pairs.
    """
    spark = docs.sparkSession
    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, item_id {benchmark.schema['item_id'].dataType.simpleString()}, coverage double, longest_run int, n_runs int"
    out = None
    for part in _parts(benchmark, least):
        shared = spark.sparkContext.broadcast(part)

        def batches(rows: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            own = shared.value
            for batch in rows:
                found = [(i, *m) for i, t in enumerate(batch.column(1)) for m in own.matches(t.as_py(), coverage)]
                if found:
                    at, *columns = zip(*found)
                    kinds = [None, pa.float64(), pa.int32(), pa.int32()]
                    yield pa.RecordBatch.from_arrays(
                        [batch.column(0).take(pa.array(at)), *(pa.array(c, k) for c, k in zip(columns, kinds))],
                        ["doc_id", "item_id", "coverage", "longest_run", "n_runs"])

        found = docs.select("doc_id", F.col("text").cast("string")).mapInArrow(batches, schema)
        out = found if out is None else out.union(found)
    return out


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that hold no benchmark item; rows without doc_id stay."""
    found = benchmark_matches(docs, benchmark).select("doc_id").distinct()
    return docs.join(found, "doc_id", "left_anti").select(docs.columns)


def contaminated_documents(spark, folder: str) -> DataFrame:
    """Every benchmark item found in ``documents``, with the share of it that the document holds."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return benchmark_matches(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))
