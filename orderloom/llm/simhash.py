"""Near-duplicate documents by SimHash and a generalised pigeonhole search.

Fingerprints are cut into groups of correlated bits.  Each group gets its own
distance threshold, chosen by dynamic programming on estimated costs, so that
any two fingerprints within the overall distance agree closely on some group.
Fingerprints that meet on a group are then compared in full.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.llm.components import components
from orderloom.llm.staging import staged

BITS = 64
HASH_SEED = 42
# Shingles hashed in one numpy step, which bounds memory for very long texts.
SHINGLE_BLOCK = 1 << 18
# Above this many fingerprints under one key, links are found by shared
# neighbours instead of by comparing pairs; both ways find the same links.
CROWDED = 4000


def text_fingerprint(text: str | None, shingle: int) -> int:
    """The signed 64-bit SimHash of a text's word shingles; 0 for a text without words.

    A-Z is lower-cased, words end at ASCII white space, and a text with fewer
    words than ``shingle`` counts as one shingle.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    total = max(1, len(words) - shingle + 1)
    ones = np.zeros(BITS, np.int64)
    for start in range(0, total, SHINGLE_BLOCK):
        part = words[start:start + SHINGLE_BLOCK + shingle - 1]
        runs = zip(*(part[i:] for i in range(shingle))) if len(words) >= shingle else [part]
        hashes = np.fromiter(map(xxhash.xxh64_intdigest, map(b" ".join, runs), repeat(HASH_SEED)), np.uint64)
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(ones * 2 > total, bitorder="little").view(np.int64)[0])


def fingerprints(docs: DataFrame, shingle: int) -> DataFrame:
    """(doc_id, fingerprint) of every document; the fingerprint is a signed 64-bit number."""
    kind = docs.schema["doc_id"].dataType.simpleString()

    def batches(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            found = pa.array([text_fingerprint(t.as_py(), shingle) for t in part.column(1)], pa.int64())
            yield pa.RecordBatch.from_arrays([part.column(0), found], ["doc_id", "fingerprint"])

    return docs.select("doc_id", F.col("text").cast("string")).mapInArrow(batches, f"doc_id {kind}, fingerprint long")


def bit_overlaps(prints: DataFrame) -> np.ndarray:
    """How many fingerprints have bits i and j both set, as a 64 x 64 matrix over all rows."""

    def batches(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((BITS, BITS))
        for part in parts:
            rows = np.ascontiguousarray(part.column(0).to_numpy(zero_copy_only=False)).view(np.uint8).reshape(-1, 8)
            bits = np.unpackbits(rows, axis=1, bitorder="little").astype(np.float32)
            total += bits.T @ bits
        yield pa.RecordBatch.from_arrays([pa.array(range(BITS * BITS), pa.int32()),
                                          pa.array(total.ravel().astype(np.int64))], ["cell", "n"])

    cells = prints.select("fingerprint").mapInArrow(batches, "cell int, n long").groupBy("cell").agg(F.sum("n"))
    out = np.zeros(BITS * BITS)
    for cell, n in cells.collect():  # always 4,096 rows at most
        out[cell] = n
    return out.reshape(BITS, BITS)


def _correlated_groups(overlaps: np.ndarray, rows: int, groups: int) -> list[list[int]]:
    """Split the bits into groups of near equal width, each grown around bits that go together."""
    share = np.diag(overlaps) / rows
    spread = np.sqrt(share * (1 - share)) + 1e-9
    related = np.abs(overlaps / rows - np.outer(share, share)) / np.outer(spread, spread)
    free, out = set(range(BITS)), []
    for g in range(groups):
        width = len(free) // (groups - g)
        group = [min(free, key=lambda b: (share[b] * (1 - share[b]), b))]
        free.discard(group[0])
        while len(group) < width:
            best = max(free, key=lambda b: (related[b, group].sum(), -b))
            group.append(best)
            free.discard(best)
        out.append(sorted(group))
    return out


def _within(differs: np.ndarray) -> np.ndarray:
    """P(at most d of these bits differ) for d = 0, 1, ..., from each bit's chance to differ."""
    exact = np.array([1.0])
    for p in differs:
        exact = np.convolve(exact, [1 - p, p])
    return np.cumsum(exact)


def search_plan(overlaps: np.ndarray, rows: int, distance: int) -> list[tuple[list[int], int]]:
    """Bit groups with their thresholds, such that no pair within ``distance`` bits is missed.

    With thresholds t over m groups, sum(t + 1) = distance + 1 suffices: a pair
    that exceeded every threshold would differ in more than ``distance`` bits.
    A group may get -1 and is then not searched.  Dynamic programming picks the
    thresholds, and the number of groups, with the fewest estimated rows:
    search keys plus pairs that share one.
    """
    share = np.diag(overlaps) / max(rows, 1)
    differs = 2 * share * (1 - share)
    plans = []
    for m in range(2, distance + 2) if distance else [1]:
        groups = _correlated_groups(overlaps, max(rows, 1), m)
        best = {0: (0.0, [])}
        for group in groups:
            near, keys, costs = _within(differs[group]), 1, {-1: 0.0}
            for t in range(min(distance, len(group)) + 1):
                keys = sum(1 for d in range(t + 1) for _ in combinations(group, d)) if t < 3 else np.inf
                costs[t] = rows * (1.0 + keys) + rows * rows / 2 * near[t]
            best = {spent: min((cost + costs[t], [*chosen, t]) for before, (cost, chosen) in best.items()
                               for t in costs if before + t + 1 == spent)
                    for spent in range(distance + 2)
                    if any(before + t + 1 == spent for before in best for t in costs)}
        cost, thresholds = best[distance + 1]
        plans.append((cost, [(g, t) for g, t in zip(groups, thresholds) if t >= 0]))
    return min(plans, key=lambda p: p[0])[1]


def _signed(bits: tuple[int, ...] | list[int]) -> int:
    value = sum(1 << b for b in bits)
    return value - (1 << 64) if value >> 63 else value


def _masks(group: list[int], most: int, least: int = 0) -> list[int]:
    return [_signed(c) for d in range(least, most + 1) for c in combinations(group, d)]


def _flipped(column: str, masks: list[int]):
    return F.explode(F.transform(F.array(*map(F.lit, masks)), lambda m: F.col(column).bitwiseXOR(m)))


def fingerprint_links(prints: DataFrame, distance: int, crowded: int = CROWDED) -> DataFrame:
    """Links (a, b) that connect all distinct fingerprints within ``distance`` bits of each other.

    ``prints`` holds distinct values.  Pairs are compared where one value lies
    in the other's neighbourhood on a bit group.  Keys with more than
    ``crowded`` values skip the comparison: there every value is listed under
    all values near it, and whatever meets is linked to one of its group, which
    keeps the output in proportion to the input.
    """
    rows = prints.count()
    plan = search_plan(bit_overlaps(prints), rows, distance)
    kept = [F.col("fingerprint").bitwiseAND(_signed(group)) for group, _ in plan]
    exact = prints.select(F.posexplode(F.array(*kept)).alias("part", "key"), F.col("fingerprint").alias("b"))
    probes = prints.select(F.posexplode(F.array(*kept)).alias("part", "own"), F.col("fingerprint").alias("a"))
    flips = F.element_at(F.array(*[F.array(*map(F.lit, _masks(group, t))) for group, t in plan]), F.col("part") + 1)
    probes = probes.select("part", "a", F.explode(F.transform(flips, lambda m: F.col("own").bitwiseXOR(m))).alias("key"))

    full = staged(exact.groupBy("part", "key").count().where(F.col("count") > crowded).select("part", "key"), "crowded")
    apart = F.bit_count(F.col("a").bitwiseXOR(F.col("b")))
    if full.isEmpty():
        return exact.join(probes, ["part", "key"]).where((F.col("a") > F.col("b")) & (apart <= distance)).select("a", "b")
    thin = exact.join(full, ["part", "key"], "left_anti")
    pairs = thin.join(probes, ["part", "key"]).where((F.col("a") != F.col("b")) & (apart <= distance)).select("a", "b")
    crowd = staged(probes.join(full, ["part", "key"], "left_semi").select("a").distinct(), "crowd")
    every = list(range(BITS))
    inner = crowd.select("a", _flipped("a", _masks(every, distance // 2)).alias("near"))
    outer = crowd.select("a", _flipped("a", _masks(every, distance - distance // 2)).alias("near"))
    centres = inner.groupBy("near").agg(F.min("a").alias("b"))
    return pairs.union(outer.join(centres, "near").where("a <> b").select("a", "b"))


def near_duplicates(docs: DataFrame, shingle: int, distance: int, crowded: int = CROWDED) -> DataFrame:
    """Group documents whose fingerprints link at ``distance`` or fewer differing bits.

    Returns (doc_id, fingerprint, component_id), one row per input row; the
    component is named by its smallest doc_id.  Null, empty and blank texts have
    fingerprint 0 and link like any other value.  A group without any doc_id
    has a null component.  Columns other than doc_id and text are not read.
    """
    prints = staged(fingerprints(docs, shingle), "fingerprints")
    groups = staged(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"), F.count("*").alias("n")),
                    "distinct-fingerprints")
    roots = components(fingerprint_links(groups.select("fingerprint"), distance, crowded))
    linked = groups.join(roots, groups.fingerprint == roots.node).select("fingerprint", "root", "first_id")
    names = linked.groupBy("root").agg(F.min("first_id").alias("component_id"))
    linked = linked.join(names, "root").select("fingerprint", "component_id")
    copies = groups.where("n > 1").join(linked, "fingerprint", "left_anti").select("fingerprint", "first_id")
    known = staged(linked.union(copies), "components")
    return prints.join(known, "fingerprint", "left").select(
        "doc_id", "fingerprint", F.coalesce("component_id", "doc_id").alias("component_id"))


def keep_one_per_group(docs: DataFrame, shingle: int, distance: int) -> DataFrame:
    """The documents without near-duplicates: of each group the smallest doc_id stays.

    Rows that repeat one doc_id stay together; rows without doc_id stay as they are.
    """
    dropped = near_duplicates(docs, shingle, distance).where("component_id < doc_id").select("doc_id").distinct()
    return docs.join(dropped, "doc_id", "left_anti")


def document_fingerprint_groups(spark, folder: str) -> DataFrame:
    """Near-duplicate groups of ``documents``: 3-word shingles, at most 3 differing bits."""
    found = near_duplicates(spark.read.parquet(f"{folder}/documents.parquet"), shingle=3, distance=3)
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))
