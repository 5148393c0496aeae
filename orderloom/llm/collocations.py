"""Find phrases whose words occur together more often than chance, per language.

Frequent words are numbered by frequency, so common pairs of neighbours have two
small numbers.  They are counted in dense tiles addressed by the two numbers,
and rarer pairs as sorted lists.  Frequent pairs are numbered again in the same
way, and a pair followed by a word is the next pair to count; so phrases grow by
a word each time.  A phrase can only be frequent if all its parts are.

The text is kept in chunks of coded words.  A chunk deals its pairs into buckets.
A bucket adds up its pairs over all chunks, numbers the frequent ones, and gives
each chunk the numbers of its own; so no task needs those of the whole corpus.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderloom.llm.staging import Workspace

MOST_WORDS = 5
LEAST_COUNT = 100
REPORTED = 2000
# Words in a chunk, but for the last text, which stays whole.
CHUNK_WORDS = 400_000
# A dense tile has this many numbers on each side; 16 x 16 tiles hold the most frequent pairs.
TILE = 1024
TILES = 16
# With fewer pairs than this, a tile is counted as a sorted list too.
DENSE_FROM = 20_000
# There is a bucket of pairs for this many chunks, so a bucket holds about as many pairs as they do.
BUCKET_CHUNKS = 4
# White space becomes a blank, and what ends a piece becomes a line break.
MARKS = bytes.maketrans(b"\t.,;:!?\x0b\x0c\r", b" " + b"\n" * 9)
# Stands between pieces; no text has this byte.
BREAK = b"\xff"


def _packed(numbers: np.ndarray) -> bytes:
    """Numbers from -1 on, all lowest bytes first and all highest last, which compresses well."""
    return (numbers + 1).astype("<i4").view(np.uint8).reshape(-1, 4).T.tobytes()


def _unpacked(packed: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(packed, np.uint8).reshape(4, -1).T).view("<i4").ravel() - 1


def coded_chunks(docs: DataFrame) -> DataFrame:
    """(chunk, codes, langs, words, n): the texts as places in the chunk's own list of words, and how often each occurs."""
    def batches(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, codes, size = TaskContext.get().partitionId() << 32, [], 0
        places: dict[str, dict[bytes, int]] = {}

        def chunk() -> pa.RecordBatch:
            coded = np.concatenate(codes)
            words = [(place, lang, word) for lang, own in places.items() for word, place in own.items()]
            words.sort()
            columns = [pa.array([number]), pa.array([_packed(coded)]), pa.array([[lang for _, lang, _ in words]]),
                       pa.array([[None if word == BREAK else word.decode() for _, _, word in words]], pa.list_(pa.string())),
                       pa.array([np.bincount(coded, minlength=len(words))])]
            return pa.RecordBatch.from_arrays(columns, ["chunk", "codes", "langs", "words", "n"])

        for part in parts:
            for text, lang in zip(part.column(0), part.column(1)):
                if not places:
                    following = count().__next__
                own = places.setdefault(lang.as_py(), defaultdict(following))
                plain = text.as_py().encode("utf-8", "surrogatepass").lower().translate(MARKS)
                words = plain.replace(b"\n", b" \xff ").split()
                words.append(BREAK)
                codes.append(np.fromiter(map(own.__getitem__, words), np.int32, len(words)))
                size += len(words)
                if size >= CHUNK_WORDS:
                    yield chunk()
                    number, codes, size, places = number + 1, [], 0, {}
        if codes:
            yield chunk()

    texts = docs.select(F.coalesce(F.col("text").cast("string"), F.lit("")), F.coalesce(F.col("lang").cast("string"), F.lit("und")))
    return texts.mapInArrow(batches, "chunk long, codes binary, langs array<string>, words array<string>, n array<long>")


def pair_counts(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The different pairs (a, b) of numbers, and how often each occurs."""
    near = (a < TILE * TILES) & (b < TILE * TILES)
    rest_a, rest_b, out = [a[~near]], [b[~near]], []
    a, b = a[near], b[near]
    tile = (a // TILE * TILES + b // TILE).astype(np.uint8)
    order = np.argsort(tile, kind="stable")
    ends = np.cumsum(np.bincount(tile, minlength=TILES * TILES))
    for number, (low, high) in enumerate(zip(np.append(0, ends[:-1]), ends)):
        own_a, own_b = a[order[low:high]], b[order[low:high]]
        if high - low < DENSE_FROM:
            rest_a.append(own_a)
            rest_b.append(own_b)
            continue
        counts = np.bincount(own_a % TILE * TILE + own_b % TILE, minlength=TILE * TILE)
        cells = np.flatnonzero(counts)
        out.append((number // TILES * TILE + cells // TILE, number % TILES * TILE + cells % TILE, counts[cells]))
    keys, counts = np.unique(np.concatenate(rest_a).astype(np.int64) << 32 | np.concatenate(rest_b), return_counts=True)
    out.append((keys >> 32, keys & 0xFFFFFFFF, counts))
    return tuple(np.concatenate([x[i] for x in out]) for i in range(3))


def _lists(starts: np.ndarray, *columns: np.ndarray) -> list[pa.Array]:
    """Columns cut into lists at these places; the last list ends where the column does."""
    edges = pa.array(np.append(starts, len(columns[0])).astype(np.int32))
    return [pa.ListArray.from_arrays(edges, pa.array(column)) for column in columns]


def _counted(number: int, words: np.ndarray, phrases: np.ndarray, size: int, buckets: int) -> pa.Table:
    """A chunk in one row, and a row for each bucket of its pairs of a phrase of ``size`` words and the word behind it."""
    # The phrase that starts one word later must be frequent as well, which takes in the word behind.
    at = np.flatnonzero((phrases[:-1] >= 0) & (phrases[1:] >= 0))
    at = at[at + size < len(words)]
    a, b, n = (x.astype(np.int32) for x in pair_counts(phrases[at], words[at + size]))
    mixed = (a.astype(np.uint64) << np.uint64(32) | b.astype(np.uint64)) * np.uint64(0x9E3779B97F4A7C15)
    bucket = (mixed >> np.uint64(33)).astype(np.int64) % buckets
    order = np.argsort(bucket, kind="stable")
    own, starts = np.unique(bucket[order], return_index=True)
    none = [None] * len(own)
    columns = [pa.array(np.full(len(own) + 1, number)), pa.array([None, *own.tolist()], pa.int32()),
               pa.array([_packed(words), *none], pa.binary()), pa.array([_packed(phrases), *none], pa.binary()),
               *_lists(np.append(0, starts), a[order], b[order], n[order])]
    return pa.Table.from_arrays(columns, ["chunk", "bucket", "words", "phrases", "a", "b", "n"])


COUNTED = "chunk long, bucket int, words binary, phrases binary, a array<int>, b array<int>, n array<int>"


def _numbered_words(buckets: int):
    """A chunk with the numbers of its words in place of the codes, -1 for rare words and breaks."""
    def chunk(coded: pa.Table, found: pa.Table) -> pa.Table:
        codes = _unpacked(coded["codes"][0].as_py())
        numbers = np.full(int(codes.max()) + 1, -1, np.int32)
        numbers[found["place"].to_numpy()] = found["id"].to_numpy()
        return _counted(coded["chunk"][0].as_py(), numbers[codes], numbers[codes], 1, buckets)
    return chunk


def _numbered_phrases(size: int, buckets: int):
    """A chunk whose phrases have grown to ``size`` words."""
    def chunk(counted: pa.Table, found: pa.Table) -> pa.Table:
        words, phrases = (_unpacked(counted[c][0].as_py()) for c in ("words", "phrases"))
        longer = np.full(len(words), -1, np.int32)
        a, b, ids = (pc.list_flatten(found[c]).to_numpy() for c in ("a", "b", "id"))
        if len(ids):
            keys = a.astype(np.int64) << 32 | b
            order = np.argsort(keys)
            keys, ids = keys[order], ids[order]
            own = phrases[:len(words) - size + 1].astype(np.int64) << 32 | words[size - 1:]
            own[(phrases[:len(own)] < 0) | (words[size - 1:] < 0)] = -1
            place = np.minimum(np.searchsorted(keys, own), len(keys) - 1)
            longer[:len(own)] = np.where(keys[place] == own, ids[place], -1)
        return _counted(counted["chunk"][0].as_py(), words, longer, size, buckets)
    return chunk


def _frequent_pairs(least: int, buckets: int, returned: bool):
    """The frequent pairs of a bucket in a row without a chunk and, if ``returned``, those of each chunk in its own row."""
    def bucket(pairs: pa.Table) -> pa.Table:
        a, b, n = (pc.list_flatten(pairs[c]).to_numpy() for c in ("a", "b", "n"))
        keys, place = np.unique(a.astype(np.int64) << 32 | b, return_inverse=True)
        total = np.bincount(place, n).astype(np.int64)
        frequent = np.flatnonzero(total >= least)
        frequent = frequent[np.argsort(-total[frequent], kind="stable")]
        # Buckets take turns, so numbers follow the frequency over all buckets too, nearly.
        ids = np.full(len(keys), -1, np.int32)
        ids[frequent] = np.arange(len(frequent)) * buckets + pairs["bucket"][0].as_py()
        columns = [(keys[frequent] >> 32).astype(np.int32), keys[frequent].astype(np.int32), total[frequent], ids[frequent]]
        chunks, starts = [None], np.zeros(1, np.int64)
        if returned:
            row = np.repeat(np.arange(pairs.num_rows), pc.list_value_length(pairs["a"]).to_numpy())
            kept = np.flatnonzero(ids[place] >= 0)
            rows, first = np.unique(row[kept], return_index=True)
            chunks += pairs["chunk"].to_numpy()[rows].tolist()
            starts = np.append(starts, len(frequent) + first)
            columns = [np.append(x, y[kept]) for x, y in zip(columns, (a, b, n, ids[place]))]
        return pa.Table.from_arrays([pa.array(chunks, pa.int64()), *_lists(starts, *columns)], ["chunk", "a", "b", "n", "id"])
    return bucket


def ranked(tables: Workspace, name: str, counts: DataFrame, keys: list[str]) -> DataFrame:
    """``counts`` with an ``id`` from 0 on, in falling order of ``n``.

    Rows are sorted in ranges and numbered within each; only the sizes of the
    ranges, one number per partition, are read by the driver.
    """
    order = [F.desc("n"), *keys]
    sorted_rows = counts.repartitionByRange(*order).sortWithinPartitions(*order)
    table = tables.save(name, sorted_rows.withColumn("at", F.monotonically_increasing_id()))
    part = F.shiftright("at", 33)
    sizes = table.groupBy(part.alias("part")).agg(F.count("*")).orderBy("part").collect()
    before = np.cumsum([0, *(n for _, n in sizes)]).tolist()
    offsets = table.sparkSession.createDataFrame([(p, b) for (p, _), b in zip(sizes, before)], "part long, before long")
    placed = table.withColumn("part", part).join(F.broadcast(offsets), "part")
    return placed.withColumn("id", (F.col("before") + F.col("at") - F.shiftleft("part", 33)).cast("int")).drop("at", "part", "before")


def frequent_phrases(docs: DataFrame, least: int, most_words: int) -> tuple[DataFrame, DataFrame]:
    """All phrases of up to ``most_words`` words with ``least`` occurrences, and the number of words per language.

    The first table is (lang, phrase, size, n), the second (lang, total).
    """
    tables = Workspace(docs.sparkSession, "phrases")
    chunks = tables.save("chunks", coded_chunks(docs))
    own = chunks.select("chunk", F.posexplode(F.arrays_zip("langs", "words", "n")).alias("place", "w")).select(
        "chunk", "place", F.col("w.langs").alias("lang"), F.col("w.words").alias("word"), F.col("w.n").alias("n")).where("word is not null")
    counts = tables.save("counts", own.groupBy("lang", "word").agg(F.sum("n").alias("n")))
    totals = counts.groupBy("lang").agg(F.sum("n").alias("total"))
    words = ranked(tables, "words", counts.where(F.col("n") >= least), ["lang", "word"])
    found = own.select("chunk", "place", "lang", "word").join(words.select("lang", "word", "id"), ["lang", "word"])
    buckets = chunks.count() // BUCKET_CHUNKS + 1
    coded, found = chunks.select("chunk", "codes").groupBy("chunk"), found.select(F.col("chunk").alias("home"), "place", "id").groupBy("home")
    counted = tables.save("counted-1", coded.cogroup(found).applyInArrow(_numbered_words(buckets), COUNTED))
    tables.drop("chunks")

    level = words.select("id", "lang", F.col("word").alias("phrase"), F.lit(1).alias("size"), "n")
    single, every = level.select(F.col("id").alias("b"), F.col("phrase").alias("word")), level
    for size in range(2, most_words + 1):
        dealt = counted.where("bucket is not null").select("bucket", "chunk", "a", "b", "n").groupBy("bucket")
        pairs = tables.save(f"pairs-{size}", dealt.applyInArrow(
            _frequent_pairs(least, buckets, size < most_words), "chunk long, a array<int>, b array<int>, n array<long>, id array<int>"))
        if size < most_words:
            texts = counted.where("bucket is null").select("chunk", "words", "phrases").groupBy("chunk")
            found = pairs.where("chunk is not null").select("chunk", "a", "b", "id").groupBy("chunk")
            counted = tables.save(f"counted-{size}", texts.cogroup(found).applyInArrow(_numbered_phrases(size, buckets), COUNTED))
        tables.drop(f"counted-{size - 1}")
        grown = pairs.where("chunk is null").select(F.inline(F.arrays_zip("a", "b", "n", "id")))
        level = tables.save(f"phrases-{size}", grown.join(level.select(F.col("id").alias("a"), "lang", "phrase"), "a").join(single, "b").select(
            "id", "lang", F.concat_ws(" ", "phrase", "word").alias("phrase"), F.lit(size).alias("size"), "n"))
        tables.drop(f"pairs-{size}")
        every = every.union(level)
    return every.drop("id"), totals


def collocations(docs: DataFrame, least: int = LEAST_COUNT, most_words: int = MOST_WORDS, reported: int = REPORTED) -> DataFrame:
    """The phrases of each language that occur together most beyond chance.

    A-Z is lower-cased.  Phrases lie within pieces, which end at ``.,;:!?`` and
    line breaks.  A phrase of two or more words with ``a`` >= ``least``
    occurrences is cut in two where the parts, with ``l`` and ``r`` occurrences,
    make it least surprising; its score is 1000 * a * n / (l * r), rounded down,
    for ``n`` words in the language.  Phrases that only occur within one longer
    phrase are left out.  Returns the ``reported`` first of each language: lang,
    rank, phrase, a, l, r, n, score; ties go to the more frequent, then by text.

    Rows without a language form the language ``und``; null and empty texts have
    no words.  Repeated rows count each time.  Columns other than text and lang
    are not read.
    """
    phrases, totals = frequent_phrases(docs, least, most_words)
    words = F.split("phrase", " ")
    cuts = phrases.where("size > 1").select("lang", "phrase", "size", F.col("n").alias("a"), words.alias("w"),
                                            F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("k"))
    cuts = cuts.select("lang", "phrase", "size", "a", "k", F.array_join(F.slice("w", 1, F.col("k")), " ").alias("left"),
                       F.array_join(F.slice("w", F.col("k") + 1, F.col("size") - F.col("k")), " ").alias("right"))
    for side, n in (("left", "l"), ("right", "r")):
        cuts = cuts.join(phrases.select("lang", F.col("phrase").alias(side), F.col("n").alias(n)), ["lang", side])
    # Whole numbers of up to 38 digits keep the products exact.
    expected = F.col("l").cast("decimal(19,0)") * F.col("r").cast("decimal(19,0)")
    observed = F.col("a").cast("decimal(16,0)") * F.col("total").cast("decimal(16,0)") * F.lit(1000).cast("decimal(4,0)")
    scored = cuts.join(totals, "lang").withColumns({"_observed": observed, "_expected": expected}).withColumn(
        "score", F.expr("_observed div _expected"))
    lowest = scored.groupBy("lang", "phrase", "a", F.col("total").alias("n")).agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))

    # A longer phrase around this one that is as frequent implies one that is longer by a single word.
    within = cuts.where("l = a and k > 1").select("lang", F.col("left").alias("phrase")).union(
        cuts.where("r = a and size - k > 1").select("lang", "right"))
    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    kept = lowest.join(within.distinct(), ["lang", "phrase"], "left_anti").select(
        "lang", "phrase", "a", F.col("cut.l").alias("l"), F.col("cut.r").alias("r"), "n", F.col("cut.score").alias("score"))
    return kept.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= reported).select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")


def document_collocations(spark, folder: str) -> DataFrame:
    """The 2,000 strongest phrases of each language in ``documents``."""
    return collocations(spark.read.parquet(f"{folder}/documents.parquet"))
