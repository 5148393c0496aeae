"""Remove lines that repeat, exactly or nearly, anywhere in a corpus.

Lines are normalised and collapsed to distinct ones, which get a SimHash
fingerprint of their words.  Fingerprints are cut into blocks, in several
orders of their bits, and lines that agree on a block meet.  Those with a near
fingerprint meet again with their words and are verified by edit similarity.
Lines that are linked already are not compared again, so a group of near lines
makes about as many links as it has lines.  The first occurrence of each group
stays.
"""

from __future__ import annotations

import math
import string
from collections.abc import Container, Iterator, Sequence

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.llm.batches import text_runs
from orderloom.llm.components import components
from orderloom.llm.staging import staged

# Case, punctuation and the value of digits don't tell lines apart.
DIGITS = bytes.maketrans(b"123456789", b"000000000")
PUNCTUATION = string.punctuation.encode()
# Lines with one edit in twenty words are near.  Fingerprints of much less similar lines share no block.
SIMILARITY = 0.95
# Lines with fewer words differ by more than the similarity allows, or not at all.
LEAST_WORDS = 20
BITS = 128
# Words of this many bytes tell lines apart by themselves.
LONG_WORD = 6
# Bits that differ, on average, between lines that are just similar enough, and the share of them to find.
NEAR_BITS = 16
RECALL = 0.95
# A block has this many bits at least, and about this many lines agree on it by chance in a large corpus.
LEAST_BLOCK_BITS = 12
LINES_PER_BLOCK = 512
# Near lines differ in no more bits than this, and unrelated ones hardly ever in so few.
MOST_APART = 30
# Fingerprints compared at a time.
COMPARED = 1 << 16
# A lookup table with at most this many entries is sent to all tasks; a larger one is joined by a shuffle.
SMALL_TABLE = 1_000_000
# Words are counted in this many buckets to tell most different lines apart.
BUCKETS = 64


def line_words(text: str, wanted: Container[int] | None = None) -> list[tuple[int, list[bytes]]]:
    """(line number, normalised words) of each line that has a word, or of the ``wanted`` ones among them."""
    plain = text.lower().encode("utf-8", "surrogatepass").translate(DIGITS, PUNCTUATION)
    return [(number, words) for number, line in enumerate(plain.split(b"\n"))
            if (wanted is None or number in wanted) and (words := line.split())]


def line_fingerprints(hashes: np.ndarray, short: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """SimHash of each line as 16 bytes, from its words' hashes of 16 bytes: a bit is set if most words set it.

    Unrelated lines share many short words, so a short word counts together with the word behind it.
    """
    ends = np.cumsum(sizes)
    following = np.roll(hashes, -1, axis=0)
    following[ends - 1] = 0
    following[~short] = 0
    features = hashes ^ np.roll(following, 1, axis=1)
    # Eight one-byte counters are added as one number.  They hold up to 255, so longer lines are added up in parts.
    parts = (sizes + 254) // 255
    within = np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts)
    counts = np.add.reduceat(np.unpackbits(features, axis=1).view(np.uint64), np.repeat(ends - sizes, parts) + 255 * within, axis=0).view(np.uint8)
    ones = np.add.reduceat(counts, np.cumsum(parts) - parts, axis=0, dtype=np.int64)
    return np.packbits(2 * ones > sizes[:, None], axis=1)


def hashed_lines(texts: list[str | None]) -> list[np.ndarray]:
    """(text, line number, identity, words, fingerprint in two halves) of the lines of some texts, as columns."""
    at, places, sizes, lengths, digests, identities = [], [], [], [], [], []
    for number, text in enumerate(texts):
        for place, words in line_words(text or ""):
            raw = b"".join(map(xxhash.xxh3_128_digest, words))
            at.append(number)
            places.append(place)
            sizes.append(len(words))
            lengths.extend(map(len, words))
            digests.append(raw)
            identities.append(xxhash.xxh64_intdigest(raw) - (1 << 63))
    hashes, words = np.frombuffer(b"".join(digests), np.uint8).reshape(-1, 16), np.array(sizes, np.int64)
    halves = line_fingerprints(hashes, np.array(lengths) < LONG_WORD, words).view(np.int64) if sizes else np.zeros((0, 2), np.int64)
    return [np.array(at, np.int64), np.array(places, np.int32), np.array(identities, np.int64), words.astype(np.int32),
            np.ascontiguousarray(halves[:, 0]), np.ascontiguousarray(halves[:, 1])]


def edit_distance(a: Sequence[int], b: Sequence[int], most: int) -> int:
    """Insertions, deletions and replacements that turn ``a`` into ``b``; above ``most`` any larger number.

    One column of the distance table is kept as two bit sets, of the places
    where it rises and where it falls, and each word of ``b`` updates them whole.
    """
    size, left = len(a), len(b)
    if abs(size - left) > most or not size or not left:
        return max(size, left)
    places: dict[int, int] = {}
    for at, word in enumerate(a):
        places[word] = places.get(word, 0) | 1 << at
    every, last = (1 << size) - 1, size - 1
    rises, falls, distance = every, 0, size
    for word in b:
        same = places.get(word, 0)
        level = (((same & rises) + rises) ^ rises) | same
        up, down = falls | (every & ~(level | rises)), rises & level
        distance += (up >> last & 1) - (down >> last & 1)
        left -= 1
        if distance - left > most:
            return most + 1
        up, down = up << 1 | 1, down << 1
        carried = same | falls
        rises, falls = (down | ~(carried | up)) & every, up & carried & every
    return distance


def similar_words(a: bytes, b: bytes, least: float) -> bool:
    """Whether two lines, as 32-bit word hashes, have an edit similarity of ``least`` or more."""
    longer = max(len(a), len(b)) // 4
    most = int((1 - least) * longer + 1e-9)
    return edit_distance(memoryview(a).cast("I"), memoryview(b).cast("I"), most) <= most


def block_plan(lines: int) -> list[np.ndarray]:
    """The blocks to search, each as the places of its bits.

    Blocks widen with the number of lines, so that few agree by chance, and wider
    ones need more orders of the bits to find as many near lines.
    """
    width = max(LEAST_BLOCK_BITS, math.ceil(math.log2(lines / LINES_PER_BLOCK)) if lines > LINES_PER_BLOCK else 0)
    agree = (1 - width / BITS) ** NEAR_BITS
    needed = math.ceil(math.log(1 - RECALL) / math.log(1 - agree))
    shuffled = np.random.default_rng(0)
    blocks = [order[i:i + width] for order in (shuffled.permutation(BITS) for _ in range(0, needed, BITS // width))
              for i in range(0, BITS - width + 1, width)]
    return blocks[:needed]


def _block_masks(blocks: list[np.ndarray]) -> np.ndarray:
    """The bits of each block as two numbers, in the order of the fingerprint's halves."""
    marked = np.zeros((len(blocks), BITS), np.uint8)
    for number, block in enumerate(blocks):
        marked[number, block] = 1
    return np.packbits(marked, axis=1).view(np.uint64)


def _close(keys: np.ndarray, p0: np.ndarray, p1: np.ndarray, masks: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """All pairs of places with one key and near fingerprints, in parts; rows are sorted by key.

    A pair that agrees on several blocks comes under the first of them only.
    """
    p0, p1 = p0.view(np.uint64), p1.view(np.uint64)
    edges = np.flatnonzero(np.diff(keys, prepend=keys[:1] - 1, append=keys[-1:] + 1))
    several = np.diff(edges) > 1
    for low, high in zip(edges[:-1][several].tolist(), edges[1:][several].tolist()):
        earlier = masks[:keys[low] % len(masks)]
        rows = max(1, COMPARED // (high - low))
        for top in range(low, high - 1, rows):
            side = slice(top, min(top + rows, high))
            differ = np.bitwise_count(p0[side, None] ^ p0[None, top:high])
            differ += np.bitwise_count(p1[side, None] ^ p1[None, top:high])
            one, other = np.divmod(np.flatnonzero(differ <= MOST_APART), high - top)
            behind = other > one
            one, other = one[behind] + top, other[behind] + top
            for m0, m1 in earlier:
                if not len(one):
                    break
                first = ((p0[one] ^ p0[other]) & m0 | (p1[one] ^ p1[other]) & m1) != 0
                one, other = one[first], other[first]
            if len(one):
                yield one, other


def _whole_keys(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """The rows of a partition, sorted by their first column, in parts that hold all rows of each key."""
    held = None
    for part in parts:
        if part.num_rows:
            held = pa.concat_tables([*([held] if held else []), pa.Table.from_batches([part])])
            keys = held.column(0).to_numpy()
            whole = int(np.searchsorted(keys, keys[-1]))  # the last key may go on
            if whole:
                yield held.slice(0, whole)
                held = held.slice(whole)
    if held:
        yield held


def near_fingerprints(lines: DataFrame, blocks: list[np.ndarray]) -> DataFrame:
    """(key, line, p0, p1) of the ``lines`` (line, p0, p1) that have a near fingerprint under a block's key."""
    schema, names = "key long, line long, p0 long, p1 long", ["key", "line", "p0", "p1"]
    weights, masks = 1 << np.arange(len(blocks[0]), dtype=np.int64), _block_masks(blocks)

    def keyed(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            halves = [part.column(c).to_numpy() for c in (1, 2)]
            bits = np.unpackbits(np.stack(halves, axis=1).view(np.uint8), axis=1)
            for number, block in enumerate(blocks):
                keys = bits[:, block] @ weights * len(blocks) + number
                yield pa.RecordBatch.from_arrays([pa.array(keys), *part.columns], names)

    def met(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in _whole_keys(parts):
            keys, lines, p0, p1 = (c.to_numpy() for c in part.columns)
            near = np.zeros(len(keys), bool)
            for one, other in _close(keys, p0, p1, masks):
                near[one] = near[other] = True
            yield pa.RecordBatch.from_arrays([pa.array(c[near]) for c in (keys, lines, p0, p1)], names)

    return lines.mapInArrow(keyed, schema).repartition("key").sortWithinPartitions("key").mapInArrow(met, schema)


class WordLists:
    """The words of some lines, as 32-bit hashes, and which of the lines are linked."""

    def __init__(self, words: list[bytes]):
        self._words = words
        self._sizes = np.array([len(w) // 4 for w in words], np.int64)
        places = np.repeat(np.arange(len(words)) * BUCKETS, self._sizes) + np.frombuffer(b"".join(words), np.uint32) % BUCKETS
        self._counts = np.bincount(places, minlength=len(words) * BUCKETS).astype(np.int16).reshape(-1, BUCKETS)
        self._above = np.arange(len(words))

    def _top(self, line: int) -> int:
        above = self._above
        while above[line] != line:
            above[line] = line = above[above[line]]
        return line

    def link(self, one: np.ndarray, other: np.ndarray) -> Iterator[tuple[int, int]]:
        """Link those of the pairs that are similar, and return the links that join two groups."""
        while (self._above != (higher := self._above[self._above])).any():
            self._above = higher
        apart = self._above[one] != self._above[other]
        one, other = one[apart], other[apart]
        # An edit changes the number of words by one at most, and the counts of two buckets.
        most = ((1 - SIMILARITY) * np.maximum(self._sizes[one], self._sizes[other]) + 1e-9).astype(np.int64)
        maybe = np.abs(self._sizes[one] - self._sizes[other]) <= most
        one, other, most = one[maybe], other[maybe], most[maybe]
        maybe = np.abs(self._counts[one] - self._counts[other]).sum(axis=1, dtype=np.int64) <= 2 * most
        for a, b in zip(one[maybe].tolist(), other[maybe].tolist()):
            x, y = self._top(a), self._top(b)
            if x != y and similar_words(self._words[a], self._words[b], SIMILARITY):
                self._above[max(x, y)] = min(x, y)
                yield a, b


def line_links(near: DataFrame, words: DataFrame, blocks: list[np.ndarray]) -> DataFrame:
    """Links (a, b) that connect all similar lines among those that are ``near`` (key, line, p0, p1) under a key.

    ``words`` is (line, words).  Each part of a task returns fewer links than it has lines.
    """
    masks = _block_masks(blocks)

    def linked(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in _whole_keys(parts):
            keys, lines, p0, p1 = (c.to_numpy() for c in part.columns[:4])
            lines, first, own = np.unique(lines, return_index=True, return_inverse=True)
            lists = WordLists(part.column(4).take(pa.array(first)).to_pylist())
            links = [link for one, other in _close(keys, p0, p1, masks) for link in lists.link(own[one], own[other])]
            ends = lines[np.array(links, np.int64).reshape(-1, 2)]
            yield pa.RecordBatch.from_arrays([pa.array(ends[:, 0]), pa.array(ends[:, 1])], ["a", "b"])

    met = near.join(words, "line").select("key", "line", "p0", "p1", "words")
    return met.repartition("key").sortWithinPartitions("key").mapInArrow(linked, "a long, b long")


def _lookup(table: DataFrame) -> DataFrame:
    """A staged table, to be broadcast if it is small enough."""
    return F.broadcast(table) if table.count() <= SMALL_TABLE else table


def line_groups(distinct: DataFrame, texts: DataFrame) -> DataFrame:
    """(node, root) of the lines in a group of near ones, from ``distinct`` (line, n_words, p0, p1, first).

    ``texts`` is (row, text), where the words of lines with a near fingerprint are read again.
    """
    lines = distinct.where(F.col("n_words") >= LEAST_WORDS).select("line", "p0", "p1")
    blocks = block_plan(lines.count())
    near = staged(near_fingerprints(lines, blocks), "near-lines")
    words = line_word_lists(distinct.join(near.select("line").distinct(), "line"), texts)
    return components(line_links(near, words, blocks))


def line_word_lists(lines: DataFrame, texts: DataFrame) -> DataFrame:
    """(line, words) of ``lines`` (line, first), with the words as 32-bit hashes; ``texts`` is (row, text)."""
    wanted = lines.groupBy("first.row").agg(F.collect_list(F.struct("first.place", "line")).alias("wanted"))

    def words(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            lines, found = [], []
            for text, own in zip(part.column(0), part.column(1)):
                own = {w["place"]: w["line"] for w in own.as_py()}
                for place, each in line_words(text.as_py(), own):
                    lines.append(own[place])
                    found.append(b"".join([xxhash.xxh3_128_digest(w)[:4] for w in each]))
            yield pa.RecordBatch.from_arrays([pa.array(lines, pa.int64()), pa.array(found, pa.binary())], ["line", "words"])

    read = texts.join(_lookup(staged(wanted, "wanted-lines")), "row").select("text", "wanted").mapInArrow(words, "line long, words binary")
    return read.dropDuplicates(["line"])


def dedupe_lines(docs: DataFrame) -> DataFrame:
    """``docs`` with repeated lines taken out of ``text``, plus n_lines and n_removed.

    A line's first occurrence, by doc_id and position, stays.  Lines without a
    word stay and count as no line.  Rows that agree in doc_id and text are one
    document and keep the same lines.  Null texts stay null.  Columns of ``docs``
    named n_lines or n_removed are replaced; all others are kept, whatever their
    names.
    """
    docs = docs.drop("n_lines", "n_removed").withColumn("text", F.col("text").cast("string"))
    names, kind = docs.columns, docs.schema["doc_id"].dataType.simpleString()
    row = F.xxhash64("doc_id", "text").alias("row")
    # Plain column numbers cannot clash with the names used here.
    numbered = docs.select(row, *[F.col(f"`{c}`").alias(f"c{i}") for i, c in enumerate(names)])
    text = f"c{names.index('text')}"

    def hashed(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_runs(parts, 2):
            at, *columns = hashed_lines(part.column(2).to_pylist())
            yield pa.RecordBatch.from_arrays([*(part.column(c).take(pa.array(at)) for c in (0, 1)), *map(pa.array, columns)],
                                             ["row", "doc_id", "place", "line", "n_words", "p0", "p1"])

    lines = staged(docs.select(row, "doc_id", "text").mapInArrow(
        hashed, f"row long, doc_id {kind}, place int, line long, n_words int, p0 long, p1 long"), "lines")
    order = F.struct(F.col("doc_id").isNull().alias("late"), "doc_id", "row", "place")
    distinct = staged(lines.groupBy("line").agg(
        F.min(order).alias("first"), F.count("*").alias("n"), *[F.min(c).alias(c) for c in ("n_words", "p0", "p1")]), "distinct-lines")

    roots = staged(line_groups(distinct, numbered.select("row", F.col(text).alias("text"))), "line-groups")
    linked = distinct.join(roots, distinct.line == roots.node).select("line", "root", "first")
    heads = linked.groupBy("root").agg(F.min("first").alias("head"))
    linked = linked.join(heads, "root").select("line", "head")
    exact = distinct.where("n > 1").join(linked, "line", "left_anti").select("line", F.col("first").alias("head"))
    groups = staged(linked.union(exact), "repeated-lines")

    repeats = lines.select("row", "place", "line").join(groups, "line").where(
        (F.col("row") != F.col("head.row")) | (F.col("place") != F.col("head.place")))
    dropped = staged(repeats.groupBy("row").agg(F.collect_set("place").alias("dropped")), "dropped-lines")
    total = dropped.agg(F.sum(F.size("dropped") + 1)).first()[0] or 0
    joined = numbered.join(F.broadcast(dropped) if total <= SMALL_TABLE else dropped, "row", "left").select(*numbered.columns[1:], "dropped")
    at = names.index("text")

    def rebuilt(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_runs(parts, at):
            texts, counts, removed = [], [], []
            for text, out in zip(part.column(at), part.column(len(names))):
                text, out = text.as_py(), set(out.as_py() or ())
                each = (text or "").split("\n")
                texts.append("\n".join(x for i, x in enumerate(each) if i not in out) if out else text)
                counts.append(sum(1 for x in each if x.strip()))
                removed.append(len(out))
            columns = part.columns[:-1]
            columns[at] = pa.array(texts, pa.string())
            yield pa.RecordBatch.from_arrays([*columns, pa.array(counts, pa.int64()), pa.array(removed, pa.int64())],
                                             [*names, "n_lines", "n_removed"])

    schema = "".join(f"`{f.name}` {f.dataType.simpleString()}, " for f in docs.schema)
    return joined.mapInArrow(rebuilt, schema + "n_lines long, n_removed long")


def document_lines(spark, folder: str) -> DataFrame:
    """All ``documents`` without lines that occur earlier in the corpus."""
    return dedupe_lines(spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text"))
