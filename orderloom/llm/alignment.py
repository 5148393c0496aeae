"""Align two tokenizers over a corpus: which tokens of one cover the same bytes as which of the other.

A token-byte matrix has a row per token and a one for each byte that the token
covers.  The product of the first tokenizer's matrix with the other's transpose
links tokens that overlap.  Where consecutive links move on in both tokenizers
at once, both end a token, and a new group begins.  The product of the
token-group matrices then links all tokens that share a group.  All matrices
are sparse (compressed rows), and a product adds up the rows that each row names.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from orderloom.llm.staging import staged

# How byte-level vocabularies split text into words.
BYTE_LEVEL_WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# The fast encoder's pattern search fails on very long runs of white space.
LONG_GAP = re.compile(r"\s{1000}")
# Bytes of text aligned at a time (a longer text is aligned alone), and entries of a product made at a time.
BLOCK_BYTES = 1 << 20
PRODUCT_ENTRIES = 1 << 21
# A lookup table with at most this many rows is sent to all tasks; a larger one is joined by a shuffle.
SMALL_TABLE = 1_000_000


class Rows(NamedTuple):
    """A sparse matrix by rows: row i has ``values`` at ``columns``, both from starts[i] to starts[i + 1]."""

    starts: np.ndarray
    columns: np.ndarray
    values: np.ndarray


def sparse_rows(rows: np.ndarray, columns: np.ndarray, values: np.ndarray, n_rows: int) -> Rows:
    """The matrix with these entries; entries at one place are added up."""
    width = int(columns.max(initial=0)) + 1
    places = rows.astype(np.int64) * width + columns
    order = np.argsort(places, kind="stable")
    places = places[order]
    first = np.flatnonzero(np.diff(places, prepend=-1))
    sums = np.add.reduceat(values[order], first) if len(first) else values[:0]
    at = places[first]
    return Rows(np.searchsorted(at // width, np.arange(n_rows + 1)), at % width, sums)


def token_bytes(sizes: np.ndarray) -> Rows:
    """The token-byte matrix of tokens that follow each other without gaps."""
    starts = np.concatenate([[0], np.cumsum(sizes)])
    return Rows(starts, np.arange(starts[-1], dtype=np.int32), np.ones(starts[-1], np.int32))


def transposed(matrix: Rows, n_columns: int) -> Rows:
    rows = np.repeat(np.arange(len(matrix.starts) - 1, dtype=np.int32), np.diff(matrix.starts))
    return sparse_rows(matrix.columns, rows, matrix.values, n_columns)


def product(a: Rows, b: Rows, entries: int = PRODUCT_ENTRIES) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(row, column, value) of a times b, in order: each row adds up the rows of b that the row of a names.

    Whole rows are worked out together, as many as have about ``entries`` entries to add.
    """
    sizes = b.starts[a.columns + 1] - b.starts[a.columns]
    done = np.concatenate([[0], np.cumsum(sizes)])[a.starts]
    found, low, n_rows = [], 0, len(a.starts) - 1
    while low < n_rows:
        high = max(low + 1, int(np.searchsorted(done, done[low] + entries, "right")) - 1)
        own = slice(a.starts[low], a.starts[high])
        count = sizes[own]
        rows = np.repeat(np.arange(high - low), np.diff(a.starts[low:high + 1]))
        at = np.repeat(b.starts[a.columns[own]] - (np.cumsum(count) - count), count) + np.arange(count.sum())
        part = sparse_rows(np.repeat(rows, count), b.columns[at], np.repeat(a.values[own], count) * b.values[at], high - low)
        found.append((np.repeat(np.arange(low, high), np.diff(part.starts)), part.columns, part.values))
        low = high
    return tuple(np.concatenate([f[i] for f in found]) if found else np.zeros(0, np.int64) for i in range(3))


def shared_groups(a_sizes: np.ndarray, b_sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The group of each token of two tokenizers, given the tokens' sizes in bytes over one text."""
    b = token_bytes(b_sizes)
    first, second, _ = product(token_bytes(a_sizes), transposed(b, int(b.starts[-1])))
    group = np.cumsum((np.diff(first, prepend=-1) > 0) & (np.diff(second, prepend=-1) > 0)) - 1
    a_groups, b_groups = np.zeros(len(a_sizes), np.int64), np.zeros(len(b_sizes), np.int64)
    a_groups[first], b_groups[second] = group, group
    return a_groups, b_groups


def byte_letters() -> dict[str, int]:
    """The byte that each letter stands for in byte-level vocabularies."""
    # A byte that prints stands for itself, the others for the letters from 256 on, in order.
    printed = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
    others = [b for b in range(256) if b not in printed]
    return {**{chr(b): b for b in printed}, **{chr(256 + i): b for i, b in enumerate(others)}}


class ByteLevelEncoder:
    """A byte-level BPE vocabulary in a ``tokenizers`` file; special tokens in a text are plain text."""

    def __init__(self, spec: str):
        vocab = json.loads(spec)["model"]["vocab"]
        letters = byte_letters()
        self.texts = [b""] * (max(vocab.values()) + 1)
        for token, number in vocab.items():
            self.texts[number] = bytes(letters[c] for c in token)
        # Ids follow the order of the merges, behind the single bytes and before the special tokens.
        special = {t["content"] for t in json.loads(spec)["added_tokens"]}
        ranks = {self.texts[number]: number for token, number in vocab.items() if token not in special}
        self._fast = tiktoken.Encoding("words", pat_str=BYTE_LEVEL_WORDS, mergeable_ranks=ranks, special_tokens={})
        self._plain = Tokenizer.from_str(spec)
        self._plain.encode_special_tokens = True
        self._plain.no_truncation()

    def encode(self, text: str) -> list[int]:
        if LONG_GAP.search(text):
            return self._plain.encode(text, add_special_tokens=False).ids
        return self._fast.encode_ordinary(text)


class PieceEncoder:
    """A ``sentencepiece`` vocabulary."""

    def __init__(self, model: bytes):
        self._model = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.texts = []
        for number in range(self._model.get_piece_size()):
            piece = self._model.id_to_piece(number)
            self.texts.append(bytes([int(piece[3:5], 16)]) if self._model.is_byte(number) else piece.replace("▁", " ").encode())

    def encode(self, text: str) -> list[int]:
        return self._model.encode(text)


class Aligner:
    """Tokens, groups and links of texts under both vocabularies."""

    def __init__(self, byte_level: str, pieces: bytes):
        self.encoders = ByteLevelEncoder(byte_level), PieceEncoder(pieces)
        self._sizes = [np.array([len(t) for t in e.texts]) for e in self.encoders]
        self._texts = [np.array(e.texts, object) for e in self.encoders]
        size = max(map(len, self._sizes))
        # Every id as text with what follows it: the next token, the group's other side, or the next group.
        self._names = np.array([b"%d%c" % (i, mark) for mark in b",|;" for i in range(size)], object).reshape(3, size)

    def tokens(self, text: str | None) -> tuple[np.ndarray, np.ndarray]:
        """The ids under both vocabularies; none if either does not give the text's bytes back."""
        if text:
            ids = [np.array(encoder.encode(t), np.int64) for encoder, t in zip(self.encoders, (" " + text, text))]
            whole = (" " + text).encode("utf-8", "surrogatepass")
            if all(b"".join(texts[i].tolist()) == whole for texts, i in zip(self._texts, ids)):
                return ids[0], ids[1]
        return np.zeros(0, np.int64), np.zeros(0, np.int64)

    def align(self, found: list[tuple[np.ndarray, np.ndarray]]) -> dict[str, list]:
        """Counts, groups and linked id pairs of several texts, given their tokens."""
        ids = [np.concatenate([f[side] for f in found]) for side in (0, 1)]
        counts = [np.array([len(f[side]) for f in found]) for side in (0, 1)]
        text = [np.repeat(np.arange(len(found)), n) for n in counts]
        groups = shared_groups(*(sizes[i] for sizes, i in zip(self._sizes, ids)))
        n_groups = int(groups[0][-1]) + 1 if len(ids[0]) else 0
        edges = np.searchsorted(text[0], np.arange(len(found) + 1))
        first_group = np.append(groups[0], n_groups)[edges]

        # Rows are the different ids of each text, so a repeated token costs no more links.
        width = len(self._sizes[0])
        own, row = np.unique(text[0] * width + ids[0], return_inverse=True)
        ones = [np.ones(len(i), np.int64) for i in ids]
        link_row, second, links = product(sparse_rows(row, groups[0], ones[0], len(own)),
                                          sparse_rows(groups[1], ids[1], ones[1], n_groups))
        ends = np.searchsorted(own[link_row] // width, np.arange(len(found) + 1))
        return {"n_a": counts[0], "n_b": counts[1], "n_groups": np.diff(first_group),
                "n_links": np.diff(np.concatenate([[0], np.cumsum(links)])[ends]), "groups": self._written(ids, groups, text, len(found)),
                "pair_ends": ends, "a": own[link_row] % width, "b": second, "links": links}

    def _written(self, ids: list[np.ndarray], groups: tuple[np.ndarray, np.ndarray], text: list[np.ndarray], n: int) -> list[bytes]:
        last = [np.diff(g, append=-1) != 0 for g in groups]
        names = np.concatenate([self._names[last[0].astype(int), ids[0]], self._names[2 * last[1].astype(int), ids[1]]])
        order = np.argsort(np.concatenate([2 * groups[0], 2 * groups[1] + 1]), kind="stable")
        names, edges = names[order], np.searchsorted(np.concatenate(text)[order], np.arange(n + 1))
        return [b"".join(names[low:high].tolist())[:-1] for low, high in zip(edges[:-1], edges[1:])]


def linked_documents(docs: DataFrame, byte_level: str, pieces: str, keep_groups: bool) -> DataFrame:
    """One row per document with its counts, groups and linked id pairs (a, b, links)."""
    with open(byte_level, encoding="utf-8") as f, open(pieces, "rb") as g:
        files = docs.sparkSession.sparkContext.broadcast((f.read(), g.read()))
    kind = docs.schema["doc_id"].dataType.simpleString()
    names = ["row", "doc_id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256", "a", "b", "links"] + ["groups"] * keep_groups

    def batches(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner, row = Aligner(*files.value), TaskContext.get().partitionId() << 40
        for part in parts:
            first, found, size = 0, [], 0
            for at, text in enumerate(part.column(1), 1):
                found.append(aligner.tokens(text.as_py()))
                size += len(text.as_py() or "")
                if size < BLOCK_BYTES and at < part.num_rows:
                    continue
                out, n = aligner.align(found), len(found)
                ends = pa.array(out["pair_ends"], pa.int32())
                columns = [pa.array(np.arange(row, row + n)), part.column(0).slice(first, n),
                           *(pa.array(out[c], pa.int64()) for c in names[2:6]),
                           pa.array([hashlib.sha256(g).hexdigest() if g else "" for g in out["groups"]]),
                           *(pa.ListArray.from_arrays(ends, pa.array(out[c], t)) for c, t in zip("a b links".split(), [pa.int32()] * 2 + [pa.int64()]))]
                columns += [pa.array([g.decode() for g in out["groups"]], pa.string())] * keep_groups
                yield pa.RecordBatch.from_arrays(columns, names)
                first, found, size, row = at, [], 0, row + n

    return docs.select("doc_id", F.col("text").cast("string")).mapInArrow(batches, (
        f"row long, doc_id {kind}, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, "
        "a array<int>, b array<int>, links array<long>") + ", groups string" * keep_groups)


def align_documents(docs: DataFrame, byte_level: str, pieces: str, keep_groups: bool = True) -> tuple[DataFrame, DataFrame]:
    """How the tokens of two vocabularies match in each document, and in the corpus.

    ``byte_level`` is a byte-level BPE file of the ``tokenizers`` library, which
    encodes a space and the text; ``pieces`` is a ``sentencepiece`` model, which
    puts the space there itself.  Returns two tables.

    The first has one row per row of ``docs``: doc_id, n_a and n_b (tokens),
    n_groups, n_links (pairs of tokens in one group), n_best (links whose id pair
    occurs in as many documents as any pair of its first id), count_sum (these
    numbers of documents, added up over the links), groups_sha256, and with
    ``keep_groups`` the groups, as in ``a1,a2|b1;a3|b2,b3``.  A text that is null
    or empty, or that a vocabulary does not give back byte by byte, has no
    tokens: all its numbers are 0 and its groups ''.

    The second has the links of the corpus: a, b, n_docs (documents that hold
    the pair linked) and best (whether no pair of ``a`` is in more documents).
    """
    documents = staged(linked_documents(docs, byte_level, pieces, keep_groups), "aligned-documents")
    pairs = documents.select("row", F.inline(F.arrays_zip("a", "b", "links")))
    counts = pairs.groupBy("a", "b").agg(F.count("*").alias("n_docs"))
    # A group has one row per id of the second vocabulary at most.
    table = staged(counts.withColumn("best", F.col("n_docs") == F.max("n_docs").over(Window.partitionBy("a"))), "linked-ids")
    lookup = F.broadcast(table) if table.count() <= SMALL_TABLE else table
    scores = pairs.join(lookup, ["a", "b"]).groupBy("row").agg(
        F.sum(F.when(F.col("best"), F.col("links")).otherwise(0)).alias("n_best"),
        F.sum(F.col("links") * F.col("n_docs")).alias("count_sum"))
    found = documents.drop("a", "b", "links").join(scores, "row", "left").select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", F.coalesce("n_best", F.lit(0)).alias("n_best"),
        F.coalesce("count_sum", F.lit(0)).alias("count_sum"), "groups_sha256", *["groups"] * keep_groups)
    return found, table


def document_alignment(spark, folder: str) -> DataFrame:
    """How the byte-level tokens of all ``documents`` match their sentence pieces."""
    files = (os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model"))
    return align_documents(spark.read.parquet(f"{folder}/documents.parquet"), *files, keep_groups=False)[0]
