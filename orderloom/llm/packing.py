"""Pack documents into training sequences of one length: concatenate all tokens, then cut.

The corpus is treated as one long run of tokens, each document closed by an end
token.  A first pass encodes the documents and counts the tokens before each of
them within its partition.  Prefix sums over the partitions' totals turn these
counts into positions in the whole corpus.  A second pass cuts the run at fixed
windows; a document that crosses an edge leaves one piece on either side.  Only
the last sequence can be short.
"""

from __future__ import annotations

import json
import os
import re
import unicodedata
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from orderloom.llm.alignment import byte_letters
from orderloom.llm.bpe import WORD_END, default_tokenizer
from orderloom.llm.staging import staged

SEQUENCE_TOKENS = 4096
END_TOKEN = 2
# Distinct words whose ids a Python worker remembers.
REMEMBERED_WORDS = 500_000
# Texts encoded at a time, in characters; a longer text is encoded alone.
BLOCK_CHARS = 4_000_000
SEPARATORS = regex.compile("[\x1c-\x1f]")
# New words are encoded in runs of this many, with a separator between them.
RUN_WORDS = 50
# Latin, Cyrillic, common punctuation, kana, Chinese and Korean.  These letters are
# composed already, every Unicode version treats them alike, and each has one small letter among them.
PLAIN = [(0x00, 0x1B), (0x20, 0x12F), (0x131, 0x17F), (0x410, 0x44F), (0x2010, 0x2027), (0x3001, 0x3003), (0x3008, 0x3011),
         (0x3041, 0x3094), (0x30A1, 0x30FA), (0x4E00, 0x9FA5), (0xAC00, 0xD7A3)]
# How the fast encoder's vocabularies prepare a text and split it into words.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
NORMALIZERS = [{"type": "NFC"}, {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "}, {"type": "Lowercase"}]


def _plain_class(kinds: str) -> str:
    """The plain characters of these general categories, for use within brackets."""
    return "".join(re.escape(chr(c)) for low, high in PLAIN for c in range(low, high + 1) if unicodedata.category(chr(c))[0] in kinds)


class PlainTextEncoder:
    """A word vocabulary for texts of plain characters, several times as fast as the ``tokenizers`` library.

    Each word gets a blank behind it, which stands for the word end in the
    tokens' bytes.  Blanks merge first, and then ids follow the order of merges.
    """

    def __init__(self, spec: dict):
        letters, self._special = byte_letters(), [t["content"] for t in spec["added_tokens"]]
        ranks = {bytes(letters[c] for c in token.removesuffix(WORD_END)) + b" " * token.endswith(WORD_END): number
                 for token, number in spec["model"]["vocab"].items() if token not in self._special}
        self._fast = tiktoken.Encoding("words", pat_str="[^ ]+ ", mergeable_ranks=ranks, special_tokens={})
        inside = "".join(f"{re.escape(chr(low))}-{re.escape(chr(high))}" for low, high in PLAIN)
        self._only_plain = re.compile(f"[{inside}]*").fullmatch
        letter, digit = _plain_class("L"), _plain_class("N")
        self._words = re.compile(f"[{letter}]+|'s|'t|'re|'ve|'m|'ll|'d|[{digit}]|[^\t-\r \x85\xa0{letter}{digit}]+").findall

    @staticmethod
    def fits(spec: dict) -> bool:
        """Whether a ``tokenizers`` file has the rules and the order of ids that this encoder needs."""
        model, before = spec["model"], (spec.get("pre_tokenizer") or {}).get("pretokenizers") or [{}]
        if model.get("end_of_word_suffix") != WORD_END or (spec.get("normalizer") or {}).get("normalizers") != NORMALIZERS:
            return False
        if [x.get("type") for x in before] != ["Split", "ByteLevel"] or before[0]["pattern"] != {"Regex": SPLIT}:
            return False
        merges = [m.replace(" ", "") if isinstance(m, str) else "".join(m) for m in model["merges"]]
        return [model["vocab"][m] for m in merges] == list(range(512, 512 + len(merges)))

    def encode(self, text: str) -> bytes | None:
        """The ids as little-endian unsigned 32-bit integers; None for a text with other characters or special tokens."""
        if not self._only_plain(text) or any(token in text for token in self._special):
            return None
        return array("I", self._fast.encode_ordinary(" ".join(self._words(text.lower())) + " ")).tobytes()


class WordTokenizer:
    """A fast encoder for plain texts, and for others the ``tokenizers`` library behind a memory of encoded words.

    Only for vocabularies whose words never span white space.
    """

    def __init__(self, spec: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        rules = json.loads(spec)
        self._plain = PlainTextEncoder(rules) if PlainTextEncoder.fits(rules) else None
        self._tokenizer = Tokenizer.from_str(spec)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._known: dict[str, bytes] = {}
        (self._between,) = self._tokenizer.encode("\x1c", add_special_tokens=False).ids

    def encode(self, texts: list[str]) -> list[bytes]:
        """Each text's ids as little-endian unsigned 32-bit integers."""
        found = [self._plain.encode(text) if self._plain else None for text in texts]
        others = iter(self._remembered([text for text, ids in zip(texts, found) if ids is None]))
        return [next(others) if ids is None else ids for ids in found]

    def _remembered(self, texts: list[str]) -> list[bytes]:
        # Python also splits at four separators that the vocabulary takes as symbols.
        whole = {text for text in texts if SEPARATORS.search(text)}
        words = [[text] if text in whole else text.split() for text in texts]
        if len(self._known) > REMEMBERED_WORDS:
            self._known = {}
        new = list(set().union(*words) - self._known.keys() - whole)
        runs = [[text] for text in whole] + [new[i:i + RUN_WORDS] for i in range(0, len(new), RUN_WORDS)]
        for run, found in zip(runs, self._tokenizer.encode_batch_fast([" \x1c ".join(r) for r in runs], add_special_tokens=False)):
            ids = np.array(found.ids, "<u4")
            if len(run) == 1:
                self._known[run[0]] = ids.tobytes()
                continue
            raw, ends = ids.tobytes(), (4 * np.flatnonzero(ids == self._between)).tolist()
            for word, low, high in zip(run, [0, *(end + 4 for end in ends)], [*ends, len(raw)]):
                self._known[word] = raw[low:high]
        return [b"".join(map(self._known.__getitem__, each)) for each in words]


_tokenizers: dict[int, WordTokenizer] = {}


def _tokenizer(spec) -> WordTokenizer:
    """This worker's tokenizer for a broadcast vocabulary, built once."""
    if id(spec) not in _tokenizers:
        _tokenizers.clear()
        _tokenizers[id(spec)] = WordTokenizer(spec.value)
    return _tokenizers[id(spec)]


def _blocks(texts: pa.Array) -> Iterator[tuple[int, list[str]]]:
    """The texts in runs of about BLOCK_CHARS characters, with each run's first row."""
    first, block, chars = 0, [], 0
    for at, text in enumerate(texts):
        block.append(text.as_py() or "")
        chars += len(block[-1])
        if chars >= BLOCK_CHARS:
            yield first, block
            first, block, chars = at + 1, [], 0
    if block:
        yield first, block


def encoded_partitions(docs: DataFrame, tokenizer_path: str, end_token: int) -> DataFrame:
    """(part, before, doc_id, doc_tokens, ids): each document's ids, and the tokens before it in its partition."""
    with open(tokenizer_path, encoding="utf-8") as f:
        spec = docs.sparkSession.sparkContext.broadcast(f.read())
    end = np.array([end_token], "<u4").tobytes()

    def batches(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, number, before = _tokenizer(spec), TaskContext.get().partitionId(), 0
        for part in parts:
            for first, texts in _blocks(part.column(1)):
                ids = [found + end for found in tokenizer.encode(texts)]
                sizes = np.array([len(x) for x in ids]) // 4
                starts = before + np.cumsum(sizes) - sizes
                before += int(sizes.sum())
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(ids), number, np.int32)), pa.array(starts), part.column(0).slice(first, len(ids)),
                     pa.array(sizes), pa.array(ids, pa.binary())], ["part", "before", "doc_id", "doc_tokens", "ids"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", F.col("text").cast("string")).mapInArrow(
        batches, f"part int, before long, doc_id {kind}, doc_tokens long, ids binary")


def cut_at_windows(starts: np.ndarray, sizes: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Cut runs of tokens at multiples of ``window``: (run, first position, length) of each piece, in order."""
    first, last = starts // window, (starts + sizes - 1) // window
    run = np.repeat(np.arange(len(starts)), last - first + 1)
    within = np.arange(len(run)) - np.repeat(np.cumsum(last - first + 1) - (last - first + 1), last - first + 1)
    edge = (first[run] + within) * window
    at = np.maximum(edge, starts[run])
    return run, at, np.minimum(edge + window, starts[run] + sizes[run]) - at


def pack_documents(docs: DataFrame, tokenizer_path: str, length: int = SEQUENCE_TOKENS, end_token: int = END_TOKEN) -> DataFrame:
    """The pieces of all documents, cut so that they fill sequences of ``length`` tokens.

    One row per piece: doc_id, start (tokens of its document before it), length,
    ids (little-endian unsigned 32-bit integers), doc_tokens (the document's
    tokens with its end token), sequence_id and offset (its place there).  A null
    or empty text is an end token alone.  Every row of ``docs`` is packed, those
    with a repeated or null doc_id too.  An empty table has no pieces.  Columns
    other than doc_id and text are not read.
    """
    encoded = staged(encoded_partitions(docs, tokenizer_path, end_token), "encoded")
    totals = encoded.groupBy("part").agg(F.sum("doc_tokens")).orderBy("part").collect()  # one row per partition
    numbers = np.array([row[0] for row in totals], np.int64)
    ends = np.cumsum([row[1] for row in totals], dtype=np.int64)
    offsets = np.zeros(int(numbers.max(initial=-1)) + 1, np.int64)
    offsets[numbers[1:]] = ends[:-1]

    def batches(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            if not part.num_rows:
                continue
            number, before, sizes = (part.column(c).to_numpy() for c in ("part", "before", "doc_tokens"))
            starts = offsets[number] + before
            run, at, lengths = cut_at_windows(starts, sizes, length)
            joined = b"".join(part.column("ids").to_pylist())
            edges = 4 * np.concatenate([[0], np.cumsum(lengths)])
            ids = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(run), [None, pa.py_buffer(edges), pa.py_buffer(joined)])
            columns = [part.column("doc_id").take(pa.array(run)), pa.array(at - starts[run]), pa.array(lengths),
                       ids.cast(pa.binary()), pa.array(sizes[run]), pa.array(at // length), pa.array(at % length)]
            yield pa.RecordBatch.from_arrays(
                columns, ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return encoded.mapInArrow(batches, f"doc_id {kind}, start long, length long, ids binary, doc_tokens long, "
                                       "sequence_id long, offset long")


def sequences(pieces: DataFrame) -> DataFrame:
    """(sequence_id, n_tokens, ids): the packed sequences, put together from their pieces.

    A group is one sequence, so it never holds more tokens than a sequence has.
    """
    parts = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    ids = F.aggregate(parts, F.lit(b""), lambda done, piece: F.concat(done, piece["ids"]))
    return pieces.groupBy("sequence_id").agg(F.sum("length").alias("n_tokens"), ids.alias("ids"))


def packed_pieces(spark, folder: str) -> DataFrame:
    """All ``documents`` in sequences of 4,096 tokens, with a checksum of each piece's ids."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    pieces = pack_documents(docs, default_tokenizer())
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
