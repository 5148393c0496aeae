"""Byte-pair encoding by backtracking over longest token matches, and decoding by an offset table.

A word is covered from left to right with the longest token that starts there.
A token may follow another only if merging their joined text would split it at
the same place; otherwise the next shorter token is tried, and then the token
before it.  The result equals applying the merges in order, in linear time.
"""

from __future__ import annotations

import hashlib
import json
import os
from array import array
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from orderloom.llm.batches import text_runs

WORD_END = "</w>"
# Encoded words that a Python worker remembers, twice over: recent and older ones.
REMEMBERED_WORDS = 250_000
LONGEST_REMEMBERED = 64
SEPARATORS = regex.compile("[\x1c-\x1f]")


def read_tokenizer(path: str) -> dict:
    """The parts of a ``tokenizers`` JSON file that encoding needs."""
    with open(path, encoding="utf-8") as f:
        spec = json.load(f)
    model = spec["model"]
    if model["type"] != "BPE" or model.get("end_of_word_suffix") != WORD_END or spec.get("decoder"):
        raise ValueError("expected a BPE vocabulary with word ends and without a decoder")
    merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model["merges"]]
    return {"vocab": model["vocab"], "merges": merges,
            "rules": json.dumps({**spec, "model": {**model, "vocab": {}, "merges": []}, "added_tokens": []}),
            "special": {t["content"]: t["id"] for t in spec["added_tokens"]}}


class BytePairEncoder:
    """Encodes and decodes as the vocabulary's own library does, without added special tokens."""

    def __init__(self, spec: dict):
        vocab = spec["vocab"]
        rules = Tokenizer.from_str(spec["rules"])
        self._normalize, self._words = rules.normalizer.normalize_str, rules.pre_tokenizer.pre_tokenize_str
        self._special = spec["special"]
        self._cut = regex.compile("|".join(map(regex.escape, sorted(self._special, key=len, reverse=True))) or r"(?!)")
        self._made: dict[tuple[int, int], tuple[int, int]] = {}  # pair -> (merge order, merged token)
        self._parts: dict[int, tuple[int, int, int]] = {}  # token -> (merge order, left, right)
        for order, (left, right) in enumerate(spec["merges"]):
            a, b, whole = vocab[left], vocab[right], vocab[left + right]
            self._made.setdefault((a, b), (order, whole))
            self._parts.setdefault(whole, (order, a, b))
        self._fits: dict[tuple[int, int], bool] = {}

        # Inside the matcher a word's last letter is written one plane higher, so
        # tokens that end a word are ordinary strings over 512 letters.
        self._tokens = ahocorasick.Automaton()
        self._shorter: dict[int, int] = {}
        self._size: dict[int, int] = {}
        special = set(self._special.values())
        by_text = {}
        for token, number in vocab.items():
            if number not in special:
                by_text[self._inner(token.removesuffix(WORD_END), token.endswith(WORD_END))] = number
        for text, number in by_text.items():
            self._tokens.add_word(text, number)
            self._size[number] = len(text)
            self._shorter[number] = next((by_text[text[:n]] for n in range(len(text) - 1, 0, -1) if text[:n] in by_text), -1)
        self._tokens.make_automaton()
        self._recent: dict[str, bytes] = {}
        self._older: dict[str, bytes] = {}

        names = sorted({**vocab, **self._special}.items(), key=lambda x: x[1])
        texts = [b""] * (names[-1][1] + 1)
        for token, number in names:
            texts[number] = token.encode("utf-8") + b" "
        self._text = np.frombuffer(b"".join(texts), np.uint8)
        self._offsets = np.concatenate([[0], np.cumsum([len(t) for t in texts])])

    def _inner(self, letters: str, ends: bool) -> str:
        return letters[:-1] + chr(0x10000 + ord(letters[-1])) if ends else letters

    def _compatible(self, left: int, right: int) -> bool:
        """Whether merging the joined text of two tokens leaves a boundary between them."""
        known = self._fits.get((left, right))
        if known is None:
            if len(self._fits) >= 4 * REMEMBERED_WORDS:
                self._fits.clear()
            known = self._fits[left, right] = self._boundary_holds(left, right)
        return known

    def _boundary_holds(self, a: int, b: int) -> bool:
        # Undo the merges on both sides of the boundary, latest first.  At every
        # moment the two tokens at the boundary existed together until `until`;
        # a merge of them that comes earlier would have closed the boundary.
        until = len(self._made) + 1
        while True:
            merge = self._made.get((a, b))
            if merge and merge[0] < until:
                return False
            left, right = self._parts.get(a), self._parts.get(b)
            if left is None and right is None:
                return True
            if right is None or (left is not None and left[0] > right[0]):
                until, a = left[0], left[2]
            else:
                # a merge on the right at equal order runs after the one at the boundary
                until, b = right[0] + 1, right[1]

    def _longest_tokens(self, word: str) -> list[int]:
        """The longest token that starts at each letter, from one run of the matcher over the word."""
        longest, size = [-1] * len(word), self._size
        for last, token in self._tokens.iter(word):  # later ends come later, so the longest match stays
            longest[last + 1 - size[token]] = token
        return longest

    def encode_word(self, letters: str) -> list[int]:
        """The tokens of one word, given as byte letters."""
        word = self._inner(letters, True)
        length, size, fits, longest = len(word), self._size, self._fits, self._longest_tokens(word)
        out: list[int] = []
        dead: set[int] = set()
        at, token = 0, longest[0]
        while True:
            while token >= 0:
                end = at + size[token]
                if end not in dead:
                    if not out:
                        break
                    fit = fits.get((out[-1], token))
                    if fit or fit is None and self._compatible(out[-1], token):
                        break
                token = self._shorter[token]
            if token >= 0:
                out.append(token)
                at = end
                if at == length:
                    return out
                token = longest[at]
            else:
                dead.add(at)
                token = out.pop()
                at -= size[token]
                token = self._shorter[token]

    def _chunk_ids(self, chunk: str) -> bytes:
        """Ids of a run of text, split into words by the vocabulary's own rules."""
        found = self._older.get(chunk)
        if found is None:
            ids = array("I")
            for letters, _ in self._words(self._normalize(chunk)):
                ids.extend(self.encode_word(letters))
            found = ids.tobytes()
        if len(chunk) <= LONGEST_REMEMBERED:
            if len(self._recent) >= REMEMBERED_WORDS:
                self._older, self._recent = self._recent, {}
            self._recent[chunk] = found
        return found

    def encode(self, text: str | None) -> np.ndarray:
        """Token ids of a text; null is empty.  Special tokens written in the text count as such."""
        text, out, at = text or "", [], 0
        for found in self._cut.finditer(text):
            out.append(self._plain(text[at:found.start()]))
            out.append(np.array([self._special[found[0]]], "<u4").tobytes())
            at = found.end()
        out.append(self._plain(text[at:]))
        return np.frombuffer(b"".join(out), "<u4")

    def _plain(self, text: str) -> bytes:
        # Words never span white space.  Python also splits at four separators that are symbols here.
        if SEPARATORS.search(text):
            return self._chunk_ids(text)
        known = self._recent.get
        return b"".join([known(chunk) or self._chunk_ids(chunk) for chunk in text.split()])

    def decode(self, ids: np.ndarray) -> str:
        """The tokens' texts joined by spaces, copied out of one table by their offsets."""
        ids = np.asarray(ids, np.int64)
        if not len(ids):
            return ""
        sizes = self._offsets[ids + 1] - self._offsets[ids]
        ends = np.cumsum(sizes)
        at = np.arange(ends[-1]) + np.repeat(self._offsets[ids] - (ends - sizes), sizes)
        return self._text[at].tobytes()[:-1].decode("utf-8")


_encoders: dict[int, BytePairEncoder] = {}


def _encoder(spec) -> BytePairEncoder:
    """This worker's encoder for a broadcast vocabulary, built once."""
    if id(spec) not in _encoders:
        _encoders.clear()
        _encoders[id(spec)] = BytePairEncoder(spec.value)
    return _encoders[id(spec)]


def encode_documents(docs: DataFrame, tokenizer_path: str, keep_ids: bool = True) -> DataFrame:
    """Add n_tokens, ids_sha256 and decoded_sha256, and with ``keep_ids`` the ids, to each row.

    ``ids_sha256`` is over the ids as little-endian unsigned 32-bit integers and
    ``decoded_sha256`` over the decoded text in UTF-8.  A null text is empty.
    All columns of ``docs`` are kept; one of an added name is replaced.
    """
    spec = docs.sparkSession.sparkContext.broadcast(read_tokenizer(tokenizer_path))
    added = [("n_tokens", pa.int64(), "long"), ("ids_sha256", pa.string(), "string"), ("decoded_sha256", pa.string(), "string")]
    added += [("ids", pa.list_(pa.int32()), "array<int>")] if keep_ids else []
    docs = docs.drop(*(name for name, _, _ in added))
    at = docs.columns.index("text")

    def row(encoder: BytePairEncoder, text: str | None) -> tuple:
        ids = encoder.encode(text)
        decoded = encoder.decode(ids).encode("utf-8")
        digests = hashlib.sha256(ids.tobytes()).hexdigest(), hashlib.sha256(decoded).hexdigest()
        return (len(ids), *digests, ids.astype(np.int32))[:len(added)]

    def batches(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(spec)
        for part in text_runs(parts, at):
            rows = [row(encoder, t.as_py()) for t in part.column(at)]
            new = [pa.array(list(column), kind) for column, (_, kind, _) in zip(zip(*rows) if rows else [[]] * len(added), added)]
            yield pa.RecordBatch.from_arrays([*part.columns, *new], [*part.schema.names, *(name for name, _, _ in added)])

    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema), *(f"{n} {t}" for n, _, t in added)])
    return docs.mapInArrow(batches, schema)


def default_tokenizer() -> str:
    """The word vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def document_tokens(spark, folder: str) -> DataFrame:
    """Token counts and digests of encoded and decoded text for all ``documents``."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", F.col("text").cast("string").alias("text"))
    return encode_documents(docs, default_tokenizer(), keep_ids=False).drop("text")
