"""Language identification by unigram pieces, summed over all segmentations.

Each language has a probability for every piece of a fixed public vocabulary.
A word's probability is the sum over all ways to cut it into pieces, found by a
forward pass; a text's is the product over its words.
"""

from __future__ import annotations

import os
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LETTERS = regex.compile(r"\p{L}+")
START = "▁"
LONGEST_PIECE = 12
LONGEST_WORD = 40  # longer runs of letters are scored in parts of this length
# The model is fitted on at most about this many documents of each language.
FIT_DOCS = 400
PASSES = 4
REMEMBERED_WORDS = 250_000
SMOOTHING = 0.1
# Probability of a letter that no piece covers, the same in every language.
UNKNOWN = 1e-7


def read_pieces(path: str) -> list[str]:
    """The vocabulary's lower-case letter pieces, with the mark for a word's start."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=path)
    pieces = {model.id_to_piece(i).lower() for i in range(model.get_piece_size())}
    return sorted(p for p in pieces if len(p) <= LONGEST_PIECE and LETTERS.fullmatch(p.removeprefix(START)))


def text_words(text: str | None) -> list[str]:
    """Runs of letters in lower case, in parts of bounded length."""
    found = LETTERS.findall((text or "").lower())
    if found and max(map(len, found)) > LONGEST_WORD:
        found = [w[i:i + LONGEST_WORD] for w in found for i in range(0, len(w), LONGEST_WORD)]
    return found


class PieceIndex:
    """Finds pieces by a rolling hash of their letters, for many words at once."""

    STEP, SPREAD = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD6E8FEB86659FD93)
    SLOTS = 20  # bits

    def __init__(self, pieces: list[str]):
        self.keys = np.zeros(len(pieces) + 1, np.uint64)
        for i, piece in enumerate(pieces):
            h = 0
            for letter in piece:
                h = (h * int(self.STEP) + ord(letter)) % (1 << 64)
            self.keys[i] = h
        self.slots = np.full((1 << self.SLOTS) + 64, len(pieces), np.int32)
        self.reach = 1  # slots to look at; a taken slot passes a piece on to the next one
        for i, slot in enumerate(self._slot(self.keys[:-1])):
            start = int(slot)
            while self.slots[slot] != len(pieces):
                slot += 1
            self.slots[slot] = i
            self.reach = max(self.reach, int(slot) - start + 1)

    def _slot(self, keys: np.ndarray) -> np.ndarray:
        return ((keys * self.SPREAD) >> np.uint64(64 - self.SLOTS)).astype(np.int64)

    def find(self, keys: np.ndarray) -> np.ndarray:
        """Each key's piece, or the number of pieces where there is none."""
        slot = self._slot(keys)
        found = self.slots[slot]
        out = np.where(self.keys[found] == keys, found, len(self.keys) - 1)
        for step in range(1, self.reach):
            at = np.flatnonzero((out == len(self.keys) - 1) & (self.slots[slot + step - 1] != len(self.keys) - 1))
            found = self.slots[slot.flat[at] + step]
            out.flat[at] = np.where(self.keys[found] == keys.flat[at], found, len(self.keys) - 1)
        return out


class PieceModel:
    """Piece probabilities by language; ``table`` has a row per piece and a last one for unknown letters."""

    def __init__(self, pieces: list[str], languages: list[str], table: np.ndarray | None = None):
        self.pieces, self.languages = pieces, languages
        self.index = PieceIndex(pieces)
        self.table = np.full((len(pieces) + 1, len(languages)), 1.0 / len(pieces)) if table is None else table
        self.table[-1] = UNKNOWN

    def _lattice(self, words: list[str]) -> np.ndarray:
        """[length, end, word]: the piece of that length that ends there, or the row of zeros."""
        size, none = max(map(len, words)) + 2, len(self.pieces) + 1
        lengths = np.array([len(w) + 1 for w in words])
        flat = np.frombuffer("".join([START + w for w in words]).encode("utf-32-le", "surrogatepass"), np.uint32)
        letters = np.zeros((size, len(words)), np.uint64)
        inside = np.arange(1, size)[:, None] <= lengths
        letters[1:].T[inside.T] = flat
        grid = np.full((LONGEST_PIECE + 1, size, len(words)), none, np.int32)
        keys = np.zeros_like(letters)
        for length in range(1, min(LONGEST_PIECE, size - 1) + 1):
            keys[1:] = keys[:-1] * PieceIndex.STEP + letters[1:]
            keys[:length] = 0
            found = self.index.find(keys[length:])
            grid[length, length:] = np.where((found < none - 1) & inside[length - 1:], found, none)
        single = grid[1, 1:]
        single[(single == none) & inside] = none - 1  # a letter that no piece covers
        return grid

    def forward(self, words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The lattice, the prefix sums [end, word, language], and each word's log probability."""
        grid = self._lattice(words)
        table = np.vstack([self.table, np.zeros(len(self.languages))])
        table[-2] = UNKNOWN
        sums = np.zeros((grid.shape[1], len(words), len(self.languages)))
        sums[0] = 1.0
        for end in range(1, grid.shape[1]):
            for length in range(1, min(LONGEST_PIECE, end) + 1):
                used = np.flatnonzero(grid[length, end] <= len(self.pieces))
                if len(used):
                    sums[end, used] += sums[end - length, used] * table[grid[length, end, used]]
        ends = np.array([len(w) + 1 for w in words])
        return grid, sums, np.log(np.maximum(sums[ends, np.arange(len(words))], 1e-300))

    def fit(self, counts: dict[str, np.ndarray]) -> None:
        """Expectation-maximisation over word counts by language."""
        words = sorted(counts, key=lambda w: (len(w), w))
        for _ in range(PASSES):
            expected = np.full((len(self.pieces) + 2, len(self.languages)), SMOOTHING)
            for i in range(0, len(words), 4096):
                part = words[i:i + 4096]
                weight = np.array([counts[w] for w in part])
                self._expect(part, weight, expected)
            self.table[:-1] = expected[:-2] / expected[:-2].sum(0)

    def _expect(self, words: list[str], weight: np.ndarray, expected: np.ndarray) -> None:
        grid, sums, _ = self.forward(words)
        table = np.vstack([self.table, np.zeros(len(self.languages))])
        back = np.zeros_like(sums)
        ends = np.array([len(w) + 1 for w in words])
        rows = np.arange(len(words))
        back[ends, rows] = weight / np.maximum(sums[ends, rows], 1e-300)
        for end in range(grid.shape[1] - 1, 0, -1):
            for length in range(1, min(LONGEST_PIECE, end) + 1):
                used = np.flatnonzero(grid[length, end] <= len(self.pieces))
                if len(used):
                    pieces = grid[length, end, used]
                    flow = back[end, used] * table[pieces]
                    np.add.at(expected, pieces, flow * sums[end - length, used])
                    back[end - length, used] += flow


class TextScorer:
    """Predicts a text's language; remembers the scores of words it has seen."""

    def __init__(self, model: PieceModel, prior: np.ndarray):
        self.model, self.prior = model, prior
        self._row: dict[str, int] = {}
        self._scores = np.zeros((0, len(model.languages)))

    def predict(self, texts: list[str | None]) -> tuple[list[str], np.ndarray]:
        """The best language and its posterior probability for each text."""
        words = [text_words(t) for t in texts]
        if len(self._row) > REMEMBERED_WORDS:
            self._row.clear()
            self._scores = self._scores[:0]
        row = self._row
        new = sorted({w for ws in words for w in ws if w not in row}, key=len)
        scores = [self._scores]
        for i in range(0, len(new), 4096):
            scores.append(self.model.forward(new[i:i + 4096])[2])
        row.update(zip(new, range(len(row), len(row) + len(new))))
        self._scores = np.concatenate(scores)
        best, sure = [], np.zeros(len(texts))
        for i, ws in enumerate(words):
            if not ws:
                best.append("und")
                continue
            total = self.prior + self._scores[list(map(row.__getitem__, ws))].sum(0)
            share = np.exp(total - total.max())
            best.append(self.model.languages[int(total.argmax())])
            sure[i] = share.max() / share.sum()
        return best, sure


def fit_language_model(labelled: DataFrame, pieces: list[str], fit_docs: int = FIT_DOCS) -> TextScorer | None:
    """Fit on (text, lang) rows: about ``fit_docs`` documents of each language, picked by a hash of their text."""
    labelled = labelled.where("lang is not null and text is not null").select(
        F.col("lang").cast("string").alias("lang"), F.col("text").cast("string").alias("text"))
    sizes = {r.lang: r["count"] for r in labelled.groupBy("lang").count().collect()}
    if not sizes:
        return None
    languages = sorted(sizes)
    part = F.create_map(*[F.lit(x) for lang in languages for x in (lang, fit_docs / sizes[lang])])
    picked = labelled.where(F.pmod(F.xxhash64("text"), F.lit(1_000_003)) < F.element_at(part, F.col("lang")) * 1_000_003)
    counts: dict[str, np.ndarray] = {}
    for lang, text in picked.select("lang", "text").toLocalIterator():
        at = languages.index(lang)
        for word, n in Counter(text_words(text)).items():
            counts.setdefault(word, np.zeros(len(languages)))[at] += n
    model = PieceModel(pieces, languages)
    model.fit(counts)
    total = sum(sizes.values())
    return TextScorer(model, np.log([sizes[lang] / total for lang in languages]))


def identify_languages(docs: DataFrame, scorer: TextScorer | None) -> DataFrame:
    """Add lang_pred and score to each row, judging by ``text`` alone.

    A null text, one without a letter, and any text without a fitted model get
    ``und`` and 0.  Texts in which all languages tie get the most frequent one.
    """
    docs = docs.drop("lang_pred", "score")
    shared = docs.sparkSession.sparkContext.broadcast(scorer)
    at = docs.columns.index("text")

    def batches(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = shared.value
        for whole in parts:
            for start in range(0, whole.num_rows, 500):
                part = whole.slice(start, 500)
                texts = part.column(at).to_pylist()
                best, sure = own.predict(texts) if own else (["und"] * len(texts), np.zeros(len(texts)))
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(best, pa.string()), pa.array(sure, pa.float64())],
                                                 [*part.schema.names, "lang_pred", "score"])

    schema = "".join(f"`{f.name}` {f.dataType.simpleString()}, " for f in docs.schema)
    return docs.mapInArrow(batches, schema + "lang_pred string, score double")


def document_languages(spark, folder: str) -> DataFrame:
    """The predicted language of all ``documents``; a quarter of them is held out from fitting."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    held = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))
    pieces = read_pieces(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    scorer = fit_language_model(docs.where(~held).select("text", "lang"), pieces)
    rows = docs.select("doc_id", F.col("text").cast("string").alias("text"), held.alias("held_out"))
    return identify_languages(rows, scorer).drop("text")
