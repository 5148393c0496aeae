"""Packed sequences against a plain concatenation, on small rows made up for the test."""

import json
import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from orderloom.llm import packing
from orderloom.llm.bpe import default_tokenizer

SCHEMA = "doc_id long, text string, ids string, part int"
TEXTS = ["the quick brown fox", None, "", " \t\n", "one", "long text " * 3000, "x<|endoftext|>y a\x1cb Ünïcode 中文",
         "the quick brown fox", "end"]


def documents(spark, partitions):
    rows = [(i, t, "clashing name", 7) for i, t in enumerate(TEXTS)] + [(0, "repeated id", None, None), (None, "no id", None, None)]
    return spark.createDataFrame(rows, SCHEMA).repartition(partitions)


@pytest.mark.parametrize("length,partitions", [(4096, 1), (64, 5), (1, 3), (64, 40)])
def test_pieces_hold_every_token_once(spark, length, partitions):
    docs = documents(spark, partitions)
    theirs = Tokenizer.from_file(default_tokenizer())
    pieces = [r.asDict() for r in packing.pack_documents(docs, default_tokenizer(), length).collect()]
    pieces.sort(key=lambda p: (p["sequence_id"], p["offset"]))
    at = 0
    found = []
    for p in pieces:
        assert (p["sequence_id"], p["offset"]) == divmod(at, length)
        ids = np.frombuffer(p["ids"], "<u4").tolist()
        assert len(ids) == p["length"] and p["offset"] + p["length"] <= length
        if p["start"] == 0:
            found.append((p["doc_id"], []))
        assert found[-1][0] == p["doc_id"] and len(found[-1][1]) == p["start"]
        found[-1][1].extend(ids)
        at += p["length"]
    expected = [(r.doc_id, theirs.encode(r.text or "", add_special_tokens=False).ids + [2]) for r in docs.collect()]
    assert sorted(found, key=str) == sorted(expected, key=str)
    assert {p["doc_tokens"] for p in pieces} == {len(ids) for _, ids in expected}


def test_sequences_are_full_but_the_last(spark):
    pieces = packing.pack_documents(documents(spark, 4), default_tokenizer(), 100)
    rows = packing.sequences(pieces).orderBy("sequence_id").collect()
    assert [r.sequence_id for r in rows] == list(range(len(rows)))
    assert all(r.n_tokens == 100 for r in rows[:-1]) and 0 < rows[-1].n_tokens <= 100
    assert all(len(r.ids) == 4 * r.n_tokens for r in rows)
    whole = b"".join(r.ids for r in rows)
    parts = sorted(pieces.collect(), key=lambda p: (p.sequence_id, p.offset))
    assert zlib.crc32(whole) == zlib.crc32(b"".join(p.ids for p in parts))


def test_empty_table_has_no_pieces(spark):
    assert packing.pack_documents(spark.createDataFrame([], SCHEMA), default_tokenizer()).count() == 0


def test_plain_texts_are_encoded_as_the_library_does():
    spec = open(default_tokenizer(), encoding="utf-8").read()
    fast, theirs = packing.PlainTextEncoder(json.loads(spec)), Tokenizer.from_str(spec)
    assert packing.WordTokenizer(spec)._plain
    every = [chr(c) for low, high in packing.PLAIN for c in range(low, high + 1)]
    texts = [text for c in every for text in (c, f"a{c}b 1{c}{c}", f"'{c}.{c}'LL")]
    pick = random.Random(7)
    texts += ["".join(pick.choices("aeinorstTH'é1 .ß", k=pick.randint(1, 80))) for _ in range(20_000)]
    for text, expected in zip(texts, theirs.encode_batch_fast(texts, add_special_tokens=False)):
        assert np.frombuffer(fast.encode(text), "<u4").tolist() == expected.ids, repr(text)
    assert fast.encode("x<|endoftext|>y") is fast.encode("e\u0301") is fast.encode("a\x1cb") is None
