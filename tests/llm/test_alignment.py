"""Token alignment against a plain version, on small rows made up for the test."""

import hashlib
import os
import random
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from orderloom.llm import alignment

FILES = [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
SCHEMA = "doc_id long, text string, row string, links int"
TEXTS = ["the quick brown fox jumps", None, "", " \t\n", "a", "Ünïcode 中文 \U0001f600 ok", "x<|endoftext|>y <s> z", "=" * 700 + " end",
         "the quick brown fox jumps", "under▁score", "tab\tand  two spaces\r\n", "\x00null", " " * 3000 + "gap", "word " * 400, "é é"]


def plain(text):
    """Token ids and groups of one text by going through its bytes."""
    if not text:
        return [], [], []
    a, b = Tokenizer.from_file(FILES[0]), sentencepiece.SentencePieceProcessor(model_file=FILES[1])
    a.encode_special_tokens = True
    encoders = alignment.Aligner(open(FILES[0], encoding="utf-8").read(), open(FILES[1], "rb").read()).encoders
    ids = a.encode(" " + text, add_special_tokens=False).ids, b.encode(text)
    parts = [[e.texts[i] for i in x] for e, x in zip(encoders, ids)]
    if any(b"".join(p) != (" " + text).encode() for p in parts):
        return [], [], []
    groups, at, ends = [([], [])], [0, 0], [0, 0]
    for end in range(1, len((" " + text).encode()) + 1):
        for side in (0, 1):
            if at[side] < len(ids[side]) and ends[side] + len(parts[side][at[side]]) == end:
                groups[-1][side].append(ids[side][at[side]])
                ends[side], at[side] = end, at[side] + 1
        if ends == [end, end]:
            groups.append(([], []))
    return *ids, groups[:-1]


def test_documents_match_a_plain_version(spark):
    docs = spark.createDataFrame([(i, t, "clash", 1) for i, t in enumerate(TEXTS)] + [(None, "the end", None, None)], SCHEMA)
    found, table = alignment.align_documents(docs.repartition(3), *FILES)
    expected = {i: plain(t) for i, t in [*enumerate(TEXTS), (None, "the end")]}
    links = {i: Counter((x, y) for a, b in e[2] for x in a for y in b) for i, e in expected.items()}
    n_docs = Counter(pair for each in links.values() for pair in each)
    best = Counter()
    for (x, _), n in n_docs.items():
        best[x] = max(best[x], n)
    assert {(r.a, r.b): (r.n_docs, r.best) for r in table.collect()} == {p: (n, n == best[p[0]]) for p, n in n_docs.items()}
    rows = found.collect()
    assert len(rows) == len(expected)
    for r in rows:
        a, b, groups = expected[r.doc_id]
        written = ";".join(",".join(map(str, x)) + "|" + ",".join(map(str, y)) for x, y in groups)
        own = links[r.doc_id]
        assert (r.n_a, r.n_b, r.n_groups, r.n_links, r.groups) == (len(a), len(b), len(groups), own.total(), written)
        assert r.n_best == sum(n for p, n in own.items() if n_docs[p] == best[p[0]])
        assert r.count_sum == sum(n * n_docs[p] for p, n in own.items())
        assert r.groups_sha256 == (hashlib.sha256(written.encode()).hexdigest() if written else "")


def test_fast_encoder_equals_the_tokenizers_library():
    theirs, pick = Tokenizer.from_file(FILES[0]), random.Random(4)
    theirs.encode_special_tokens = True
    ours = alignment.ByteLevelEncoder(open(FILES[0], encoding="utf-8").read())
    letters = "abcdethinrsoñéß'1 2ΣIİ中\n\x1c\x85   .,<|"
    for text in ["".join(pick.choices(letters, k=pick.randint(0, 40))) for _ in range(3000)]:
        assert ours.encode(text) == theirs.encode(text, add_special_tokens=False).ids


@pytest.mark.parametrize("entries", [1, 7, 10_000])
def test_products_equal_dense_ones(entries):
    pick = np.random.default_rng(1)
    for _ in range(30):
        n, k, m = pick.integers(1, 9, 3)
        a, b = pick.integers(0, 3, (n, k)) * pick.integers(0, 2, (n, k)), pick.integers(0, 3, (k, m))
        sparse = [alignment.sparse_rows(*np.nonzero(x), x[np.nonzero(x)], len(x)) for x in (a, b)]
        rows, columns, values = alignment.product(*sparse, entries)
        dense = np.zeros((n, m), int)
        dense[rows, columns] = values
        assert (dense == a @ b).all() and (values > 0).all()


def test_empty_table(spark):
    found, table = alignment.align_documents(spark.createDataFrame([], SCHEMA), *FILES)
    assert (found.count(), table.count()) == (0, 0)
