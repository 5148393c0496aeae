"""Phrases against plain counting, on small rows made up for the test."""

import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest

from orderloom.llm import collocations

SCHEMA = "doc_id long, text string, lang string, n int, phrase string"


def plain(rows, least, most_words, reported):
    counts, totals = {}, Counter()
    for _, text, lang, *_ in rows:
        own = counts.setdefault(lang or "und", Counter())
        lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lowered):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang or "und"] += len(words)
            for size in range(1, most_words + 1):
                own.update(tuple(words[i:i + size]) for i in range(len(words) - size + 1))
    out = []
    for lang, own in counts.items():
        n, found = totals[lang], []
        frequent = {p: a for p, a in own.items() if len(p) > 1 and a >= least}
        for p, a in frequent.items():
            if any(len(q) > len(p) and f >= a and any(q[i:i + len(p)] == p for i in range(len(q))) for q, f in frequent.items()):
                continue
            score, k = min((1000 * a * n // (own[p[:k]] * own[p[k:]]), k) for k in range(1, len(p)))
            found.append((-score, -a, " ".join(p).encode(), own[p[:k]], own[p[k:]]))
        out += [(lang, i, p.decode(), -a, l, r, n, -s) for i, (s, a, p, l, r) in enumerate(sorted(found)[:reported], 1)]
    return sorted(out)


@pytest.fixture(params=[(400_000, 20_000), (50, 5)])
def sizes(request, monkeypatch):
    monkeypatch.setattr(collocations, "CHUNK_WORDS", request.param[0])
    monkeypatch.setattr(collocations, "DENSE_FROM", request.param[1])


def test_phrases_match_plain_counting(spark, sizes):
    pick = random.Random(3)
    phrases = ["New York City", "by the way", "a b a b a b", "é à\tü", "x\x1cy z", "one. two", "the", "of", "the end of the world",
               "the end, of; the\rworld", "﻿ ß"]
    rows = [(i, " ".join(pick.choices(phrases, k=pick.randint(1, 40))), pick.choice(["en", "de", None]), 1, "clash") for i in range(150)]
    rows += [(None, None, "en", None, None), (1, "", None, None, None), (2, " \n.", "fr", None, None), rows[0], rows[0]]
    docs = spark.createDataFrame(rows, SCHEMA).repartition(5)
    for reported in (7, 10_000):
        found = collocations.collocations(docs, 20, 5, reported).collect()
        assert sorted(map(tuple, found)) == plain(rows, 20, 5, reported)


def test_pairs_are_counted_in_and_outside_tiles(monkeypatch):
    monkeypatch.setattr(collocations, "DENSE_FROM", 3)
    pick = np.random.default_rng(5)
    a, b = (np.minimum(pick.zipf(1.2, 50_000), 10**6).astype(np.int32) for _ in range(2))
    found = zip(*(x.tolist() for x in collocations.pair_counts(a, b)))
    assert {(x, y): n for x, y, n in found} == Counter(zip(a.tolist(), b.tolist()))


def test_buckets_add_up_pairs_and_chunks_get_numbers_of_their_own():
    pick = np.random.default_rng(6)
    texts = [pick.integers(-1, 30, 2_000).astype(np.int32) for _ in range(3)]
    counted = pa.concat_tables([collocations._counted(i, t, t, 1, 4) for i, t in enumerate(texts)])
    assert all((collocations._unpacked(p.as_py()) == t).all() for p, t in zip(counted["words"].drop_null(), texts))
    own = [Counter(p for p in zip(t[:-1].tolist(), t[1:].tolist()) if min(p) >= 0) for t in texts]
    total = sum(own, Counter())
    rows = [row for bucket in range(4) for row in collocations._frequent_pairs(8, 4, True)(
        counted.filter(pc.equal(counted["bucket"], bucket))).to_pylist()]
    numbers = {(a, b): i for r in rows if r["chunk"] is None for a, b, i in zip(r["a"], r["b"], r["id"])}
    assert numbers.keys() == {p for p, n in total.items() if n >= 8} and len(set(numbers.values())) == len(numbers)
    for chunk, pairs in enumerate(own):
        found = {(a, b): i for r in rows if r["chunk"] == chunk for a, b, i in zip(r["a"], r["b"], r["id"])}
        assert found == {p: i for p, i in numbers.items() if p in pairs}


def test_scores_beyond_64_bits_are_exact(spark, monkeypatch):
    big = 3_000_000_019
    rows = [("en", "a", 1, big), ("en", "b", 1, big + 2), ("en", "a b", 2, big - 5)]
    tables = spark.createDataFrame(rows, "lang string, phrase string, size int, n long"), spark.createDataFrame(
        [("en", 10**13 + 7)], "lang string, total long")
    monkeypatch.setattr(collocations, "frequent_phrases", lambda *_: tables)
    (row,) = collocations.collocations(None).collect()
    assert row.score == 1000 * (big - 5) * (10**13 + 7) // (big * (big + 2))


def test_empty_table(spark):
    assert collocations.collocations(spark.createDataFrame([], SCHEMA)).count() == 0
