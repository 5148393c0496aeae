"""Text-corpus operators against brute-force versions, on small rows made up for the tests."""

import os
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from orderloom.llm import (bpe, decontaminate, language_id, line_dedup, page_text, preferences, quality_rules,
                           sharding, simhash)

WORDS = "the and of to in it is that was for with on as are by this be from at or one had not but what all were".split()
SCHEMA = "doc_id long, text string, lang string"


def prose(seed: int, words: int) -> str:
    pick = random.Random(seed)
    return " ".join(pick.choice(WORDS) + str(pick.randint(0, 30)) * (pick.random() < 0.4) for _ in range(words))


@pytest.fixture(scope="module")
def docs(spark):
    """Odd rows: nulls, repeats, near copies, a long text and white space only."""
    base = prose(1, 400)
    texts = [base, base, base.replace("the", "a", 1), None, "", " \t\n", "one", prose(2, 60), prose(3, 6000), "é ñ ß\nß",
             prose(2, 60) + "\n" + prose(2, 60), "x " * 90]
    rows = [(i, t, "en") for i, t in enumerate(texts)] + [(0, base, None), (None, prose(4, 70), "en")]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.mark.parametrize("crowded", [simhash.CROWDED, 1])
def test_fingerprint_groups_match_all_pairs(spark, crowded):
    pick = random.Random(5)
    centres = [pick.getrandbits(64) for _ in range(12)]
    values = {0, *centres}
    for c in centres:
        for _ in range(12):
            values.add(c ^ sum(1 << b for b in pick.sample(range(64), pick.randint(1, 5))))
    values = sorted(v - (1 << 64) if v >> 63 else v for v in values)
    links = simhash.fingerprint_links(spark.createDataFrame([(v,) for v in values], "fingerprint long"), 3, crowded).collect()
    assert all(0 < ((a ^ b) & (2**64 - 1)).bit_count() <= 3 for a, b in links)
    def groups(pairs):
        root = {v: v for v in values}
        def top(v):
            while root[v] != v:
                v = root[v]
            return v
        for a, b in pairs:
            x, y = sorted((top(a), top(b)))
            root[y] = x
        return [top(v) for v in values]
    near = [(a, b) for a in values for b in values if a < b and ((a ^ b) & (2**64 - 1)).bit_count() <= 3]
    assert groups(links) == groups(near)


def test_near_duplicates_of_odd_rows(docs):
    rows = simhash.near_duplicates(docs, 3, 3).collect()
    assert len(rows) == docs.count()
    by_id = {r.doc_id: r for r in rows}
    assert by_id[1].component_id == 0
    assert [by_id[i].fingerprint for i in (3, 4, 5)] == [0, 0, 0]
    assert {by_id[i].component_id for i in (3, 4, 5)} == {3}


def test_quality_counts_match_plain_python(docs):
    for r in quality_rules.judge_quality(docs).collect():
        text = r.text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
        count = Counter(windows)
        repeated = {p for i, w in enumerate(windows) if count[w] > 1 for p in (i, i + 1, i + 2)}
        lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        assert (r.n_words, r.word_chars, r.n_dup_lines, r.n_repeat_words) == (
            len(words), sum(map(len, words)), len(lines) - len(set(lines)), len(repeated))
        assert r.base_failed == (len(words) < 50 or 2 * len(repeated) > len(words))


def test_a_language_without_reference_is_not_judged_by_another(spark):
    references = [{"lang": "en", "classes": [0.0, 0.0, 0.0, 0.0, 1.0], "words": {w: 1 / len(WORDS) for w in WORDS}}]
    rows = [(i, prose(1, 200).upper(), lang) for i, lang in enumerate(["en", "xx", None])]
    found = quality_rules.judge_quality(spark.createDataFrame(rows, SCHEMA), references).orderBy("doc_id").collect()
    assert [(r.kept, r.class_distance is None) for r in found] == [(False, False), (True, True), (False, False)]


def test_a_language_with_enough_documents_has_a_reference(spark, monkeypatch):
    monkeypatch.setattr(quality_rules, "LANGUAGE_DOCS", 5)
    rows = [(i, prose(i, 60), "en") for i in range(995)] + [(1000 + i, prose(i, 60), "xx") for i in range(6)] + [(2000, "a", "yy")]
    found = quality_rules.language_references(spark.createDataFrame(rows, SCHEMA))
    assert [r["lang"] for r in found] == ["en", "xx"]


def test_references_count_the_words_of_all_documents(spark):
    texts = F.when(F.col("id") % 3 == 0, "one two").otherwise("one")
    docs = spark.range(15000).select(F.col("id").alias("doc_id"), texts.alias("text"), F.lit("en").alias("lang"))
    (found,) = quality_rules.language_references(docs)
    assert found["words"] == {"one": 0.75, "two": 0.25}


def test_shards_are_stable_and_gapless(docs):
    rows = sharding.assign_shards(docs, [1.0] * 5, [1.0] * 6).collect()
    assert len(rows) == docs.count()
    for shard in {r.shard for r in rows}:
        own = sorted(r.slot for r in rows if r.shard == shard)
        assert own == list(range(len(own)))
    assert all(r.grown_shard in (r.shard, 5) for r in rows)


def test_shard_weights(spark):
    placed = spark.range(20000).select(sharding.rendezvous_shard(F.col("id"), [1.0, 3.0, 0.0]).alias("shard"))
    counts = {r.shard: r["count"] for r in placed.groupBy("shard").count().collect()}
    assert set(counts) == {0, 1} and abs(counts[1] / 20000 - 0.75) < 0.02


def test_preferences_share_a_prompt(spark):
    # made-up chat turns
    hello, good, bad = ("user", "hi"), ("assistant", "hello there"), ("assistant", None)
    rows = [(1, [hello, good], [hello, bad]), (2, [hello], [hello]), (3, None, [good])]
    pairs = spark.createDataFrame(rows, f"id int, chosen {preferences.TURNS}, rejected {preferences.TURNS}")
    first, same, none = preferences.format_preferences(pairs).orderBy("id").collect()
    assert first.prompt == "<|user|>\nhi<|end|>\n" and first.n_prompt_turns == 1
    (span,) = first.chosen_spans
    assert first.chosen_text[span.start:span.end] == "hello there<|end|>\n"
    assert (same.chosen_text, same.rejected_text, same.chosen_spans) == ("", "", [])
    assert none.prompt == "" and none.chosen_text == "" and none.rejected_text.startswith("<|assistant|>")


def test_encoding_equals_the_tokenizers_library():
    from tokenizers import Tokenizer
    path = bpe.default_tokenizer()
    theirs, ours, pick = Tokenizer.from_file(path), bpe.BytePairEncoder(bpe.read_tokenizer(path)), random.Random(3)
    letters = "abcdethinrsoñéß'1 2ΣIİ中\n\x1c\x85"
    texts = ["", "a" * 3000, "the" * 500, "x<|endoftext|>y", *("".join(pick.choices(letters, k=pick.randint(0, 30))) for _ in range(3000))]
    for text in texts:
        ids = theirs.encode(text, add_special_tokens=False).ids
        assert ours.encode(text).tolist() == ids
        assert ours.decode(ids) == theirs.decode(ids, skip_special_tokens=False)


def test_page_text_leaves_out_everything_around_the_article():
    page = """<html><head><title>x</title></head><body><div class="cookie-notice">We use cookies.</div>
    <nav><a href=/>Home</a></nav><div class=wrap><div><h1>News</h1><p>One   long enough &amp; good paragraph of text<br>here.
    <p>And <b>another</b> one, with a <a href=x>link</a>.</div><div id=sidebar>Other stories</div></div>
    <section id="comments"><p>I liked this article very much indeed.</section><footer>&copy; us"""
    assert page_text.main_text(page) == "News One long enough & good paragraph of text here. And another one, with a link."
    assert [page_text.main_text(x) for x in (None, "", "<p", "<script>x", "plain", "<div>" * 3000 + "deep")] == ["", "", "", "", "plain", "deep"]


@pytest.mark.parametrize("tag", ["article", "div"])
@pytest.mark.parametrize("wrap", ["content-sidebar-wrap", "has-sidebar"])
def test_page_text_keeps_an_article_in_a_wrapper_named_after_its_sidebar(tag, wrap):
    # made-up page; the comments are longer than the article
    story = "A paragraph of the story that is long enough to be read as text."
    comments = "<p>I have a lot to say about this and will say it here at length.</p>" * 9
    page = f"""<body><div>My site</div><div class="{wrap}"><{tag}><h1>News</h1><p>{story}</p><p>{story}</p></{tag}>
    <div class="sidebar"><p>Other stories</p></div></div><div id="comments">{comments}</div>"""
    short = page.replace(comments, "<p>Nice.</p>")
    assert page_text.main_text(short) == f"News {story} {story}"
    if tag == "article":
        assert page_text.main_text(page) == f"News {story} {story}"


@pytest.mark.parametrize("part, text", [
    ("<p><a href=/x>A paragraph that is one long link to another story</a></p>", "A paragraph that is one long link to another story"),
    ("<ul><li><a href=/1>First source</a><li><a href=/2>Second source</a></ul>", "First source Second source"),
    ("<div><p>Short end.</p></div>", "Short end."),
])
@pytest.mark.parametrize("first", [True, False])
def test_page_text_keeps_thin_parts_of_a_named_article(part, text, first):
    # made-up page
    story = "A paragraph of the story that is long enough to be read as text, and then some."
    body = f"<div><p>{story}</p><p>{story}</p><p>{story}</p></div>"
    page = f"<body><nav><a href=/>Home</a></nav><article><h1>News</h1>{part if first else ''}{body}{'' if first else part}</article>"
    assert page_text.main_text(page) == " ".join(["News", *[text] * first, story, story, story, *[text] * (not first)])


def test_string_tiling_matches_brute_force():
    def brute(a, b, least):
        free_a, free_b, out = [True] * len(a), [True] * len(b), []
        while True:
            best = (0, 0, 0)
            for i in range(len(a)):
                for j in range(len(b)):
                    k = 0
                    while i + k < len(a) and j + k < len(b) and a[i + k] == b[j + k] and free_a[i + k] and free_b[j + k]:
                        k += 1
                    best = max(best, (k, -i, -j))
            k, i, j = best[0], -best[1], -best[2]
            if k < least:
                return out
            free_a[i:i + k], free_b[j:j + k] = [False] * k, [False] * k
            out.append((i, j, k))
    pick = np.random.default_rng(0)
    for _ in range(60):
        a, b = pick.integers(0, 3, 25), pick.integers(0, 3, 12)
        assert decontaminate.tile(a, b, 3) == brute(a, b, 3)


def test_reordered_benchmark_passages_are_found(spark):
    item = prose(9, 40).split()
    moved = " ".join([*prose(8, 30).split(), *item[20:], "between", *item[:20]])
    docs = spark.createDataFrame([(1, moved), (2, prose(7, 200)), (3, None)], "doc_id long, text string")
    benchmark = spark.createDataFrame([(5, " ".join(item)), (6, None)], "item_id long, text string")
    (found,) = decontaminate.benchmark_matches(docs, benchmark).collect()
    assert (found.doc_id, found.item_id, found.coverage) == (1, 5, 1.0)
    assert [r.doc_id for r in decontaminate.drop_contaminated(docs, benchmark).orderBy("doc_id").collect()] == [2, 3]


def test_repeated_and_near_lines_stay_once(spark):
    line = prose(11, 150)
    near = line.replace(" ", " extra ", 1)
    rows = [(2, "own line here\n" + line.upper() + "!"), (1, line + "\n\n" + line), (3, near + "\nlast line"), (4, None), (4, "")]
    out = {(r.doc_id, r.text): r for r in line_dedup.dedupe_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert set(out) == {(2, "own line here"), (1, line + "\n"), (3, "last line"), (4, None), (4, "")}


@pytest.mark.parametrize("words", [20, 27, 44, 99, 300])
def test_most_lines_with_a_twentieth_of_their_words_replaced_are_found(spark, words):
    pick = random.Random(words)
    rows = []
    for i in range(200):
        line = [pick.choice(WORDS) if pick.random() < 0.5 else f"w{''.join(pick.choices('abcdefgh', k=5))}" for _ in range(words)]
        near, far = list(line), list(line)
        for at in pick.sample(range(words), words // 20):
            near[at] = "x" + "".join(pick.choices("abcdefgh", k=7))
        for at in pick.sample(range(words), words // 20 + 1):
            far[at] = "y" + "".join(pick.choices("abcdefgh", k=7))
        rows += [(i, " ".join(line)), (1000 + i, " ".join(near)), (2000 + 1000 * i, " ".join(far))]
    out = line_dedup.dedupe_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    removed = {r.doc_id for r in out if r.n_removed}
    assert removed <= set(range(1000, 1200)) and len(removed) >= 0.9 * 200


def test_many_near_copies_of_one_line_form_one_group(spark):
    line = prose(21, 40).split()
    rows = [(i, " ".join([*line[:i % 40], f"changed{chr(97 + i // 40)}{'abcdefghij'[i % 10]}", *line[i % 40 + 1:]])) for i in range(1, 400)]
    out = line_dedup.dedupe_lines(spark.createDataFrame([(0, " ".join(line)), *rows], "doc_id long, text string")).collect()
    assert sum(r.n_removed for r in out) >= 0.95 * 399


def test_a_line_is_linked_although_its_nearest_ones_are_not_similar(spark):
    # Made-up fingerprints: line 2 is nearer to 1 and 3 than to 0, but its words are those of 0.
    texts = [(0, prose(5, 30)), (1, prose(6, 30)), (2, prose(5, 30) + " more"), (3, prose(7, 30))]
    marks = {0: 0b1111, 1: 0b1, 2: 0, 3: 0b10}
    distinct = spark.createDataFrame([(i, 30, marks[i], 0, (i, 0)) for i, _ in texts],
                                     "line long, n_words int, p0 long, p1 long, first struct<row: long, place: int>")
    groups = line_dedup.line_groups(distinct, spark.createDataFrame(texts, "row long, text string")).collect()
    assert {(r.node, r.root) for r in groups} == {(0, 0), (2, 0)}


def test_a_crowd_of_near_lines_makes_fewer_links_than_it_has_lines():
    # Made-up word hashes: 80 lines with one other word each, and as many that are not similar to any.
    base = np.arange(30, dtype=np.uint32)
    near, far = (np.tile(base, (80, 1)) for _ in range(2))
    near[:, 7] = np.arange(80) + 1000
    far[:, ::3] = np.arange(800).reshape(80, 10) + 5000
    lists = line_dedup.WordLists([row.tobytes() for row in [*near, *far]])
    links = list(lists.link(*np.triu_indices(160, 1)))
    assert len(links) == 79 and {line for link in links for line in link} == set(range(80))


def test_lines_of_a_table_with_clashing_names(spark):
    rows = [(2, "same line", "a", 1, "x", None), (1, "same line", "b", 2, "y", [1])]
    docs = spark.createDataFrame(rows, "doc_id long, text string, row string, _row int, c1 string, dropped array<int>")
    out = line_dedup.dedupe_lines(docs).orderBy("doc_id").collect()
    assert [tuple(r) for r in out] == [(1, "same line", "b", 2, "y", [1], 1, 0), (2, "", "a", 1, "x", None, 1, 1)]


def test_edit_distance_matches_table():
    pick = np.random.default_rng(2)
    for _ in range(200):
        a, b = pick.integers(0, 3, pick.integers(0, 9)), pick.integers(0, 3, pick.integers(0, 9))
        row = list(range(len(b) + 1))
        for i, x in enumerate(a, 1):
            row = _next_row(row, i, x, b)
        assert line_dedup.edit_distance(a, b, 99) == row[-1]


def _next_row(row, i, x, b):
    new = [i]
    for j, y in enumerate(b, 1):
        new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (x != y)))
    return new


def test_language_of_held_out_documents(spark):
    docs = spark.read.parquet(f"{os.environ['TEST_DATA_DIR']}/sf0.01/documents.parquet")
    rows = language_id.document_languages(spark, f"{os.environ['TEST_DATA_DIR']}/sf0.01").join(docs.select("doc_id", "lang"), "doc_id")
    held = [r.lang == r.lang_pred for r in rows.where("held_out and lang is not null").collect()]
    assert sum(held) / len(held) > 0.95
