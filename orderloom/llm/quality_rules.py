"""Document quality rules: repetition counts and divergence from language references.

Each document's character classes and common words form two histograms.  They
are compared with those of its language by Jensen-Shannon distance.  References
are fitted on documents with a known language, and all work is done by built-in column functions.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SYMBOLS = "#*$%&|<>"
CLASSES = {
    "upper": "ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "digit": "0123456789",
    "stop": ".,;:!?'\"()-",
    "symbol": "#*$%&|<>=+/\\@^_~{}[]`",
}
# A language has a reference from this share of the documents on, or from this many
# documents on, whichever is less.  A word is common from this share of its
# language's words on, which bounds a reference to 200 words.
LANGUAGE_SHARE = 0.01
LANGUAGE_DOCS = 100
COMMON_SHARE = 0.005
# A histogram is judged only if it rests on this many characters or common words.
MIN_CHARS = 450
MIN_COMMON = 50
MAX_CLASS_DISTANCE = 0.22
MAX_WORD_DISTANCE = 0.8

# What is left of a text without these are capitals, digits, punctuation and symbols.
PLAIN = "[a-z\\x{80}-\\x{10FFFF} \\t-\\r]+"


def _once(value: Column, use) -> Column:
    """``use(value)`` with ``value`` computed a single time per row."""
    return F.element_at(F.transform(F.array(value), use), 1)


def _total(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda a, b: a + b)


def words_of(text: Column) -> Column:
    """The words of a text: runs without ASCII white space."""
    return F.filter(F.split(text, "[ \\t-\\r]+"), lambda w: w != "")


def _repeat_words(words: Column) -> Column:
    """How many words lie in a 3-word window that the text holds twice or more."""
    def covered(at: Column) -> Column:
        steps = F.transform(at, lambda p, i: F.least(F.lit(3), F.coalesce(F.get(at, i + 1) - p, F.lit(3))))
        return F.aggregate(steps, F.lit(0), lambda a, b: a + b)

    def repeated(hashes: Column) -> Column:
        placed = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        again = _once(placed, lambda s: F.filter(s, lambda x, i: x.h.eqNullSafe(F.get(s, i - 1).h)
                                                 | x.h.eqNullSafe(F.get(s, i + 1).h)))
        return _once(F.sort_array(F.transform(again, lambda x: x.i)), covered)

    def count(w: Column) -> Column:
        hashes = F.transform(F.slice(w, 1, F.greatest(F.size(w) - 2, F.lit(0))),
                             lambda x, i: F.xxhash64(x, F.get(w, i + 1), F.get(w, i + 2)))
        return _once(hashes, lambda h: F.when(F.size(F.array_distinct(h)) == F.size(h), 0).otherwise(repeated(h)))

    return _once(words, count)


def _chars_of(text: Column, chars: str) -> Column:
    return F.length(text) - F.length(F.translate(text, chars, ""))


def _measured(docs: DataFrame) -> DataFrame:
    """Adds the words, the characters in them, and the share of each character class."""
    counts = [_chars_of(F.col("_marks"), chars) / F.col("_word_chars") for chars in CLASSES.values()]
    docs = docs.withColumn("_text", F.coalesce(F.col("text").cast("string"), F.lit("")))
    docs = docs.withColumns({"_words": words_of(F.col("_text")), "_marks": F.regexp_replace("_text", PLAIN, "")})
    docs = docs.withColumn("_word_chars", F.length(F.array_join("_words", "")).cast("long"))
    return docs.withColumn("_shares", F.when(F.col("_word_chars") > 0, F.array(*counts)))


def language_references(docs: DataFrame) -> list[dict]:
    """Typical character-class shares and common-word shares of each well represented language.

    They are fitted on all documents with such a language.  Class shares are
    medians over the language's documents, so that unusual documents do not
    shift them.
    """
    docs = docs.where("lang is not null").select("text", F.col("lang").cast("string").alias("lang"))
    sizes = {r.lang: r.n for r in docs.groupBy("lang").agg(F.count("*").alias("n")).collect()}
    least_docs = min(LANGUAGE_DOCS, LANGUAGE_SHARE * sum(sizes.values()))
    frequent = [lang for lang, n in sizes.items() if n >= least_docs]
    if not frequent:
        return []
    sized = _measured(docs.where(F.col("lang").isin(frequent)))
    medians = [F.percentile_approx(F.col("_shares")[i], 0.5, 1000).alias(name) for i, name in enumerate(CLASSES)]
    by_lang = sized.groupBy("lang").agg(F.sum(F.size("_words")).alias("n_words"), *medians)
    known = {r.lang: r for r in by_lang.where("n_words > 0").collect()}
    if not known:
        return []
    words = (sized.where(F.col("lang").isin(list(known)))
             .select("lang", F.explode("_words").alias("word")).groupBy("lang", "word").count())
    least = reduce(lambda a, r: a.when(F.col("lang") == r.lang, r.n_words * COMMON_SHARE), known.values(),
                   F.when(F.lit(False), 0.0))
    common: dict[str, dict[str, int]] = {lang: {} for lang in known}
    for lang, word, n in words.where(F.col("count") >= least).collect():
        common[lang][word] = n
    out = []
    for lang, r in sorted(known.items()):
        classes = [r[name] or 0.0 for name in CLASSES]
        whole = sum(common[lang].values())
        out.append({"lang": lang, "classes": [*classes, max(0.0, 1 - sum(classes))],
                    "words": {w: n / whole for w, n in sorted(common[lang].items())}})
    return out


def _as_column(references: list[dict]) -> Column:
    """The references as one constant array."""
    if not references:
        return F.array().cast("array<struct<lang:string,classes:array<double>,words:map<string,double>>>")
    strings = lambda x: F.array(*map(F.lit, x)).cast("array<string>")
    doubles = lambda x: F.array(*map(F.lit, x)).cast("array<double>")
    return F.array(*[F.struct(F.lit(r["lang"]).alias("lang"), doubles(r["classes"]).alias("classes"),
                              F.map_from_arrays(strings(r["words"]), doubles(r["words"].values())).alias("words"))
                     for r in references])


def _divergence(p: Column, q: Column) -> Column:
    """One bin's part of the Jensen-Shannon divergence, in bits."""
    part = lambda x: F.when(x > 0, x / 2 * F.log2(2 * x / (p + q))).otherwise(0.0)
    return part(p) + part(q)


def judge_quality(docs: DataFrame, references: list[dict] | None = None) -> DataFrame:
    """Count repetition and symbols in every document and say whether it is kept.

    Adds n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
    class_distance, word_distance, base_failed and kept.  A document fails with
    fewer than 50 words, with more than half of its words in repeated 3-word
    windows, or when a histogram is too far from its language's reference; one
    without a language takes the closest reference.  Null text has no words.
    Distances are null where a histogram is too small to judge, or where the
    document's language has no reference.
    """
    references = language_references(docs) if references is None else references
    common = sorted({w for r in references for w in r["words"]})
    lang = F.col("lang").cast("string")
    refs = _as_column(references)
    chosen = F.when(lang.isNotNull(), F.filter(refs, lambda r: r.lang == lang)).otherwise(refs)
    lines = F.filter(F.split("_text", "\n"), lambda x: F.regexp_like(x, F.lit("[^ \\t-\\r]")))

    def class_distance(shares: Column) -> Column:
        one = lambda r: _total(F.zip_with(shares, r.classes, _divergence))
        return F.array_min(F.transform(F.col("_refs"), one))

    def tally(found: Column) -> Column:
        return F.transform(F.array_distinct(found), lambda d: F.struct(
            d.alias("word"), (F.size(F.filter(found, lambda x: x == d)) / F.size(found)).alias("share")))

    def word_distance(bins: Column) -> Column:
        def one(r: Column) -> Column:
            share = lambda b: F.coalesce(F.element_at(r.words, b.word), F.lit(0.0))
            return _total(F.transform(bins, lambda b: _divergence(b.share, share(b)) - share(b) / 2)) + 0.5
        return F.array_min(F.transform(F.col("_refs"), one))

    def both(words: Column) -> Column:
        found = F.filter(words, lambda w: w.isin(common)) if common else F.array().cast("array<string>")
        return F.struct(F.size(words).cast("long").alias("n_words"), _repeat_words(words).cast("long").alias("n_repeat_words"),
                        _once(found, lambda f: F.when(F.size(f) >= MIN_COMMON, tally(f))).alias("bins"))

    shares = F.concat("_shares", F.array(1 - _total(F.col("_shares"))))
    wide = _measured(docs).withColumns({
        "_refs": chosen,
        "_counts": _once(F.col("_words"), both),
        "word_chars": F.col("_word_chars"),
        "n_symbols": _chars_of(F.col("_marks"), SYMBOLS).cast("long"),
        "n_dup_lines": _once(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long"),
    })
    rooted = lambda x: _once(x, lambda v: F.sqrt(F.when(v < 0, 0.0).otherwise(v)))
    wide = wide.withColumns({
        "n_words": F.col("_counts.n_words"),
        "n_repeat_words": F.col("_counts.n_repeat_words"),
        "class_distance": rooted(F.when(F.col("_word_chars") >= MIN_CHARS, _once(shares, class_distance))),
        "word_distance": rooted(_once(F.col("_counts.bins"), word_distance)),
    })
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    far = (F.coalesce(F.col("class_distance"), F.lit(0.0)) > MAX_CLASS_DISTANCE) | (
        F.coalesce(F.col("word_distance"), F.lit(0.0)) > MAX_WORD_DISTANCE)
    wide = wide.withColumns({"base_failed": failed, "kept": ~failed & ~far})
    return wide.drop("_text", "_marks", "_shares", "_word_chars", "_refs", "_words", "_counts")


def document_quality(spark, folder: str) -> DataFrame:
    """Quality counts and the verdict for every row of ``documents``."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text", "lang")
    return judge_quality(docs).select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                                      "base_failed", "kept", "class_distance", "word_distance")
