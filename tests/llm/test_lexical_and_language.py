"""Lexical ranking against scores of every document, and language filters on held-out and odd texts."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np

from starmart.llm import lexical
from starmart.llm.language import LanguageFilters, detect_language, document_languages, letters_only, ngrams
from starmart.llm.lexical import QueryBlock, Statistics, rank_documents, words_of

WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
TO_LOWER = {c: c + 32 for c in range(65, 91)}


def plain_ranking(docs, items, k):
    """Scores of all documents for all items, without bounds."""
    texts = {i: Counter(WORD.findall((t or "").translate(TO_LOWER))) for i, t in docs}
    n_docs, n_words = sum(bool(c) for c in texts.values()), sum(map(Counter.total, texts.values()))
    out = []
    for item, text in items:
        scores = []
        for i, counts in texts.items():
            norm, score = 100 - 25 + 25 * counts.total() * n_docs // n_words, 0
            for w in WORD.findall((text or "").translate(TO_LOWER)):
                weight = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * sum(w in c for c in texts.values()) + 1)))
                score += weight * (10**9 * counts[w] // (1000 * counts[w] + 12 * norm))
            scores.append((-score, i))
        out += [(item, rank, i, -s) for rank, (s, i) in enumerate(sorted(scores)[:k], 1) if s]
    return out


def test_ranking_is_exact(spark, monkeypatch):
    rng = random.Random(6)
    words = [f"w{i}" for i in range(60)] + ["Été", "été", "İx", "a_b", "10", "x-y", "中文"]
    docs = [(i, " ".join(rng.choices(words, k=rng.choice((0, 3, 20, 300))))) for i in range(150)]
    docs += [(150, None), (151, ""), (152, "?!"), (153, docs[3][1]), (154, docs[4][1].upper())]
    items = [(i, " ".join(rng.choices(words, k=rng.choice((1, 4, 12))))) for i in range(12)] + [(12, None), (13, "unseen"), (14, "w1 w1 w2")]
    given = spark.createDataFrame(docs, "doc_id long, text string").repartition(3)
    asked = spark.createDataFrame(items, "item_id long, text string")
    expected = sorted(plain_ranking(docs, items, 5))
    assert sorted(tuple(r) for r in rank_documents(given, asked, 5).collect()) == expected
    monkeypatch.setattr(lexical, "PASS_WORDS", 20)  # several passes over the documents
    assert sorted(tuple(r) for r in rank_documents(given, asked, 5).collect()) == expected
    repeated = rank_documents(given.union(given.limit(20)).union(spark.createDataFrame([(None, "w1")], "doc_id long, text string")), asked, 5)
    assert repeated.count() == repeated.select("item_id", "doc_id").distinct().count() == len(expected)
    assert rank_documents(given.limit(0), asked, 5).count() == rank_documents(given, asked.limit(0), 5).count() == 0


def test_bounds_are_never_below_scores():
    rng = random.Random(2)
    texts = [words_of(" ".join(f"w{rng.randrange(9000)}" for _ in range(rng.randrange(4000)))) for _ in range(40)]
    queries = [(i, words_of(" ".join(f"w{rng.randrange(9000)}" for _ in range(30)))) for i in range(20)]
    statistics = Statistics(40, sum(map(len, texts)), Counter(w for words in texts for w in set(words)))
    block, norms = QueryBlock(queries, statistics), statistics.length_norm(np.array([len(t) for t in texts]))
    bounds = block.sketches(texts, norms) @ block.weights
    exact = np.array([[block.score(q, Counter(t), int(n)) for q in range(20)] for t, n in zip(texts, norms)])
    assert (bounds >= exact).all() and (bounds == exact).any()


def test_languages_of_held_out_documents(spark, small):
    rows = document_languages(spark, small).join(spark.read.parquet(f"{small}/documents.parquet").select("doc_id", "lang"), "doc_id").collect()
    held = [r for r in rows if r.held_out]
    assert sum(r.lang_pred == r.lang for r in held) >= 0.98 * len(held) and all(0 <= r.score <= 1 for r in rows)


def test_language_of_odd_rows(spark):
    labelled = spark.createDataFrame([("the cat and the dog", "en", "x"), ("der hund und die katze", "de", "x"), (None, "en", "x"), ("le chat", None, "x")],
                                     "text string, lang string, language string")
    docs = spark.createDataFrame([(1, "the dog", 1.0), (2, "die katze", 1.0), (3, None, 1.0), (4, "", 1.0), (5, "12 ² !?", 1.0), (6, "und katze " * 60_000, 1.0),
                                  (None, "the cat", 1.0), (1, "the dog", 1.0)], "doc_id long, text string, score double")
    found = [(r.doc_id, r.language) for r in detect_language(docs, labelled).collect()]
    assert found == [(1, "en"), (2, "de"), (3, "und"), (4, "und"), (5, "und"), (6, "de"), (None, "en"), (1, "en")]
    assert {r.language for r in detect_language(docs, labelled.limit(0)).collect()} == {"und"}
    assert detect_language(docs.limit(0), labelled).count() == 0


def test_filters_of_many_languages_contain_all_their_ngrams():
    rng = np.random.default_rng(1)
    grams = {f"l{i:02}": rng.integers(-2**62, 2**62, 500) for i in range(21)}
    filters = LanguageFilters.build(grams)
    for i, language in enumerate(filters.languages):
        hits = filters.hits(grams[language].view(np.uint64))
        assert hits[i] == 500 and np.delete(hits, i).max() < 100
    foreign = filters.hits(rng.integers(-2**62, 2**62, 50_000).view(np.uint64)) / 50_000
    assert np.allclose(foreign, filters.by_chance, atol=0.01)
    assert letters_only("Ab, c1d") == " ab c d " and len(ngrams(" ab ")) == 3 + 2 + 1
