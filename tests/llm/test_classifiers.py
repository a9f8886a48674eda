"""Quality and toxicity scores on held-out rows, and the field's passes against all state sequences."""

from __future__ import annotations

from itertools import product

import numpy as np

from starmart.llm.labels import is_held_out
from starmart.llm.quality import document_quality, score_quality
from starmart.llm.toxicity import CHAIN, TokenField, document_toxicity, forward_backward, score_toxicity, toxic_spans, words_of


def accuracy(spark, small, scored, label):
    rows = (scored.join(spark.read.parquet(f"{small}/labels.parquet"), "doc_id").where("held_out")
            .selectExpr(f"avg(int(predicted = {label}))", "min(score)", "max(score)").first())
    assert 0 <= rows[1] <= rows[2] <= 1
    return rows[0]


def test_held_out_accuracy(spark, small):
    assert accuracy(spark, small, document_quality(spark, small), "quality") >= 0.95
    assert accuracy(spark, small, document_toxicity(spark, small), "toxic") >= 0.9


def test_forward_backward_sums_over_all_sequences():
    rng = np.random.default_rng(1)
    emissions, moves, n = rng.normal(size=(1, CHAIN)), rng.normal(size=(2, 2)), 6
    real = np.arange(CHAIN)[None] < n
    emissions[~real] = 0
    weights = {s: np.exp(sum(emissions[0, i] * s[i] for i in range(n)) + sum(moves[a, b] for a, b in zip(s, s[1:])))
               for s in product((0, 1), repeat=n)}
    expected = [sum(w for s, w in weights.items() if s[i]) / sum(weights.values()) for i in range(n)]
    assert np.allclose(forward_backward(emissions, real, moves)[2][0, :n], expected)


def test_long_texts_are_one_chain():
    rng = np.random.default_rng(5)
    words = [f"w{i}" for i in range(100)]
    field = TokenField({}, 0.0, rng.normal(size=(2, 2)) * 2, dict(zip(words, rng.normal(size=100))))
    texts = [words, [], words[:32], words[10:75], words[:1]]
    for text, found in zip(texts, field.probabilities(texts)):
        emissions = np.array([[field.emission(w) for w in text]])
        if text:
            assert np.allclose(found, forward_backward(emissions, emissions == emissions, field.moves)[2][0])
        assert len(found) == len(text)


def test_letters_that_grow_in_lower_case_keep_the_spans_in_place():
    text = "İzmir ab bad cd"
    assert words_of(text)[1:] == ["ab", "bad", "cd"]
    assert [text[a:b] for a, b in toxic_spans(text, np.array([float(w == "bad") for w in words_of(text)]))] == ["bad"]


def test_spans_join_neighbouring_tokens():
    assert toxic_spans("ab, cd! ef gh", np.array([0.1, 0.9, 0.8, 0.2])) == [(4, 10)]
    assert toxic_spans("ab cd ef", np.array([0.9, 0.1, 0.9])) == [(0, 2), (6, 8)]


def test_odd_rows(spark):
    docs = spark.createDataFrame([(None, None, "x"), (1, "", "x"), (1, "", "x"), (2, "word " * 50_000, "x")],
                                 "doc_id long, text string, label string")
    labels = spark.createDataFrame([(1, None, None), (2, 1, 0), (9, 7, 7)], "doc_id long, quality int, toxic int")
    for labelled in (labels, labels.limit(0)):
        assert [0 <= r.quality_score <= 1 for r in score_quality(docs, labelled).collect()] == [True] * 4
        assert [r.toxicity_score for r in score_toxicity(docs, labelled).collect()] == [0.0] * 4
    assert score_quality(docs.limit(0), labels).count() == 0
    assert docs.where(is_held_out()).where("doc_id is null").count() == 1
