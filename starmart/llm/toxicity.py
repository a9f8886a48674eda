"""Toxic spans by a linear-chain conditional random field.

Only whole documents are labelled. Words and word beginnings that toxic training
documents have and clean ones hardly ever do mark the offending tokens in those
documents; the field learns from these tokens, by the word itself and its
beginnings, and by what its neighbours are. Forward and backward passes then give
each token's probability of being toxic. A document's score is the
probability that at least one of its tokens is.
"""

from __future__ import annotations

import re
from collections.abc import Iterable
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.labels import is_held_out, training_sample
from starmart.operators.ranking import top_n_per_group

WORD = re.compile(r"[^\W\d_]+")
#: Letters of the word beginnings that are features.
BEGINNINGS = (4, 5, 6, 7)
#: Tokens that are laid side by side; longer texts take several rows, which pass their messages on to each other.
CHAIN = 32
REMEMBERED_WORDS = 1_000_000


def words_of(text: str | None) -> list[str]:
    """Lower-case words. They are cut first, as some letters become two characters in lower case."""
    return [w.lower() for w in WORD.findall(text or "")]


def word_features(word: str) -> list[str]:
    """The word and its beginnings, which endings and compounds share."""
    return [word, *[f"{word[:n]}-" for n in BEGINNINGS]]


def _message(x: np.ndarray, t00: float, t01: float, t10: float, t11: float) -> np.ndarray:
    """Log-odds that a neighbour with log-odds ``x`` sends along the chain."""
    odds = np.exp(np.clip(x, -30, 30))
    return np.log((t01 + t11 * odds) / (t00 + t10 * odds))


def forward_backward(emissions: np.ndarray, real: np.ndarray, moves: np.ndarray, entering: np.ndarray | float = 0.0,
                     returning: np.ndarray | float = 0.0) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Forward log-odds (own emission included), backward log-odds and probability of state 1, for chains in rows.

    ``real`` marks tokens, padding comes last. ``moves`` holds the four log weights from one state to the next.
    ``entering`` and ``returning`` are the messages from tokens before the first and behind the last column.
    """
    (t00, t01), (t10, t11) = np.exp(moves)
    forward, backward = emissions.copy(), np.zeros_like(emissions)
    forward[:, 0] += entering
    backward[:, -1] = returning
    for i in range(1, emissions.shape[1]):
        forward[:, i] += _message(forward[:, i - 1], t00, t01, t10, t11)
    for i in range(emissions.shape[1] - 2, -1, -1):
        sent = _message(emissions[:, i + 1] + backward[:, i + 1], t00, t10, t01, t11)
        backward[:, i] = np.where(real[:, i + 1], sent, 0)
    return forward, backward, 1 / (1 + np.exp(-np.clip(forward + backward, -30, 30)))


def whole_chains(emissions: np.ndarray, real: np.ndarray, moves: np.ndarray, goes_on: np.ndarray) -> np.ndarray:
    """Probability of state 1 where row i + 1 continues row i if ``goes_on[i]``, as if each text were one row.

    Rows exchange the messages at their ends until these no longer change. A message fades with every token, so
    two or three passes do.
    """
    (t00, t01), (t10, t11) = np.exp(moves)
    entering, returning = np.zeros(len(emissions)), np.zeros(len(emissions))
    while True:
        forward, backward, toxic = forward_backward(emissions, real, moves, entering, returning)
        ahead, back = np.zeros_like(entering), np.zeros_like(returning)
        ahead[1:] = np.where(goes_on[:-1], _message(forward[:-1, -1], t00, t01, t10, t11), 0)
        back[:-1] = np.where(goes_on[:-1], _message((emissions + backward)[1:, 0], t00, t10, t01, t11), 0)
        if max(np.abs(ahead - entering).max(), np.abs(back - returning).max()) < 1e-9:
            return toxic
        entering, returning = ahead, back


def chains(lengths: Iterable[int]) -> tuple[np.ndarray, np.ndarray]:
    """For texts laid end to end: each chain's first token and its number of tokens."""
    starts, sizes, at = [], [], 0
    for n in lengths:
        for i in range(0, n, CHAIN):
            starts.append(at + i)
            sizes.append(min(CHAIN, n - i))
        at += n
    return np.array(starts, np.int64), np.array(sizes, np.int64)


@dataclass
class TokenField:
    """Weights of the features that training saw, of any token, and of the moves between states."""

    weights: dict[str, float]
    bias: float
    moves: np.ndarray
    remembered: dict[str, float] = field(default_factory=dict)

    def emission(self, word: str) -> float:
        value = self.remembered.get(word)
        if value is None:
            if len(self.remembered) > REMEMBERED_WORDS:
                self.remembered.clear()
            value = self.remembered[word] = self.bias + sum(self.weights.get(f, 0.0) for f in word_features(word))
        return value

    def probabilities(self, texts: list[list[str]]) -> list[np.ndarray]:
        """Probability of each token of each text to be toxic."""
        flat = np.fromiter((self.emission(w) for words in texts for w in words), np.float64)
        starts, sizes = chains(map(len, texts))
        if not len(flat):
            return [flat for _ in texts]
        real = np.arange(CHAIN) < sizes[:, None]
        at = np.minimum(starts[:, None] + np.arange(CHAIN), len(flat) - 1)
        last = np.isin(starts + sizes, np.cumsum([len(words) for words in texts]))
        toxic = whole_chains(np.where(real, flat[at], 0.0), real, self.moves, ~last)
        return np.split(toxic[real], np.cumsum([len(words) for words in texts])[:-1])


def train_field(tokens: list[list[str]], tags: list[list[int]], steps: int = 150, rate: float = 0.3,
                penalty: float = 1e-4) -> TokenField:
    """Fit the field to chains of tagged tokens (at most ``CHAIN`` each) by gradient ascent on their likelihood."""
    names: dict[str, int] = {}
    ids = np.array([[names.setdefault(f, len(names)) for f in word_features(w)] for row in tokens for w in row], np.int64)
    real = np.arange(CHAIN) < np.array([len(r) for r in tokens])[:, None]
    gold = np.zeros(real.shape)
    gold[real] = [t for row in tags for t in row]
    both = real[:, 1:]
    wanted = np.array([[((1 - gold[:, :-1]) * (1 - gold[:, 1:]))[both].sum(), ((1 - gold[:, :-1]) * gold[:, 1:])[both].sum()],
                       [(gold[:, :-1] * (1 - gold[:, 1:]))[both].sum(), (gold[:, :-1] * gold[:, 1:])[both].sum()]])
    theta = np.zeros(len(names) + 5)  # features, bias, four moves
    mean, spread = np.zeros_like(theta), np.zeros_like(theta)
    for step in range(1, steps + 1):
        emissions = np.zeros(real.shape)
        emissions[real] = theta[ids].sum(axis=1) + theta[-5]
        moves = theta[-4:].reshape(2, 2)
        forward, backward, toxic = forward_backward(emissions, real, moves)
        onward = np.clip((emissions + backward)[:, 1:], -30, 30)[both]
        so_far = np.clip(forward[:, :-1], -30, 30)[both]
        joint = np.exp(np.stack([moves[a, b] + a * so_far + b * onward for a in (0, 1) for b in (0, 1)]))
        expected = (joint / joint.sum(axis=0)).sum(axis=1)
        miss = (gold - toxic)[real]
        gradient = np.concatenate([np.bincount(ids.ravel(), np.repeat(miss, ids.shape[1]), len(names)), [miss.sum()],
                                   wanted.ravel() - expected]) / len(tokens) - penalty * theta
        mean, spread = 0.9 * mean + 0.1 * gradient, 0.99 * spread + 0.01 * gradient ** 2
        theta += rate * (mean / (1 - 0.9 ** step)) / (np.sqrt(spread / (1 - 0.99 ** step)) + 1e-8)
    return TokenField(dict(zip(names, theta.tolist())), float(theta[-5]), theta[-4:].reshape(2, 2))


def toxic_forms(sample: DataFrame, least_contexts: int = 8, least_share: float = 0.9) -> set[str]:
    """Features that follow at least ``least_contexts`` different words in toxic documents of the sample, hardly any in clean ones.

    Contexts are counted, not documents: the words of a text that was copied many times keep their neighbours.
    """
    words = F.transform(F.regexp_extract_all("text", F.lit(r"(\p{L}+)")), F.lower)
    rest = F.greatest(F.size("w") - 1, F.lit(0))
    pairs = (sample.select("label", words.alias("w"))
             .select("label", F.explode(F.arrays_zip(F.slice("w", 2, rest).alias("word"), F.slice("w", 1, rest).alias("before"))).alias("p"))
             .select("label", "p.word", "p.before").distinct())
    forms = F.array("word", *[F.concat(F.left("word", F.lit(n)), F.lit("-")) for n in BEGINNINGS])
    counts = (pairs.select("label", F.explode(forms).alias("form"))
              .groupBy("form").agg(F.sum("label").alias("toxic"), F.count(F.lit(1)).alias("n"))
              .where((F.col("toxic") >= least_contexts) & (F.col("toxic") >= least_share * F.col("n"))))
    return {r.form for r in counts.collect()}


def fit_toxicity(docs: DataFrame, labels: DataFrame, sample_rows: int = 4000, chain_rows: int = 6000) -> TokenField:
    """Learn from up to ``sample_rows`` labelled documents and ``chain_rows`` of their chains.

    A third of the chains have offending tokens, a third words that begin alike but are harmless, a third neither.
    """
    sample = training_sample(docs, labels, "toxic", sample_rows).checkpoint()
    offending = toxic_forms(sample)
    alike = {form[:BEGINNINGS[0]] for form in offending}

    def is_offending(word: str) -> bool:
        return not offending.isdisjoint(word_features(word))

    def cut(texts: pd.Series, labels: pd.Series) -> pd.Series:
        out = []
        for words, label in zip(map(words_of, texts), labels):
            parts = [words[i:i + CHAIN] for i in range(0, len(words), CHAIN)]
            out.append([{"words": " ".join(part), "kind": 2 if label and any(map(is_offending, part)) else
                         int(any(w[:BEGINNINGS[0]] in alike for w in part))} for part in parts])
        return pd.Series(out)

    cuts = (sample.select("label", F.explode(F.pandas_udf(cut, "array<struct<words:string,kind:int>>")("text", "label")).alias("c"))
            .select("label", "c.words", "c.kind").distinct())
    rows = top_n_per_group(cuts, ["kind"], [F.xxhash64("words"), F.asc("words"), F.asc("label")], chain_rows // 3).collect()
    rows = sorted((r.words.split(" "), r.label) for r in rows)
    if not offending:
        return TokenField({}, -10.0, np.zeros((2, 2)))
    return train_field([w for w, _ in rows], [[int(label == 1 and is_offending(x)) for x in w] for w, label in rows])


def toxic_spans(text: str, toxic: np.ndarray, least: float = 0.5) -> list[tuple[int, int]]:
    """Start and end, in code points, of each run of tokens with at least ``least`` probability."""
    spans, last = [], -2
    for i, m in enumerate(WORD.finditer(text)):
        if i < len(toxic) and toxic[i] >= least:
            spans[-1:] = [(spans[-1][0], m.end())] if last == i - 1 else [*spans[-1:], m.span()]
            last = i
    return spans


def score_toxicity(docs: DataFrame, labels: DataFrame, least_probability: float = 0.1, **options) -> DataFrame:
    """``docs`` with ``toxicity_score`` (0 to 1) and ``toxic_spans`` (start and end of each offending span).

    ``labels`` has doc_id and toxic; held-out rows are not learned from. ``options`` are those of
    ``fit_toxicity``. Tokens below ``least_probability`` don't count towards the score: in a very long clean text, they
    would add up to a toxic one. NULL and empty texts score 0, as does everything if no toxic label was there to
    learn from. Long texts are read whole, and repeated rows each give a row. Columns of ``docs`` with the names of the two new
    ones are replaced; all others stay.
    """
    model = docs.sparkSession.sparkContext.broadcast(fit_toxicity(docs, labels, **options))

    def tag(texts: pd.Series) -> pd.DataFrame:
        scores, spans = [], []
        for at in range(0, len(texts), 200):
            part = texts.iloc[at:at + 200].tolist()
            for text, toxic in zip(part, model.value.probabilities([words_of(t) for t in part])):
                scores.append(1 - np.prod(1 - toxic[toxic >= least_probability]))
                spans.append([{"start": a, "end": b} for a, b in toxic_spans(text, toxic)] if scores[-1] >= 0.5 else [])
        return pd.DataFrame({"score": np.array(scores, np.float64), "spans": pd.Series(spans, dtype=object)})

    found = F.pandas_udf(tag, "score double, spans array<struct<start:int,end:int>>")("text")
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"), found.alias("found"))
    kept = [F.col(f"doc.`{c}`").alias(c) for c in docs.columns if c not in ("toxicity_score", "toxic_spans")]
    return rows.select(*kept, F.col("found.score").alias("toxicity_score"), F.col("found.spans").alias("toxic_spans"))


def document_toxicity(spark: SparkSession, root: str, threshold: float = 0.5) -> DataFrame:
    """Toxicity score of every document, whether it reaches ``threshold``, and the offending spans."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    return (score_toxicity(docs, spark.read.parquet(f"{root}/labels.parquet"))
            .select("doc_id", is_held_out().alias("held_out"), F.col("toxicity_score").alias("score"),
                    (F.col("toxicity_score") >= threshold).cast("int").alias("predicted"), "toxic_spans"))
