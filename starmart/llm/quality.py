"""Text quality by the votes of the nearest labelled documents.

A text is described by how its characters follow one another: the counts of
all runs of three character classes, and how often words, word pairs and lines
repeat. That separates prose from symbol noise, shouting, lists and repeated
filler in any language. Latent semantic analysis (weighted counts and a
truncated singular value decomposition) turns the counts into short vectors.

The vectors of a bounded sample of labelled documents go to every task. Each
document is compared with all of them, in blocks, and its nearest ones vote
with their cosine similarity as weight.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.labels import is_held_out, training_sample

#: Character classes: 0 for letters and bytes of other alphabets, then these; anything else is 9.
CLASSES = ("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789", " ", "\n", ".", ",", "!?", "|\"'()[]{}<>")
CLASS_OF = np.full(256, 9, np.int16)
CLASS_OF[[*range(ord("a"), ord("z") + 1), *range(128, 256)]] = 0
for _number, _members in enumerate(CLASSES, 1):
    CLASS_OF[[ord(c) for c in _members]] = _number
FEATURES = 1000 + 3
BLOCK = 256


def features(text: str | None) -> np.ndarray:
    """Counts of the 1000 runs of three classes, dampened and scaled, then three shares of repetition."""
    text = text or ""
    kinds = CLASS_OF[np.frombuffer(text.encode(), np.uint8)]
    out = np.zeros(FEATURES, np.float32)
    if len(kinds) >= 3:
        runs = np.bincount(kinds[:-2] * 100 + kinds[1:-1] * 10 + kinds[2:], minlength=1000)
        out[:1000] = np.sqrt(runs / runs.sum())
    words, lines = text.split(), text.split("\n")
    if len(words) > 1:
        out[1000] = sum(map(str.__eq__, words, words[1:])) / (len(words) - 1)
        out[1001] = 1 - len(set(zip(words, words[1:]))) / (len(words) - 1)
        out[1002] = 1 - len(set(lines)) / len(lines)
    return out


def _packed_features(texts: pd.Series) -> pd.Series:
    return pd.Series([features(t).tobytes() for t in texts])


@dataclass
class NeighbourModel:
    """Labelled latent vectors of length 1, their labels, and the way into the latent space."""

    weights: np.ndarray
    basis: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray
    neighbours: int

    def latent(self, counts: np.ndarray) -> np.ndarray:
        vectors = (counts * self.weights) @ self.basis
        return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)

    def score(self, texts: list[str | None]) -> np.ndarray:
        """Weighted share of label 1 among the nearest labelled vectors; their overall share for texts without features."""
        prior = self.labels.mean() if len(self.labels) else 0.5
        scores = np.full(len(texts), prior, np.float64)
        if not len(self.labels):
            return scores
        k = min(self.neighbours, len(self.labels))
        for at in range(0, len(texts), BLOCK):
            cosines = self.latent(np.stack([features(t) for t in texts[at:at + BLOCK]])) @ self.vectors.T
            nearest = np.argpartition(-cosines, k - 1, axis=1)[:, :k]
            votes = np.maximum(np.take_along_axis(cosines, nearest, 1), 0).astype(np.float64)
            total = votes.sum(axis=1)
            scores[at:at + BLOCK] = np.where(total > 1e-6, (votes * self.labels[nearest]).sum(axis=1) / np.maximum(total, 1e-6),
                                             prior)
        return np.clip(scores, 0, 1)


def fit_neighbour_model(sample: DataFrame, dimensions: int = 32, neighbours: int = 15) -> NeighbourModel:
    """Learn from a bounded DataFrame of text and label; only its feature vectors reach the driver."""
    rows = sample.select(F.pandas_udf(_packed_features, "binary")("text").alias("counts"), "label").toPandas()
    rows = rows.sort_values(["counts", "label"])  # the same model whatever order the rows arrive in
    counts = np.frombuffer(b"".join(rows["counts"]), np.float32).reshape(-1, FEATURES)
    in_texts = (counts > 0).sum(axis=0)
    weights = np.log((1 + len(rows)) / (1 + in_texts)).astype(np.float32) + 1
    _, _, axes = np.linalg.svd(counts * weights, full_matrices=False)
    model = NeighbourModel(weights, axes[:dimensions].T, np.zeros((0, 0)), rows["label"].to_numpy(), neighbours)
    model.vectors = model.latent(counts)
    return model


def score_quality(docs: DataFrame, labels: DataFrame, labelled_docs: DataFrame | None = None,
                  sample_rows: int = 4000, output: str = "quality_score") -> DataFrame:
    """``docs`` with a column ``output`` from 0 to 1, higher where quality label 1 is likelier.

    ``labels`` has doc_id and quality, and its texts are in ``labelled_docs`` or else in ``docs``; up to ``sample_rows`` of its rows, none of them held out, are learned
    from. An ``output`` that ``docs`` already has is rejected. NULL and empty texts get the share of label 1 among these rows, or 0.5 without any. Every row stays.
    """
    if output in docs.columns:
        raise ValueError(f"docs already has a column {output}")
    sample = training_sample(docs if labelled_docs is None else labelled_docs, labels, "quality", sample_rows)
    model = docs.sparkSession.sparkContext.broadcast(fit_neighbour_model(sample))

    @F.pandas_udf("double")
    def scored(texts: pd.Series) -> pd.Series:
        return pd.Series(model.value.score(texts.tolist()))

    return docs.withColumn(output, scored("text"))


def document_quality(spark: SparkSession, root: str, threshold: float = 0.3) -> DataFrame:
    """Quality score of every document, and whether it reaches ``threshold``."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    return (score_quality(docs, spark.read.parquet(f"{root}/labels.parquet"))
            .select("doc_id", is_held_out().alias("held_out"), F.col("quality_score").alias("score"),
                    (F.col("quality_score") >= threshold).cast("int").alias("predicted")))
