"""Best documents for each query by their words, with scores computed only where they can matter.

A word's impact grows with its count in a document and falls with the document's length. All of a document's impacts
fold into a short sketch: words are hashed to cells, and a cell keeps the greatest impact of its words. A query
looks up its words' cells, weighs them and adds them up, for all documents of a block at once. That is never
below the true score, as other words can only raise a cell. Documents are then scored exactly from the highest
bound down, until no bound reaches the worst score of the best ones found so far.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from heapq import heappush, heapreplace
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.operators.ranking import top_n_per_group

#: Bytes of words to themselves in lower case, all others to a space: letters, digits and what is not ASCII.
TO_WORDS = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256))
#: Cells of a sketch, as a number of bits.
CELL_BITS = 11
#: Documents whose bounds are computed together.
BLOCK = 512
#: Most words of the queries that one pass over the documents looks for.
PASS_WORDS = 200_000
#: Groups of partial rankings that are merged first, so that no task gets those of every partition.
MERGES = 64


def words_of(text: str | None) -> list[bytes]:
    return (text or "").encode().translate(TO_WORDS).split()


@dataclass
class Statistics:
    """Documents with words, their words, and for each query word the documents that hold it."""

    documents: int
    words: int
    holding: dict[bytes, int]

    def weight(self, word: bytes) -> int:
        return math.floor(1000 * math.log((2 * self.documents + 2) / (2 * self.holding.get(word, 0) + 1)))

    def length_norm(self, n: np.ndarray) -> np.ndarray:
        return 100 - 25 + 25 * n * self.documents // max(1, self.words)


def impact(count, norm):
    return 1_000_000_000 * count // (1000 * count + 12 * norm)


def corpus_statistics(docs: DataFrame, wanted: set[bytes]) -> Statistics:
    """One pass over all texts; tasks send one row for each wanted word that they saw."""
    words = docs.sparkSession.sparkContext.broadcast(wanted)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        holding, documents, total = Counter(), 0, 0
        for batch in batches:
            for text in batch["text"]:
                found = words_of(text)
                documents += bool(found)
                total += len(found)
                holding.update(words.value.intersection(found))
        yield pd.DataFrame([(None, documents, total), *((w, n, 0) for w, n in holding.items())], columns=["word", "documents", "words"])

    rows = docs.select("text").mapInPandas(count, "word binary, documents long, words long").groupBy("word").agg(F.sum("documents"), F.sum("words")).collect()
    sums = {None if r[0] is None else bytes(r[0]): r[1:] for r in rows}
    documents, total = sums.pop(None, (0, 0))
    return Statistics(documents, total, {w: n for w, (n, _) in sums.items()})


class QueryBlock:
    """Queries as weighted words, and their words' cells as one matrix."""

    def __init__(self, queries: list[tuple[int, list[bytes]]], statistics: Statistics):
        self.ids = [i for i, _ in queries]
        self.statistics = statistics
        self.words = [[(w, n * statistics.weight(w)) for w, n in Counter(words).items()] for _, words in queries]
        self.known = {w for words in self.words for w, _ in words}
        cells = np.array([crc32(w) >> (32 - CELL_BITS) for words in self.words for w, _ in words], np.int64)
        owners = np.repeat(np.arange(len(queries)), [len(words) for words in self.words])
        self.cells, places = np.unique(cells, return_inverse=True)
        self.weights = np.zeros((len(self.cells), len(queries)))
        np.add.at(self.weights, (places, owners), [weight for words in self.words for _, weight in words])

    def sketches(self, texts: list[list[bytes]], norms: np.ndarray) -> np.ndarray:
        """Greatest impact in each cell that a query looks up, one row per text."""
        sizes = np.fromiter(map(len, texts), np.int64, len(texts))
        hashes = np.fromiter((crc32(w) for words in texts for w in words), np.int64, sizes.sum())
        keys, counts = np.unique(np.repeat(np.arange(len(texts)), sizes) << 32 | hashes, return_counts=True)
        rows = keys >> 32
        values = impact(counts, norms[rows])
        # Cells are the hashes' first bits, so the words of one cell stand together.
        cells = keys >> (32 - CELL_BITS)
        firsts = np.flatnonzero(np.diff(cells, prepend=-1))
        sketch = np.zeros((len(texts), 1 << CELL_BITS))
        if len(firsts):
            sketch[rows[firsts], cells[firsts] & ((1 << CELL_BITS) - 1)] = np.maximum.reduceat(values, firsts)
        return sketch[:, self.cells]

    def score(self, query: int, counts: dict[bytes, int], norm: int) -> int:
        return sum(weight * impact(counts[w], norm) for w, weight in self.words[query] if w in counts)


def _best_of_partition(queries: QueryBlock, k: int):
    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        best: list[list[tuple[int, int]]] = [[] for _ in queries.ids]  # heaps of (score, -doc_id)
        floors = np.ones(len(best))  # scores below these cannot enter
        for batch in batches:
            for at in range(0, len(batch), BLOCK):
                part = batch.iloc[at:at + BLOCK]
                ids, texts = part["doc_id"].tolist(), [words_of(t) for t in part["text"]]
                norms = queries.statistics.length_norm(np.fromiter(map(len, texts), np.int64, len(texts)))
                bounds, counts = queries.sketches(texts, norms) @ queries.weights, {}
                for query in np.flatnonzero((bounds >= floors).any(axis=0)):
                    own, heap = bounds[:, query], best[query]
                    hopeful = np.flatnonzero(own >= floors[query])
                    for doc in hopeful[np.argsort(-own[hopeful], kind="stable")].tolist():
                        if own[doc] < floors[query]:
                            break
                        if doc not in counts:
                            counts[doc] = Counter(filter(queries.known.__contains__, texts[doc]))
                        entry = (queries.score(query, counts[doc], int(norms[doc])), -ids[doc])
                        if entry[0] > 0 and len(heap) < k:
                            heappush(heap, entry)
                        elif entry[0] > 0 and entry > heap[0]:
                            heapreplace(heap, entry)
                        if len(heap) == k:
                            floors[query] = heap[0][0]
        yield pd.DataFrame([(queries.ids[q], -doc, score) for q, heap in enumerate(best) for score, doc in heap], columns=["item_id", "doc_id", "score"])

    return search


def _passes(items: DataFrame) -> Iterator[list[tuple[int, list[bytes]]]]:
    """(item_id, words) of all items, in lists of bounded size."""
    held, size = [], 0
    for row in items.toLocalIterator():
        held.append((row.item_id, words_of(row.text)))
        size += len(held[-1][1])
        if size >= PASS_WORDS:
            yield held
            held, size = [], 0
    if held:
        yield held


def rank_documents(docs: DataFrame, items: DataFrame, k: int = 20) -> DataFrame:
    """(item_id, rank, doc_id, score): the ``k`` documents with the highest score above 0 for each ``item_id``.

    ``docs`` has doc_id, a whole number, and text; ``items`` has item_id and text. Equal scores go to the smaller
    doc_id. An id that several rows have counts once, with its best score, on either side. Documents without an id count
    in the statistics but are not returned. NULL and empty texts match nothing, and long texts are read whole.
    Every ``PASS_WORDS`` words of the items take one more pass over ``docs``.
    """
    id_type, found = items.schema["item_id"].dataType.simpleString(), []
    for queries in _passes(items.select("item_id", "text").distinct()):
        statistics = corpus_statistics(docs, {w for _, words in queries for w in words})
        search = _best_of_partition(QueryBlock(queries, statistics), k)
        found.append(docs.where("doc_id is not null").select("doc_id", "text")
                     .mapInPandas(search, f"item_id {id_type}, doc_id long, score long"))
    if not found:
        found = [docs.sparkSession.createDataFrame([], f"item_id {id_type}, doc_id long, score long")]
    scores = reduce(DataFrame.unionByName, found).groupBy("item_id", "doc_id").agg(F.max("score").alias("score"))
    order = [F.desc("score"), F.asc("doc_id")]
    part = F.pmod(F.xxhash64("doc_id"), F.lit(MERGES)).alias("part")
    firsts = top_n_per_group(scores.select("*", part), ["item_id", "part"], order, k).drop("rank")
    return top_n_per_group(firsts, ["item_id"], order, k).select("item_id", "rank", "doc_id", "score")


def benchmark_matches(spark: SparkSession, root: str) -> DataFrame:
    """The 20 documents nearest to each benchmark item by their words."""
    return rank_documents(spark.read.parquet(f"{root}/documents.parquet"), spark.read.parquet(f"{root}/benchmark.parquet"))
