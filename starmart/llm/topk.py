"""Exact top-k search by term-at-a-time accumulation.

A vector is a sparse row of integer weights, one per term (its dimension).
Queries and candidates are dealt into blocks, and every query block meets every
candidate block once, in a task of its own. There, each term's postings are
scattered, times the queries' weights, into a dense array of scores; a
partition selection keeps the best of the block, and a last ranking merges the
blocks. Both blocks are bounded, so memory is too, whatever the number of rows.
Query blocks are large, because candidates are sent once to each of them; their
scores are computed for a few hundred queries at a time.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.operators.ranking import top_n_per_group
from starmart.session import ensure_checkpoint_dir

#: Queries whose scores are held at the same time.
SCORED_QUERIES = 512
RESULT = "query_id long, vec_id long, score long"


def integer_weights(vectors: DataFrame, scale: int = 256) -> DataFrame:
    """(vec_id, weights): floor(scale * x) of every component x.

    Rows whose id or vector is NULL, or whose vector holds a NULL or non-finite
    component, are left out. An id counts once: of several vectors under one id,
    the smallest in array order.
    """
    unusable = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return (vectors.where(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull() & ~unusable)
            .select(F.col("vec_id").cast("long"),
                    F.transform("embedding", lambda x: F.floor(F.lit(float(scale)) * x.cast("double"))).alias("weights"))
            .groupBy("vec_id").agg(F.min("weights").alias("weights")))


def _postings(table: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, term and weight of every non-zero weight, ordered by term."""
    lists = table["weights"].combine_chunks()
    sizes = np.diff(lists.offsets.to_numpy())
    weights = lists.flatten().to_numpy()
    rows = np.repeat(np.arange(len(sizes)), sizes)
    terms = np.arange(len(weights)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    order = np.argsort(terms, kind="stable")
    order = order[weights[order] != 0]
    return rows[order], terms[order], weights[order]


def block_scores(queries: pa.Table, candidates: pa.Table) -> np.ndarray:
    """Inner products of all queries with all candidates of two blocks, one term after another."""
    scores = np.zeros((queries.num_rows, candidates.num_rows), np.int64)
    q_rows, q_terms, q_weights = _postings(queries)
    c_rows, c_terms, c_weights = _postings(candidates)
    for term in np.intersect1d(q_terms, c_terms):
        q = slice(*np.searchsorted(q_terms, [term, term + 1]))
        c = slice(*np.searchsorted(c_terms, [term, term + 1]))
        scores[np.ix_(q_rows[q], c_rows[c])] += np.multiply.outer(q_weights[q], c_weights[c])
    return scores


def _best_of_blocks(k: int):
    def best(queries: pa.Table, candidates: pa.Table) -> pa.Table:
        out = [[], [], []]
        ids = candidates["vec_id"].to_numpy()
        for at in range(0, queries.num_rows if candidates.num_rows else 0, SCORED_QUERIES):
            part = queries.slice(at, SCORED_QUERIES)
            for query_id, row in zip(part["vec_id"].to_numpy(), block_scores(part, candidates)):
                keep = np.flatnonzero(ids != query_id)
                if len(keep) > k:
                    least = np.partition(row[keep], len(keep) - k)[len(keep) - k]
                    keep = keep[row[keep] >= least]
                keep = keep[np.lexsort((ids[keep], -row[keep]))[:k]]
                for column, values in zip(out, (np.full(len(keep), query_id), ids[keep], row[keep])):
                    column.append(values)
        columns = [pa.array(np.concatenate(c) if c else np.zeros(0, np.int64), pa.int64()) for c in out]
        return pa.table(columns, names=["query_id", "vec_id", "score"])

    return best


def top_k(queries: DataFrame, candidates: DataFrame, k: int, query_rows: int = 8192,
          candidate_rows: int = 8192) -> DataFrame:
    """(query_id, rank, vec_id, score): the k candidates with the largest inner product for each query.

    Both inputs have vec_id and weights. A query is no candidate of its own.
    Ties go to the smaller vec_id. A query with fewer than k candidates gets all of them.
    """
    ensure_checkpoint_dir(queries.sparkSession)
    queries, candidates = (x.select("vec_id", "weights").checkpoint() for x in (queries, candidates))
    q_blocks, c_blocks = (max(1, -(-x.count() // n)) for x, n in ((queries, query_rows), (candidates, candidate_rows)))

    def dealt(rows: DataFrame, own: str, own_blocks: int, other: str, other_blocks: int) -> DataFrame:
        return (rows.withColumn(own, F.pmod(F.xxhash64("vec_id"), F.lit(own_blocks)).cast("int"))
                .withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(other_blocks - 1)))).groupBy("q", "c"))

    found = (dealt(queries, "q", q_blocks, "c", c_blocks)
             .cogroup(dealt(candidates, "c", c_blocks, "q", q_blocks)).applyInArrow(_best_of_blocks(k), RESULT))
    return (top_n_per_group(found, ["query_id"], [F.desc("score"), F.asc("vec_id")], k)
            .select("query_id", "rank", "vec_id", "score"))


def nearest_embeddings(spark: SparkSession, root: str, k: int = 5, every: int = 50) -> DataFrame:
    """The k best matches, among all embeddings, of each one whose id is divisible by ``every``."""
    weights = integer_weights(spark.read.parquet(f"{root}/embeddings.parquet"))
    return top_k(weights.where(F.col("vec_id") % every == 0), weights, k)
