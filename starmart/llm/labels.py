"""Training rows for the document classifiers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FOLDS = 5


def is_held_out(doc_id: str = "doc_id") -> Column:
    """One document in five, chosen by its id, is never learned from; a row without an id neither."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % FOLDS == 0, F.lit(True))


def training_sample(docs: DataFrame, labels: DataFrame, label: str, rows: int) -> DataFrame:
    """(text, label) of up to ``rows`` labelled documents that are not held out, the same ones in each run.

    Labels other than 0 and 1 are left out. Rows are taken in the order of a hash of the id.
    """
    marks = (labels.where(F.col(label).isin(0, 1) & ~is_held_out()).select("doc_id", F.col(label).cast("int").alias("label"))
             .orderBy(F.xxhash64("doc_id"), "doc_id", "label").limit(rows))
    return docs.select("doc_id", "text").join(F.broadcast(marks), "doc_id").select("text", "label")
