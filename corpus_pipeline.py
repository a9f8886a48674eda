"""From raw documents to a training mix: filter, deduplicate, decontaminate, redact, sample.

Each stage takes the documents that the one before kept and returns them with
the same columns; the last adds the probability with which a document was drawn.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.contamination import drop_contaminated
from starmart.llm.mixture import sample_mix
from starmart.llm.quality import score_quality
from starmart.llm.secrets import redact_secrets
from starmart.llm.simhash import drop_near_duplicates
from starmart.session import ensure_checkpoint_dir


def keep_good_text(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents whose nearest labelled documents are mostly poor text. NULL and empty texts get the labels' mean."""
    score = "quality_score"
    while score in docs.columns:
        score += "_"
    scored = score_quality(docs, spark.read.parquet(f"{root}/labels.parquet"), spark.read.parquet(f"{root}/documents.parquet"), output=score)
    return scored.where(F.col(score) >= 0.3).drop(score)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each group of near duplicates: the smallest id, or a repeated row once. Texts without words are one group."""
    return drop_near_duplicates(docs, shingle_words=4, radius=4)


def keep_unseen_by_benchmarks(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that contain a benchmark item, which NULL and empty texts never do."""
    return drop_contaminated(docs, spark.read.parquet(f"{root}/benchmark.parquet"))


def redact(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Replace credentials that look live in the texts; every document stays."""
    return redact_secrets(docs)


def mix(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Draw the documents of the training mix; a NULL source or language is a value of its own."""
    return sample_mix(docs)


STAGES = [
    ("quality", keep_good_text),
    ("near duplicates", keep_one_of_each_group),
    ("benchmark decontamination", keep_unseen_by_benchmarks),
    ("secrets", redact),
    ("mixture", mix),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents under ``root``, each written to the shared folder and read again."""
    folder = f"{ensure_checkpoint_dir(spark)}/corpus-{uuid.uuid4().hex}"
    docs = spark.read.parquet(f"{root}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, root).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
