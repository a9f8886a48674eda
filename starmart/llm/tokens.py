"""Token counts of whole texts.

Texts are encoded inside Arrow functions and only lengths come back. Every
text is cut at white space, where the tokenizer's own splitting into words also
ends, so the parts' counts add up to the count of the whole and no text is too
long for a batch. Words repeat a lot: each distinct one is encoded once, in
batches that hold about the same number of bytes, and its length is remembered.
"""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator
from functools import cache

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

#: Characters that are white space to every tokenizer; words may still hold rarer kinds.
TO_SPACE = str.maketrans("\t\n\r", "   ")
#: Lengths remembered in one Python worker before it starts afresh.
REMEMBERED_WORDS = 1_000_000


@cache
def load_tokenizer(path: str) -> Tokenizer:
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark already runs one task per core
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def even_batches(words: Iterable[str], batch_bytes: int) -> Iterator[list[str]]:
    """``words`` in lists of about ``batch_bytes`` characters each."""
    batch, held = [], 0
    for word in words:
        batch.append(word)
        held += len(word)
        if held >= batch_bytes:
            yield batch
            batch, held = [], 0
    if batch:
        yield batch


def count_tokens(text: str, tokenizer: Tokenizer, lengths: dict[str, int], batch_bytes: int) -> int:
    """Tokens of ``text``; ``lengths`` remembers the tokens of each word between calls."""
    words = text.translate(TO_SPACE).split(" ")
    for batch in even_batches(set(words).difference(lengths), batch_bytes):
        lengths.update(zip(batch, map(len, tokenizer.encode_batch_fast(batch, add_special_tokens=False))))
    return sum(map(lengths.__getitem__, words))


def token_counts(docs: DataFrame, tokenizer_path: str, limit: int = 2048, batch_bytes: int = 1 << 13) -> DataFrame:
    """(doc_id, n_bytes, n_tokens, over_limit) for every row of ``docs``, which has doc_id and text.

    The tokenizer file must be readable under ``tokenizer_path`` on every
    executor, and must split words at white space. No begin, end or padding
    tokens are counted. NULL counts as an empty text and has no tokens.
    Repeated rows each give a row.
    """

    @F.pandas_udf("long")
    def counted(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        tokenizer, lengths = load_tokenizer(tokenizer_path), {}
        for texts in batches:
            counts = []
            for text in texts:
                if len(lengths) > REMEMBERED_WORDS:
                    lengths.clear()
                counts.append(count_tokens(text, tokenizer, lengths, batch_bytes))
            yield pd.Series(counts, dtype="int64")

    text = F.coalesce("text", F.lit(""))
    return (docs.select("doc_id", F.octet_length(text).cast("long").alias("n_bytes"), counted(text).alias("n_tokens"))
            .withColumn("over_limit", F.col("n_tokens") > limit))


def document_token_counts(spark: SparkSession, root: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokens of every document; ``tokenizer_dir`` defaults to the folder that TOKENIZER_DIR names."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return token_counts(spark.read.parquet(f"{root}/documents.parquet"), f"{folder}/word_bpe_49k.json")
