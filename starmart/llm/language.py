"""Language of a text, by n-gram filters that answer for all languages at once.

Each language has a Bloom filter of the n-grams that are usual in it. The filters have the same size and hash
functions and are stored bit-sliced: a row of the table holds one bit of every language. Looking up an n-gram
reads a few rows, and what all of them have in common are the languages that contain it. Over a text, the bits are
counted per language, less the hits that a filter as full as this one gives by chance.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.operators.ranking import top_n_per_group

WORD = re.compile(r"[^\W\d_]+")
LEARNING_FOLDS, LEFT_OUT = 3, 1
#: Characters of an n-gram; words are padded with a space on both sides.
SIZES = (2, 3, 4)
#: Odd factors of the hash functions.
FACTORS = tuple(np.uint64(f) for f in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9))
#: Characters looked up at the same time; longer texts are looked up in parts.
PART = 1 << 18


def is_held_out(doc_id: str = "doc_id") -> Column:
    """One document in three, chosen by its id, is never learned from; a row without an id neither."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % LEARNING_FOLDS == LEFT_OUT, F.lit(True))


def letters_only(text: str | None) -> str:
    """Lower-case words with single spaces around them; empty without a letter."""
    text = text or ""
    return f" {' '.join(WORD.findall(text.lower()))} " if any(map(str.isalpha, text)) else ""


def ngrams(letters: str) -> np.ndarray:
    """A 64-bit number for every n-gram; an n-gram of a text that is cut into parts belongs to one of them."""
    codes = np.frombuffer(letters.encode("utf-32-le"), np.uint32).astype(np.uint64)
    found = []
    for size in SIZES:
        grams = np.full(max(0, len(codes) - size + 1), size, np.uint64)
        for i in range(size):
            grams = (grams ^ codes[i:i + len(grams)]) * FACTORS[0]
            grams ^= grams >> np.uint64(32)
        found.append(grams)
    return np.concatenate(found)


@dataclass
class LanguageFilters:
    """Bit-sliced filters: row i of ``table`` holds bit i of every language, eight languages to a byte."""

    languages: list[str]
    table: np.ndarray

    @classmethod
    def build(cls, grams: dict[str, np.ndarray], bits_per_gram: int = 12) -> LanguageFilters:
        languages = sorted(grams)
        most = max(map(len, grams.values()), default=0)
        filters = cls(languages, np.zeros((1 << int(np.ceil(np.log2(max(64, most * bits_per_gram)))), -(-len(languages) // 8)), np.uint8))
        for number, language in enumerate(languages):
            for rows in filters.rows_of(grams[language].view(np.uint64)):
                filters.table[rows, number // 8] |= np.uint8(1 << number % 8)
        return filters

    def rows_of(self, grams: np.ndarray) -> list[np.ndarray]:
        shift = np.uint64(64 - int(np.log2(len(self.table))))
        return [(grams * factor) >> shift for factor in FACTORS]

    @cached_property
    def by_chance(self) -> np.ndarray:
        """For each language, the share of foreign n-grams that its filter seems to contain."""
        return np.unpackbits(self.table, axis=1, bitorder="little", count=len(self.languages)).mean(axis=0) ** len(FACTORS)

    def hits(self, grams: np.ndarray) -> np.ndarray:
        """Number of ``grams`` that each filter seems to contain."""
        first, *others = self.rows_of(grams)
        common = self.table[first]
        for rows in others:
            common &= self.table[rows]
        bits = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").astype(np.int64)
        counts = [np.bincount(column, minlength=256) @ bits for column in common.T]
        return np.concatenate(counts)[:len(self.languages)]

    def shares(self, text: str | None) -> np.ndarray | None:
        """Share of the text's n-grams that each language contains, corrected for chance; None without a letter."""
        letters = letters_only(text)
        if not letters:
            return None
        hits, n = np.zeros(len(self.languages)), 0
        for at in range(0, len(letters), PART):
            grams = ngrams(letters[at:at + PART + max(SIZES) - 1])
            hits += self.hits(grams)
            n += len(grams)
        chance = self.by_chance
        return np.clip((hits / n - chance) / np.maximum(1 - chance, 1e-9), 0, 1)


def fit_languages(docs: DataFrame, sample_rows: int = 2000, grams_per_language: int = 20_000, least_share: float = 0.01) -> LanguageFilters:
    """Learn from up to ``sample_rows`` different texts of each ``lang`` in ``docs``, the same ones in each run.

    An n-gram is usual in a language if at least ``least_share`` of its sampled texts have it, and two of them if there are as many. At
    most ``grams_per_language``, the most usual ones, reach the driver.
    """
    known = docs.where(F.col("lang").isNotNull() & F.col("text").isNotNull()).select("lang", "text", F.xxhash64("text").alias("key"))
    # Only hashes are ranked, first in parts, so that neither texts nor a frequent language end up in one task.
    keys = known.select("lang", "key", F.pmod("key", F.lit(64)).alias("part")).distinct()
    firsts = top_n_per_group(keys, ["lang", "part"], [F.asc("key")], sample_rows).drop("rank", "part")
    chosen = top_n_per_group(firsts, ["lang"], [F.asc("key")], sample_rows).drop("rank")
    sample = known.join(F.broadcast(chosen), ["lang", "key"])

    def distinct(texts: pd.Series) -> pd.Series:
        return pd.Series([np.unique(ngrams(letters_only(t))).view(np.int64) for t in texts])

    grams = sample.select("lang", F.pandas_udf(distinct, "array<long>")("text").alias("grams")).transform(lambda df: df.checkpoint())
    sizes = grams.groupBy("lang").agg(F.count(F.lit(1)).alias("texts"))
    usual = (grams.select("lang", F.explode("grams").alias("gram")).groupBy("lang", "gram").agg(F.count(F.lit(1)).alias("n"))
             .join(sizes, "lang").where((F.col("n") >= F.least(F.lit(2), "texts")) & (F.col("n") >= least_share * F.col("texts"))))
    rows = top_n_per_group(usual, ["lang"], [F.desc("n"), F.asc("gram")], grams_per_language).select("lang", "gram").toPandas()
    return LanguageFilters.build({lang: part["gram"].to_numpy(np.int64) for lang, part in rows.groupby("lang")})


def detect_language(docs: DataFrame, labelled: DataFrame, **options) -> DataFrame:
    """(doc_id, language, score, shares) for every row of ``docs``, which has doc_id and text.

    ``labelled`` has text and lang; ``options`` are those of ``fit_languages``. ``score`` is the part that the best language has in all
    languages' shares, from 0 to 1; of equal shares, the first language by name wins. ``shares`` maps each language to its share of the text's
    n-grams. The language is ``und`` and the score 0 for texts that are NULL or have no letter, and for all if there
    was nothing to learn from. Repeated rows each give a row; long texts are read whole.
    """
    filters = docs.sparkSession.sparkContext.broadcast(fit_languages(labelled, **options))

    def detect(texts: pd.Series) -> pd.DataFrame:
        languages, found = filters.value.languages, []
        for text in texts:
            shares = filters.value.shares(text) if languages else None
            if shares is None:
                found.append(("und", 0.0, {}))
            else:
                best = int(shares.argmax())
                found.append((languages[best], float(shares[best] / max(shares.sum(), 1e-9)), dict(zip(languages, shares.tolist()))))
        return pd.DataFrame(found, columns=["language", "score", "shares"])

    detected = F.pandas_udf(detect, "language string, score double, shares map<string,double>")("text")
    return docs.select("doc_id", detected.alias("d")).select("doc_id", "d.*")


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Language of every document, learned from two thirds of the labelled ones."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text", "lang")
    return (detect_language(docs, docs.where(~is_held_out()))
            .select("doc_id", is_held_out().alias("held_out"), F.col("language").alias("lang_pred"), "score"))
