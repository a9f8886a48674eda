"""Credentials in texts, told apart by who else has them.

Patterns find candidates; only hashes of their values leave the task. Over the
whole corpus, each hash is counted by distinct owners and distinct
repositories. A value that many of them share is a copied example; one that
stays with its owner looks live.

Besides the values that the patterns find by their shape alone, long random
tokens (``key``) are candidates too. So many harmless strings look like that
that only those which stay with their owner are reported.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.session import ensure_checkpoint_dir, stored

#: Kind, pattern, group that holds the value, least length of the value. Letters mean ASCII ones only.
PATTERNS = (
    ("assign", re.compile(r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                          re.ASCII), 2, 12),
    ("access", re.compile(r"AKIA[A-Z0-9]+"), 0, 18),
    ("hex", re.compile(r"[0-9a-f]+"), 0, 16),
)
BASE_KINDS = tuple(kind for kind, *_ in PATTERNS)
#: Long tokens with a digit, a capital and a small letter.
RANDOM_TOKEN = re.compile(r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{24,}(?![A-Za-z0-9+/_-])")
KINDS = (*BASE_KINDS, "key")
FOUND = "array<struct<start:int,kind_no:int,end:int,value:string>>"


def find_candidates(text: str | None) -> list[tuple[int, int, int, str]]:
    """(start, number of the kind, end, value) of each candidate, by start and kind; offsets in code points."""
    text, found = text or "", []
    for no, (_, pattern, group, least) in enumerate(PATTERNS):
        found += [(m.start(), no, m.end(), m[group]) for m in pattern.finditer(text) if len(m[group]) >= least]
    taken = [(start, end) for start, _, end, _ in found]
    for m in RANDOM_TOKEN.finditer(text):
        value = m[0]
        if (any(c.isdigit() for c in value) and value.lower() != value != value.upper()
                and not any(start < m.end() and m.start() < end for start, end in taken)):
            found.append((m.start(), len(PATTERNS), m.end(), value))
    return sorted(found)


def _candidates(texts: pd.Series) -> pd.Series:
    return pd.Series([[{"start": start, "kind_no": no, "end": end, "value": hashlib.sha256(value.encode()).hexdigest()}
                       for start, no, end, value in find_candidates(text)] for text in texts])


def classify_secrets(docs: DataFrame, owner: str = "source", repository: str = "doc_id", max_owners: int = 1,
                     max_repositories: int = 3) -> DataFrame:
    """(row_id, doc_id, text_hash, spans) for every row of ``docs``, which has doc_id, text and the two named columns.

    ``spans`` holds kind, start, end (exclusive, in code points), value (a hash), owners, repositories and
    live, by start and kind. A value of a single owner is ``live`` however often it is repeated; one that several or
    no known owners have is so if at most ``max_owners`` and ``max_repositories`` have it. A NULL owner or repository
    adds none. ``key`` spans appear only if live. NULL and empty texts have no spans, and
    repeated rows each give a row.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    found = (docs.select(F.monotonically_increasing_id().alias("row_id"), F.col("doc_id"), F.xxhash64("text").alias("text_hash"),
                         F.col(owner).alias("owner"), F.col(repository).alias("repository"),
                         F.pandas_udf(_candidates, FOUND)("text").alias("found")).checkpoint())
    single = found.select("row_id", "owner", "repository", F.explode("found").alias("c"))
    shared = (single.groupBy(F.col("c.value").alias("value"))
              .agg(F.countDistinct("owner").alias("owners"), F.countDistinct("repository").alias("repositories"))
              .transform(stored))
    live = (F.col("owners") == 1) | ((F.col("owners") <= max_owners) & (F.col("repositories") <= max_repositories))
    kind = F.element_at(F.array(*map(F.lit, KINDS)), F.col("c.kind_no") + 1)
    judged = (single.select("row_id", "c", F.col("c.value").alias("value")).join(shared, "value")
              .where(live | (F.col("c.kind_no") < len(BASE_KINDS)))
              .groupBy("row_id").agg(F.array_sort(F.collect_list(F.struct(
                  F.col("c.start").alias("start"), F.col("c.kind_no").alias("kind_no"), F.col("c.end").alias("end"),
                  kind.alias("kind"), "value", "owners", "repositories", live.alias("live")))).alias("spans")))
    return (found.join(judged, "row_id", "left")
            .select("row_id", "doc_id", "text_hash", F.coalesce("spans", F.expr("array()")).alias("spans")))


def _joined(spans: Column) -> Column:
    return F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])))


def _redacted(texts: pd.Series, spans: pd.Series) -> pd.Series:
    def redact(text: str, cuts: Iterator[dict]) -> str:
        parts, at = [], 0
        for start, end in sorted((c["start"], c["end"]) for c in cuts):
            if start >= at:
                parts += [text[at:start], "[secret]"]
            at = max(at, end)
        return "".join([*parts, text[at:]])

    return pd.Series([text if cuts is None else redact(text, cuts) for text, cuts in zip(texts, spans)])


def redact_secrets(docs: DataFrame, **options) -> DataFrame:
    """``docs`` with each live secret replaced by ``[secret]``, and n_chars, if there, counted anew for changed texts.

    Copied examples stay as they are, and every row stays. ``options`` are those of ``classify_secrets``.
    """
    live = (classify_secrets(docs, **options)
            .select("doc_id", "text_hash", F.filter("spans", lambda s: s["live"]).alias("cuts"))
            .where(F.size("cuts") > 0).select(F.col("doc_id").alias("id"), "text_hash", "cuts")
            .dropDuplicates(["id", "text_hash"]))
    keyed = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"))
    same = keyed["doc.doc_id"].eqNullSafe(live["id"]) & (F.xxhash64(keyed["doc.text"]) == live["text_hash"])
    joined = keyed.join(live, same, "left").select("doc", "cuts")
    text = F.when(F.col("cuts").isNull(), F.col("doc.text")).otherwise(F.col("clean"))
    new = {"text": text, "n_chars": F.when(F.col("cuts").isNull(), F.col("doc.n_chars")).otherwise(F.length("clean"))
           if "n_chars" in docs.columns else None}
    cut = F.when(F.col("cuts").isNotNull(), F.col("doc.text"))
    return (joined.withColumn("clean", F.pandas_udf(_redacted, "string")(cut, F.col("cuts")))
            .select(*[(new[c] if c in new else F.col(f"doc.`{c}`")).alias(c) for c in docs.columns]))


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Secrets of every document; the source counts as owner and the document as repository."""
    spans = F.col("spans")
    base = F.filter(spans, lambda s: s["kind_no"] < len(BASE_KINDS))

    def count_of(kind: str) -> Column:
        return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return (classify_secrets(spark.read.parquet(f"{root}/documents.parquet"))
            .select("doc_id", *map(count_of, BASE_KINDS), F.sha2(_joined(base), 256).alias("base_sha256"), _joined(spans).alias("spans"),
                    F.size(F.filter(spans, lambda s: s["live"])).cast("long").alias("n_live")))
