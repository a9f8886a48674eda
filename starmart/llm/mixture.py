"""A training mix with given shares of sources, languages and topics.

Documents are summed up to cells of one source, language and topic. Iterative
proportional fitting scales the cells' token weights until the sums over each
of the three match their targets. A cell's fitted tokens over its actual ones is
the rate at which its documents are drawn. Rates are scaled to the wanted amount
of tokens. A cell too small for its part of that amount is taken whole, and the
other cells make up for it in proportion, so a rare cell never limits the sample.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.session import ensure_checkpoint_dir

MARGINS = ("source", "lang", "topic")
#: (topic, pattern): the first pattern that a text contains names its topic.
TOPICS = (("contact", r"[A-Za-z0-9]@[A-Za-z0-9]"), ("licensing", r"[Ll]icensed? |[Cc]opyright"), ("listing", r" \| "),
          ("figures", r"[0-9]{3}"))
#: Most cells whose rates are sent to every task.
BROADCAST_CELLS = 1_000_000


def topic_of(text: str, topics: Sequence[tuple[str, str]] = TOPICS) -> Column:
    """Topic by the first pattern found, ``prose`` without any."""
    return F.coalesce(*[F.when(F.col(text).rlike(pattern), topic) for topic, pattern in topics], F.lit("prose"))


def tempered_targets(cells: DataFrame, exponent: float = 0.7) -> DataFrame:
    """(margin, value, target): each value's share of tokens, flattened by ``exponent`` so that small ones gain."""
    sums = cells.select("tokens", F.explode(F.array(*[F.struct(F.lit(m).alias("margin"), F.col(m).alias("value")) for m in MARGINS]))
                        .alias("m")).groupBy("m.margin", "m.value").agg(F.sum("tokens").alias("tokens"))
    flat = F.pow("tokens", F.lit(exponent))
    return sums.select("margin", "value", (flat / F.sum(flat).over(Window.partitionBy("margin"))).alias("target"))


def fit_weights(cells: DataFrame, targets: DataFrame, tolerance: float = 1e-4) -> DataFrame:
    """``cells`` (source, lang, topic, tokens) with ``weight``, whose sums over each margin match ``targets``.

    A value without a target counts as target 0, and targets of values without tokens are spread over the rest.
    Fitting ends when no sum is off by more than ``tolerance`` of all tokens. Targets that contradict each other
    on these cells cannot be met: fitting then ends as soon as a sweep no longer brings the sums nearer.
    """
    ensure_checkpoint_dir(cells.sparkSession)
    for m in MARGINS:
        own = targets.where(F.col("margin") == m).select(F.col("value").alias("v"), F.col("target").alias("t"))
        present = cells.select(F.col(m).alias("v")).distinct().join(own, "v")
        total = present.agg(F.sum("t")).first()[0] or None  # one number, so no task has to hold all values
        scaled = present.select("v", (F.col("t") / F.lit(total).cast("double")).alias(f"{m}_target"))
        cells = cells.join(scaled, cells[m] == scaled["v"], "left").drop("v").fillna(0.0, [f"{m}_target"])
    tokens = cells.agg(F.sum("tokens")).first()[0] or None
    fitted = cells.withColumn("weight", F.col("tokens") / F.lit(tokens).cast("double")).checkpoint()
    gap, before = 1.0, float("inf")
    while gap > tolerance and gap < 0.99 * before:
        before, step = gap, fitted.withColumn("gap", F.lit(0.0))
        for m in MARGINS:
            total = F.sum("weight").over(Window.partitionBy(m))
            step = (step.withColumn("total", total)
                    .withColumn("gap", F.greatest("gap", F.abs(F.col("total") - F.col(f"{m}_target"))))
                    .withColumn("weight", F.when(F.col("total") > 0, F.col("weight") * F.col(f"{m}_target") / F.col("total"))
                                .otherwise(0.0)))
        fitted = step.drop("total").checkpoint()
        gap = fitted.agg(F.max("gap")).first()[0] or 0.0
        fitted = fitted.drop("gap")
    return fitted.select(*MARGINS, "tokens", "weight")


def keep_probabilities(fitted: DataFrame, wanted: float) -> DataFrame:
    """``fitted`` with ``keep_probability``, by which ``wanted`` tokens are drawn in proportion to ``weight``.

    Cells that have less than their part are kept whole. Cells of weight 0 are left out, also where the others
    together have less than the wanted amount.
    """
    scale, whole = 0.0, -1
    while True:  # each step finds further whole cells or ends
        full = F.col("weight") * scale >= F.col("tokens")
        now = fitted.where("weight > 0").agg(F.count_if(full).alias("whole"), F.sum(F.when(full, F.col("tokens"))).alias("tokens"),
                                             F.sum(F.when(~full, F.col("weight"))).alias("weight")).first()
        if now.whole == whole or not now.weight:
            break
        whole, scale = now.whole, max(scale, (wanted - (now.tokens or 0.0)) / now.weight)
    return fitted.withColumn("keep_probability", F.least(F.lit(1.0), F.col("weight") * scale / F.col("tokens")))


def sample_mix(docs: DataFrame, targets: DataFrame | None = None, topics: Sequence[tuple[str, str]] = TOPICS,
               seed: int = 0, share: float = 0.25, least_tokens: int = 0) -> DataFrame:
    """The drawn rows of ``docs`` with all their columns and ``keep_probability``.

    ``docs`` has doc_id, text, source and lang; ``targets`` (margin, value, target) defaults to
    ``tempered_targets``. About ``share`` of all tokens is drawn, or ``least_tokens`` if that is more: of very few documents, none
    might be drawn. The smaller the sample, the fewer cells are too small for their part and the nearer the mix comes to
    the targets. A column ``keep_probability`` of ``docs`` is replaced. Tokens
    are words between spaces, one at least for each row, so empty texts can be drawn too. A NULL source or language
    counts as the value ``unknown``. The draw depends on the id, the text and ``seed``: repeated rows are drawn
    together, and a rerun draws the same ones.
    """
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"))
    text = F.coalesce("doc.text", F.lit(""))
    rows = rows.select("doc", F.coalesce("doc.source", F.lit("unknown")).alias("source"),
                       F.coalesce("doc.lang", F.lit("unknown")).alias("lang"), topic_of("doc.text", topics).alias("topic"))
    tokens = F.length(text) - F.length(F.replace(text, F.lit(" "), F.lit(""))) + 1
    cells = rows.groupBy(*MARGINS).agg(F.sum(tokens).cast("double").alias("tokens")).checkpoint()
    fitted = fit_weights(cells, tempered_targets(cells) if targets is None else targets)
    wanted = max(share * (cells.agg(F.sum("tokens")).first()[0] or 0.0), least_tokens)
    kept = keep_probabilities(fitted, wanted).select(*MARGINS, "keep_probability")
    if cells.count() <= BROADCAST_CELLS:  # then a source with very many rows stays spread over the tasks
        kept = F.broadcast(kept)
    draw = F.pmod(F.xxhash64("doc.doc_id", "doc.text", F.lit(seed)), F.lit(1 << 53)) / float(1 << 53)
    return (rows.join(kept, list(MARGINS)).where(draw < F.col("keep_probability"))
            .select(*[F.col(f"doc.`{c}`").alias(c) for c in docs.columns if c != "keep_probability"], "keep_probability"))


def document_mix(spark: SparkSession, root: str) -> DataFrame:
    """The documents drawn for a mix in which small sources, languages and topics gain weight."""
    return (sample_mix(spark.read.parquet(f"{root}/documents.parquet"))
            .select("doc_id", "source", "lang", topic_of("text").alias("topic"), "keep_probability"))
