"""Passages that several documents share, by a sparse suffix array.

Only the suffixes at minimisers are kept: of every ``span // 2`` neighbouring
word positions, the one whose next five words have the smallest hash. The
choice depends on the text alone, so any shared passage of ``span`` words has a
kept suffix in the same place in each document, with at least half of the
passage behind it (its key).

Keys that only one document has are dropped. Where kept suffixes that follow
each other in a document are all shared, the passage covers them, and only its
first and last suffix are left to extend. Suffixes of the same key are sorted by
the words behind them for the right end of a passage, and by the words before
them, read backwards, for its left end. The longest match of a suffix is then
with the nearest one of another document on either side.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.session import ensure_checkpoint_dir

MARKS = "array<struct<seq:int,pos:int,key:long>>"
ORDER_WORDS = 5
MIX = np.uint64(0x9E3779B97F4A7C15)
SORT = ["side", "key", "words", "doc", "pos"]
LEFT, RIGHT = 0, 1


def word_hashes(text: str | None) -> np.ndarray:
    words = (text or "").encode().split()
    return np.fromiter(map(crc32, words), np.uint32, len(words))


def _run_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """A 64-bit hash of the ``size`` words that begin at each position."""
    n = len(words) - size + 1
    out = np.zeros(n, np.uint64)
    for i in range(size):
        out = (out ^ words[i:i + n]) * MIX
        out ^= out >> np.uint64(29)
    return out


def kept_suffixes(text: str | None, span: int) -> list[dict]:
    """Position and key of the suffix at each minimiser of ``text``."""
    words, window = word_hashes(text), span // 2
    if len(words) < span:
        return []
    order = _run_hashes(words, ORDER_WORDS)[:len(words) - span + window]
    at = np.lib.stride_tricks.sliding_window_view(order, window).argmin(axis=1) + np.arange(len(words) - span + 1)
    at = np.unique(at)
    keys = _run_hashes(words, span - window + 1)[at].view(np.int64)
    return [{"seq": i, "pos": p, "key": k} for i, (p, k) in enumerate(zip(at.tolist(), keys.tolist()))]


def _contexts(span: int):
    """The words behind or (reversed) before each asked position, as bytes that sort like the words' hashes."""
    def cut(texts: pd.Series, positions: pd.Series) -> pd.Series:
        out = []
        for text, asked in zip(texts, positions):
            words, found = word_hashes(text).astype(">u4"), []
            for m in asked:
                at = m["pos"]
                around = words[max(0, at - span):at][::-1] if m["side"] == LEFT else words[at:at + span]
                found.append({"side": m["side"], "key": m["key"], "words": around.tobytes(), "pos": at})
            out.append(found)
        return pd.Series(out)

    return F.pandas_udf(cut, "array<struct<side:int,key:long,words:binary,pos:int>>")


def common_words(a: bytes, b: bytes) -> int:
    """Number of equal leading words of two contexts."""
    n = min(len(a), len(b))
    if a[:n] == b[:n]:
        return n // 4
    return int(np.argmax(np.frombuffer(a[:n], np.uint32) != np.frombuffer(b[:n], np.uint32)))


def _match(a: tuple | None, b: tuple | None) -> int:
    """Common words of two rows (side, key, words, doc); none if side or key differ."""
    return common_words(a[2], b[2]) if a and b and a[:2] == b[:2] else 0


def _other(rows: list[tuple], doc: int) -> tuple | None:
    """The first of ``rows`` that is not of ``doc``."""
    return next((row for row in rows if row[3] != doc), None)


def _compare_sorted(before: dict[int, list[tuple]], behind: dict[int, list[tuple]]):
    """Longest match of each sorted row with another document.

    Rows between two others share at least what those share, so a match passes on through a document's own rows as
    the least match on the way. ``before`` and ``behind`` hold the nearest rows, of two documents, around each partition.
    """
    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        run, last, part = [], None, None  # run: rows of one document that wait for the next row of another one

        def finished(down: int) -> Iterator[tuple]:
            for side, doc, pos, up, joint in reversed(run):
                yield side, doc, pos, max(up, down)
                down = min(down, joint)
            run.clear()

        for batch in batches:
            found = []
            for part, side, key, words, doc, pos in zip(*(batch[c] for c in ("part", *SORT))):
                row = (side, key, words, doc)
                joint = _match(last, row)
                if last is None:
                    up = _match(_other(before[part], doc), row)
                elif last[3] != doc or not joint:
                    found += finished(joint)
                    up = joint
                else:
                    up = min(run[-1][3], joint)
                run.append((side, doc, pos, up, joint))
                last = row
            yield pd.DataFrame(found, columns=["side", "doc", "pos", "n"])
        if run:
            yield pd.DataFrame(finished(_match(last, _other(behind[part], last[3]))), columns=["side", "doc", "pos", "n"])

    return compare


def _around(parts: list[int], edges: dict[int, list[tuple]]) -> dict[int, list[tuple]]:
    """For each partition, the nearest rows of two documents in the ones that come earlier in ``parts``."""
    nearest, out = [], {}
    for part in parts:
        out[part] = nearest
        rows = edges[part] + nearest
        nearest = [rows[0], *filter(None, [_other(rows, rows[0][3])])]
    return out


def _extended(suffixes: DataFrame) -> DataFrame:
    """(side, doc, pos, n) of each suffix, with one sort over all of them that also splits hot keys."""
    ordered = (suffixes.repartitionByRange(*SORT).sortWithinPartitions(*SORT)
               .withColumn("part", F.spark_partition_id()).checkpoint())
    # Two rows at each end of a partition: the outermost one, and the next one with its key from another document.
    row = F.struct(*SORT)
    ends = ordered.groupBy("part").agg(F.min(row).alias("first"), F.max(row).alias("last"))

    def next_to(end: str):
        return F.when((F.col("side") == F.col(f"{end}.side")) & (F.col("key") == F.col(f"{end}.key"))
                      & (F.col("doc") != F.col(f"{end}.doc")), row)

    edges = (ordered.join(F.broadcast(ends), "part").groupBy("part")
             .agg(F.first("first"), F.min(next_to("first")), F.first("last"), F.max(next_to("last"))).orderBy("part").collect())

    def plain(*rows) -> list[tuple]:
        return [(r.side, r.key, bytes(r.words), r.doc) for r in rows if r]

    parts = [e[0] for e in edges]
    before = _around(parts, {e[0]: plain(e[3], e[4]) for e in edges})
    behind = _around(parts[::-1], {e[0]: plain(e[1], e[2]) for e in edges})
    return ordered.mapInPandas(_compare_sorted(before, behind), "side int, doc long, pos int, n int")


def repeated_passages(docs: DataFrame, span: int = 50) -> DataFrame:
    """(doc_id, start_word, end_word) of each passage of at least ``span`` words that another row of ``docs`` has too.

    Words are what white space separates, counted from 0, the end exclusive. ``docs`` has doc_id and text. A passage
    may be pieced together from overlapping matches with several documents. NULL, empty and short texts have none;
    rows that repeat both id and text count as one; rows without an id are reported with a NULL one.
    """
    folder = f"{ensure_checkpoint_dir(docs.sparkSession)}/passages-{uuid.uuid4().hex}"

    def stored(rows: DataFrame, name: str) -> DataFrame:
        """Keys joined from a written table have a shuffle of their own, so Spark can split a hot key's join."""
        rows.write.parquet(f"{folder}/{name}")
        return docs.sparkSession.read.parquet(f"{folder}/{name}")

    def marks_of(texts: pd.Series) -> pd.Series:
        return pd.Series([kept_suffixes(t, span) for t in texts])

    keyed = docs.select("doc_id", F.xxhash64("doc_id", "text").alias("doc"), "text")
    kept = stored(keyed.select("doc_id", "doc", F.explode(F.pandas_udf(marks_of, MARKS)("text")).alias("m"))
                  .select("doc_id", "doc", "m.*"), "suffixes")
    shared = stored(kept.groupBy("key").agg(F.min("doc").alias("a"), F.max("doc").alias("b")).where("a != b").select("key"),
                    "shared")
    in_doc = (kept.join(shared, "key", "left_semi").groupBy("doc")
              .agg(F.min("doc_id").alias("doc_id"), F.array_sort(F.collect_set(F.struct("seq", "pos", "key"))).alias("marks")))
    # Marks with consecutive numbers form one passage; number minus index is the same for all of them.
    runs = (in_doc.select("doc_id", "doc", F.posexplode("marks").alias("i", "m"))
            .groupBy("doc", (F.col("m.seq") - F.col("i")).alias("run"))
            .agg(F.min("doc_id").alias("doc_id"), F.min("m").alias("first"), F.max("m").alias("last")).checkpoint())
    sides = F.array(*[F.struct(F.lit(side).alias("side"), F.col(f"{end}.key").alias("key")) for side, end in ((LEFT, "first"), (RIGHT, "last"))])
    end_keys = stored(runs.select(F.explode(sides).alias("end")).select("end.*").groupBy("key").agg(F.collect_set("side").alias("sides")),
                      "ends")
    asked = (kept.join(end_keys, "key").select("doc", "pos", "key", F.explode("sides").alias("side"))
             .groupBy("doc").agg(F.collect_set(F.struct("pos", "key", "side")).alias("asked")))
    suffixes = (keyed.select("doc", "text").join(asked, "doc")
                .select("doc", F.explode(_contexts(span)("text", "asked")).alias("s")).select("doc", "s.*"))
    # The shared key belongs to the passage in any case.
    longest = (_extended(suffixes).groupBy("doc", "pos")
               .agg(F.max(F.when(F.col("side") == LEFT, F.col("n"))).alias("left"),
                    F.greatest(F.max(F.when(F.col("side") == RIGHT, F.col("n"))), F.lit(span - span // 2 + 1)).alias("right")).checkpoint())
    ends = runs.select("doc_id", "doc", F.col("first.pos").alias("first"), F.col("last.pos").alias("last"))
    return (ends.join(longest.select("doc", F.col("pos").alias("first"), "left"), ["doc", "first"])
            .join(longest.select("doc", F.col("pos").alias("last"), "right"), ["doc", "last"])
            .select("doc_id", (F.col("first") - F.col("left")).alias("start_word"), (F.col("last") + F.col("right")).alias("end_word"))
            .where(F.col("end_word") - F.col("start_word") >= span).distinct())


def document_repeats(spark: SparkSession, root: str) -> DataFrame:
    """Every passage of at least 50 words that a document shares with another one."""
    return repeated_passages(spark.read.parquet(f"{root}/documents.parquet"))
