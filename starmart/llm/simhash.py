"""SimHash near-duplicate groups, with distances counted on vertical bit planes.

Every text gets a 64-bit fingerprint of its word shingles. Two fingerprints
link when at most ``radius`` bits differ; the groups are the connected
components of these links.

Distinct fingerprints are cut into ``radius + 2`` blocks of bits. At most
``radius`` blocks can hold a differing bit, so linked fingerprints agree in at
least two whole blocks and meet in a bucket keyed by them. Inside the buckets,
bit j of many fingerprints is stored as one plane, and carry-save adders count
the differing bits of 64 comparisons per machine word. Comparing stops as soon
as every comparison of a run is over the radius.

A bucket of more than ``tile_rows`` fingerprints is cut into chunks, and each
pair of chunks is compared in a task of its own, so no comparison is lost and
no task grows with the largest bucket. Buckets report a star per local group,
not all of its pairs.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import combinations, repeat

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.operators.graph import connected_components
from starmart.session import ensure_checkpoint_dir, stored

BITS = 64
SEED = 42
#: Buckets up to this size are compared row against following rows, larger ones query against block.
SMALL_BUCKET = 32


# -- fingerprints ----------------------------------------------------------------------


def fingerprint(text: str | None, shingle_words: int) -> int:
    """64-bit SimHash of the word shingles of ``text``, letters A-Z lower-cased; 0 without words."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    size = min(shingle_words, len(words))
    n = len(words) - size + 1
    votes = np.zeros(BITS, np.int64)
    for at in range(0, n, 1 << 16):
        firsts, lasts = starts[at:min(n, at + (1 << 16))].tolist(), ends[at + size - 1:at + size - 1 + (1 << 16)].tolist()
        shingles = [joined[a:b] for a, b in zip(firsts, lasts)]
        hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), np.uint64, len(shingles))
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        votes += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * votes > n, bitorder="little").view(np.uint64)[0])


def fingerprint_column(text: str, shingle_words: int):
    @F.pandas_udf("long")
    def signed(texts: pd.Series) -> pd.Series:
        values = np.fromiter((fingerprint(t, shingle_words) for t in texts), np.uint64, len(texts))
        return pd.Series(values.view(np.int64))

    return signed(F.col(text))


# -- comparisons on bit planes ------------------------------------------------------------


def to_planes(values: np.ndarray) -> np.ndarray:
    """Row j holds bit j of every value, 64 values to a word; the last word is padded with zeros."""
    padded = np.zeros(-(-len(values) // 64) * 64, np.uint64)
    padded[:len(values)] = values
    bits = np.unpackbits(padded.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    return np.packbits(np.ascontiguousarray(bits.T), axis=1, bitorder="little").view(np.uint64)


def to_lanes(mask: np.ndarray, n: int) -> np.ndarray:
    """Positions of the set bits among the first ``n`` lanes."""
    return np.flatnonzero(np.unpackbits(mask.view(np.uint8), bitorder="little", count=n))


def _add(a, b, c):
    """Carry-save adder: the sum bit and the carry bit of three planes."""
    u = a ^ b
    return u ^ c, (a & b) | (u & c)


def within_radius(difference: Callable[[int], np.ndarray], alive: np.ndarray, radius: int) -> np.ndarray:
    """The lanes of ``alive`` in which at most ``radius`` (0 to 7) of the 64 difference planes are set.

    A three-bit counter per lane starts at 7 - radius, so it overflows exactly
    when the distance exceeds the radius. The run is abandoned once no lane is left.
    """
    start = 7 - radius
    ones, twos, fours = (np.full_like(alive, ~np.uint64(0) if start >> k & 1 else 0) for k in range(3))
    for j in range(0, BITS, 4):
        ones, carry_a = _add(ones, difference(j), difference(j + 1))
        ones, carry_b = _add(ones, difference(j + 2), difference(j + 3))
        twos, carry = _add(twos, carry_a, carry_b)
        alive = alive & ~(fours & carry)
        fours = fours ^ carry
        if not alive.any():
            break
    return alive


def _shifted(plane: np.ndarray, by: int) -> np.ndarray:
    """Lane i of the result is lane i + ``by`` of ``plane`` (``by`` from 1 to 63)."""
    out = plane >> np.uint64(by)
    out[:-1] |= plane[1:] << np.uint64(64 - by)
    return out


def _small_bucket_links(values: np.ndarray, bucket: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """A star per local group of many small buckets at once: (row, smallest linked row)."""
    planes, links = to_planes(values), []
    for by in range(1, SMALL_BUCKET):
        same = bucket[:-by] == bucket[by:] if len(bucket) > by else np.zeros(0, bool)
        if not same.any():
            break
        alive = np.zeros(planes.shape[1] * 8, np.uint8)
        packed = np.packbits(same, bitorder="little")
        alive[:len(packed)] = packed
        near = within_radius(lambda j: planes[j] ^ _shifted(planes[j], by), alive.view(np.uint64), radius)
        left = to_lanes(near, len(same))
        links.append((left, left + by))
    if not links:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    a, b = (np.concatenate(x) for x in zip(*links))
    label = np.arange(len(values))
    while True:
        least = np.minimum(label[a], label[b])
        if (label[a] == label[b]).all():
            break
        np.minimum.at(label, a, least)
        np.minimum.at(label, b, least)
        label = label[label]
    rows = np.flatnonzero(label != np.arange(len(values)))
    return rows, label[rows]


def _large_bucket_links(values: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect every local group of one bucket: each row queries the rows that no group has reached yet.

    The planes serve many queries; they are built anew once half of their rows have been reached.
    """
    rest, queue, links = np.arange(len(values)), [], []
    while len(rest):
        planes, reached, first = to_planes(values[rest]), np.zeros(len(rest), bool), 0
        waiting = to_planes(np.ones(len(rest), np.uint64))[0]
        left = len(rest)
        while 2 * left > len(rest):
            if not queue:  # the last group is complete, so the next row begins one
                while reached[first]:
                    first += 1
                queue.append(int(rest[first]))
                reached[first] = True
                waiting[first // 64] ^= np.uint64(1 << first % 64)
                left -= 1
            query = queue.pop()
            ones = [~np.uint64(0) if int(values[query]) >> j & 1 else np.uint64(0) for j in range(BITS)]
            near = within_radius(lambda j: planes[j] ^ ones[j], waiting, radius)
            lanes = to_lanes(near, len(rest))
            if len(lanes):
                links.append((rest[lanes], np.full(len(lanes), query)))
                queue += rest[lanes].tolist()
                reached[lanes] = True
                waiting ^= near
                left -= len(lanes)
        rest = rest[~reached]
    if not links:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    a, b = (np.concatenate(x) for x in zip(*links))
    return a, b


def bucket_links(values: np.ndarray, bucket: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of values that connect the near groups inside each run of equal ``bucket`` numbers."""
    sizes = np.bincount(bucket)
    small = np.flatnonzero(sizes[bucket] <= SMALL_BUCKET)
    a, b = _small_bucket_links(values[small], bucket[small], radius)
    left, right = [values[small[a]]], [values[small[b]]]
    for k in np.flatnonzero(sizes > SMALL_BUCKET):
        own = values[bucket == k]
        a, b = _large_bucket_links(own, radius)
        left.append(own[a])
        right.append(own[b])
    return np.concatenate(left), np.concatenate(right)


def _links_of_sorted_buckets(radius: int):
    keys = ["band", "part", "lo", "hi"]

    def links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []

        def flush(table: pa.Table) -> pa.RecordBatch:
            columns = [table[k].to_numpy() for k in keys]
            new = np.zeros(table.num_rows, bool)
            for c in columns:
                new[1:] |= c[1:] != c[:-1]
            values = table["fp"].to_numpy().view(np.uint64)
            a, b = bucket_links(values, np.cumsum(new), radius)
            return pa.RecordBatch.from_arrays([pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], ["fp", "hub"])

        for batch in batches:
            if not batch.num_rows:
                continue
            # The last bucket of a batch may go on in the next one, so it waits for it.
            first, last = ([batch[k][i].as_py() for k in keys] for i in (0, batch.num_rows - 1))
            differs = np.zeros(batch.num_rows, bool)
            for k, value in zip(keys, last):
                differs |= batch[k].to_numpy() != value
            cut = int(np.flatnonzero(differs)[-1]) + 1 if differs.any() else 0
            if cut or (held and [held[-1][k][0].as_py() for k in keys] != first):
                yield flush(pa.Table.from_batches([*held, batch.slice(0, cut)]))
                held = []
            held.append(batch.slice(cut))
        if held:
            yield flush(pa.Table.from_batches(held))

    return links


# -- groups ----------------------------------------------------------------------------------


def _signed(mask: int) -> int:
    return mask - (1 << BITS) if mask >> (BITS - 1) else mask


def _bands(radius: int) -> list[int]:
    """Masks of all pairs of the radius + 2 blocks of bits."""
    edges = [round(i * BITS / (radius + 2)) for i in range(radius + 3)]
    blocks = [(1 << b) - (1 << a) for a, b in zip(edges, edges[1:])]
    return [_signed(x | y) for x, y in combinations(blocks, 2)]


def fingerprint_components(fingerprints: DataFrame, radius: int = 4, tile_rows: int = 20_000) -> DataFrame:
    """(fp, component) for each distinct ``fp`` that links to another one; component is the smallest fp."""
    if not 0 <= radius <= 7:
        raise ValueError("radius must be from 0 to 7")
    distinct = fingerprints.select("fp").distinct()
    keyed = distinct.select("fp", F.posexplode(F.array(*[F.col("fp").bitwiseAND(F.lit(m)) for m in _bands(radius)]))
                            .alias("band", "part"))
    sizes = keyed.groupBy("band", "part").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1)
    chunks = F.ceil(F.col("n") / tile_rows).cast("int")
    tiles = (keyed.join(sizes, ["band", "part"])
             .select("fp", "band", "part", chunks.alias("chunks"), F.pmod(F.xxhash64("fp"), chunks).cast("int").alias("own"))
             .select("fp", "band", "part", F.explode(F.transform(
                 F.sequence(F.lit(0), F.col("chunks") - 1),
                 lambda other: F.struct(F.least("own", other).alias("lo"), F.greatest("own", other).alias("hi"))))
                     .alias("tile"))
             .select("fp", "band", "part", "tile.lo", "tile.hi"))
    links = (tiles.repartition("band", "part", "lo", "hi").sortWithinPartitions("band", "part", "lo", "hi")
             .mapInArrow(_links_of_sorted_buckets(radius), "fp long, hub long").distinct().checkpoint(eager=True))
    members = links.unionByName(links.select(F.col("hub").alias("fp"), "hub"))
    return connected_components(members, "fp", "hub").select("fp", F.col("component_id").alias("component"))


def near_duplicates(docs: DataFrame, shingle_words: int = 4, radius: int = 4) -> DataFrame:
    """(doc_id, fp, component, component_id) for every row of ``docs``, which has doc_id and text.

    ``component`` is equal for the rows of one group, and component_id is the
    group's smallest doc_id. NULL and empty texts have fingerprint 0 and are
    linked like any other. Repeated rows stay and share their group. Rows
    without a doc_id take part; a group of such rows alone has a NULL component_id.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    prints = docs.select("doc_id", fingerprint_column("text", shingle_words).alias("fp")).checkpoint(eager=True)
    ids = prints.groupBy("fp").agg(F.min("doc_id").alias("first_id"))
    groups = (ids.join(fingerprint_components(ids, radius), "fp", "left")
              .select("fp", "first_id", F.coalesce("component", "fp").alias("component")).checkpoint(eager=True))
    smallest = groups.groupBy("component").agg(F.min("first_id").alias("component_id")).transform(stored)
    return (prints.join(groups.join(smallest, "component").select("fp", "component", "component_id"), "fp")
            .select("doc_id", "fp", "component", "component_id"))


def drop_near_duplicates(docs: DataFrame, shingle_words: int = 4, radius: int = 4) -> DataFrame:
    """``docs`` with one row of each near-duplicate group: the one with the smallest doc_id.

    Rows without a doc_id come after all others; several rows with the chosen
    id count as one, and the one with the smallest text hash stays.
    """
    names = docs.columns
    keyed = docs.select(F.struct(*[F.col(f"`{c}`") for c in names]).alias("doc"), F.col("doc_id").alias("id"),
                        F.xxhash64("text").alias("text_hash"))
    ensure_checkpoint_dir(docs.sparkSession)
    prints = (docs.select("doc_id", F.xxhash64("text").alias("text_hash"),
                          fingerprint_column("text", shingle_words).alias("fp")).checkpoint(eager=True))
    best = F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "text_hash")).alias("best")
    firsts = prints.groupBy("fp").agg(best)
    keep = (firsts.join(fingerprint_components(firsts, radius), "fp", "left")
            .groupBy(F.coalesce("component", "fp").alias("component")).agg(F.min("best").alias("best"))
            .select(F.col("best.doc_id").alias("id"), F.col("best.text_hash").alias("text_hash")))
    same = keyed["id"].eqNullSafe(keep["id"]) & (keyed["text_hash"] == keep["text_hash"])
    return keyed.join(keep, same, "left_semi").dropDuplicates(["id", "text_hash"]).select("doc.*")


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document: 4-word shingles, up to 4 differing bits."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    return near_duplicates(docs, shingle_words=4, radius=4).select(
        "doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")
