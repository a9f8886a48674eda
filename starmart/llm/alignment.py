"""Which tokens of two tokenizers cover the same text.

Both tokenizers cut a text into runs of bytes. Where a token of each ends at the same byte, the text is cut into groups;
inside a group, tokens that share a byte are linked. All texts of a batch are merged in lockstep: one vector
holds every text's place in its two token lists, and a step links the tokens at these places and moves past
those that end first. Texts that are done leave the vector. A long text takes part as several stretches of tokens, so
it does not keep the others' steps waiting.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.session import stored

#: How byte-level vocabularies split a text before they merge bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: First tokens that one place in the vector moves through.
STRETCH = 512
#: Bytes of text that are merged at the same time; a longer text is merged alone.
BATCH_BYTES = 1 << 21
#: Most different links whose counts are sent to every task; more are joined by a shuffle.
BROADCAST_LINKS = 2_000_000
LINKS = "array<struct<a:int,b:int,n:int>>"


def _byte_alphabet() -> dict[str, int]:
    """The character that stands for each byte: itself if it prints, else the next one from code point 256 on."""
    prints = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in prints]
    return {chr(b): b for b in prints} | {chr(256 + i): b for i, b in enumerate(others)}


@cache
def load_byte_level(path: str) -> tuple[tiktoken.Encoding, np.ndarray]:
    """Encoder of a byte-level vocabulary file, with special tokens as plain text, and the bytes of each id."""
    with open(path, encoding="utf-8") as file:
        model = json.load(file)["model"]
    alphabet, vocabulary = _byte_alphabet(), model["vocab"]
    merged = ("".join(m) if isinstance(m, list) else m.replace(" ", "") for m in model["merges"])
    ranks = {token: vocabulary[token] for token in [*alphabet, *merged]}
    if list(ranks.values())[256:] != sorted(list(ranks.values())[256:]):
        raise ValueError(f"{path}: ids must follow the order of merges")
    encoding = tiktoken.Encoding(os.path.basename(path), pat_str=SPLIT, special_tokens={},
                                 mergeable_ranks={bytes(map(alphabet.__getitem__, t)): i for t, i in ranks.items()})
    sizes = np.zeros(max(vocabulary.values()) + 1, np.int64)
    sizes[list(ranks.values())] = list(map(len, ranks))
    return encoding, sizes


@cache
def load_pieces(path: str) -> tuple[sentencepiece.SentencePieceProcessor, list[bytes]]:
    """Encoder of a piece model and the bytes of each id."""
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    pieces = [model.id_to_piece(i) for i in range(model.get_piece_size())]
    return model, [bytes([int(p[3:-1], 16)]) if model.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(pieces)]


def merge_in_lockstep(a_ends: np.ndarray, b_ends: np.ndarray, a_sizes: np.ndarray, b_sizes: np.ndarray,
                      stretch: int = STRETCH) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Positions (a, b) of linked tokens, and whether both end there, for texts laid end to end.

    ``a_ends`` and ``b_ends`` are the tokens' last bytes (exclusive) in all the text, ``*_sizes`` the tokens of each
    text. Links come in no particular order.
    """
    a_firsts = np.cumsum(a_sizes) - a_sizes
    stretches = -(-a_sizes // stretch)
    number = np.arange(stretches.sum()) - np.repeat(np.cumsum(stretches) - stretches, stretches)
    a = np.repeat(a_firsts, stretches) + number * stretch
    stop = np.minimum(a + stretch, np.repeat(a_firsts + a_sizes, stretches))
    b = np.searchsorted(b_ends, np.where(a > 0, a_ends[a - 1], 0), side="right")
    left, right, cuts = [], [], []
    while len(a):
        a_end, b_end = a_ends[a], b_ends[b]
        left.append(a)
        right.append(b)
        cuts.append(a_end == b_end)
        a, b = a + (a_end <= b_end), b + (b_end <= a_end)
        going = a < stop
        if not going.all():
            a, b, stop = a[going], b[going], stop[going]
    none = np.zeros(0, np.int64)
    return np.concatenate([none, *left]), np.concatenate([none, *right]), np.concatenate([none > 0, *cuts])


def _numbers(size: int, ends: str) -> list[str]:
    return [f"{i}{end}" for end in ends for i in range(size)]


@cache
def _written_ids(a_size: int, b_size: int) -> np.ndarray:
    """Each id as text with what may follow it: ids of the first tokenizer, then of the second."""
    return np.array(_numbers(a_size, ",|") + _numbers(b_size, ",;"), dtype=object)


def align(texts: list[str | None], byte_level: str, pieces: str) -> dict[str, list | np.ndarray]:
    """Columns n_a, n_b, n_groups and groups of each text, and its distinct links as (text, a, b, n) vectors."""
    (first, a_length), (second, b_bytes) = load_byte_level(byte_level), load_pieces(pieces)
    a_ids, b_ids = [], []
    for text, b in zip(texts, second.encode([t or "" for t in texts], num_threads=1)):
        # Texts that the second tokenizer changes have no common bytes to align.
        same = bool(text) and b"".join(map(b_bytes.__getitem__, b)) == f" {text}".encode()
        a_ids.append(first.encode_ordinary(f" {text}") if same else [])
        b_ids.append(b if same else [])
    a_sizes, b_sizes = (np.fromiter(map(len, ids), np.int64, len(texts)) for ids in (a_ids, b_ids))
    a_all, b_all = (np.fromiter((i for row in ids for i in row), np.int64, n.sum()) for ids, n in ((a_ids, a_sizes), (b_ids, b_sizes)))
    b_length = np.fromiter(map(len, b_bytes), np.int64, len(b_bytes))
    a, b, cut = merge_in_lockstep(np.cumsum(a_length[a_all]), np.cumsum(b_length[b_all]), a_sizes, b_sizes)

    owner = np.repeat(np.arange(len(texts)), a_sizes)
    a_cuts, b_cuts = np.sort(a[cut]), np.sort(b[cut])
    n_groups = np.bincount(owner[a_cuts], minlength=len(texts))
    # Ids in the order in which groups list them, each with the mark behind it.
    written = np.empty(len(a_all) + len(b_all), np.int64)
    a_marks, b_marks = np.zeros(len(a_all), np.int64), np.zeros(len(b_all), np.int64)
    a_marks[a_cuts] = len(a_length)
    b_marks[b_cuts] = len(b_bytes)
    before_a, before_b = np.concatenate(([0], b_cuts + 1)), a_cuts + 1
    written[np.arange(len(a_all)) + before_a[np.searchsorted(a_cuts, np.arange(len(a_all)))]] = a_all + a_marks
    written[np.arange(len(b_all)) + before_b[np.searchsorted(b_cuts, np.arange(len(b_all)))]] = b_all + b_marks + 2 * len(a_length)
    tokens = _written_ids(len(a_length), len(b_bytes))[written].tolist()
    ends = np.cumsum(a_sizes + b_sizes).tolist()
    groups = ["".join(tokens[i:j])[:-1] for i, j in zip([0, *ends], ends)]

    kinds = len(a_length) * len(b_bytes)
    links, n = np.unique(owner[a] * kinds + a_all[a] * len(b_bytes) + b_all[b], return_counts=True)
    return {"n_a": a_sizes, "n_b": b_sizes, "n_groups": n_groups, "groups": groups, "text": links // kinds,
            "a": links % kinds // len(b_bytes), "b": links % len(b_bytes), "n": n}


def _batches(texts: pa.Array, limit: int) -> Iterator[slice]:
    """Rows whose texts have about ``limit`` bytes together."""
    first, held = 0, 0
    for i, size in enumerate(pc.fill_null(pc.binary_length(texts), 0).to_pylist()):
        if held and held + size > limit:
            yield slice(first, i)
            first, held = i, 0
        held += size
    yield slice(first, len(texts))


def align_tokenizers(docs: DataFrame, byte_level: str, pieces: str) -> DataFrame:
    """(doc_id, n_a, n_b, groups, n_groups, links) for every row of ``docs``, which has doc_id and text.

    ``byte_level`` is a byte-level vocabulary file, whose tokenizer gets the text behind a space, and ``pieces`` a piece
    model, which adds that space itself; executors must be able to read both. ``groups`` lists ids as ``a1,a2|b1;a3|b2``. ``links`` holds
    each pair of linked ids and how often it occurs. NULL and empty texts, and texts that the piece model normalises,
    have no tokens. Repeated rows each give a row. A long text is aligned whole.
    """
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in _batches(batch["text"], BATCH_BYTES):
                ids, texts = (batch[c][part.start:part.stop] for c in ("doc_id", "text"))
                found = align(texts.to_pylist(), byte_level, pieces)
                offsets = np.searchsorted(found["text"], np.arange(len(texts) + 1)).astype(np.int32)
                pairs = pa.StructArray.from_arrays([pa.array(found[c], pa.int32()) for c in "abn"], list("abn"))
                columns = [ids, *[pa.array(found[c], pa.int64()) for c in ("n_a", "n_b", "n_groups")], pa.array(found["groups"], pa.string()),
                           pa.ListArray.from_arrays(pa.array(offsets), pairs)]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_a", "n_b", "n_groups", "groups", "links"])

    return docs.select("doc_id", "text").mapInArrow(rows, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_a long, n_b long, n_groups long, "
                                                          f"groups string, links {LINKS}")


def with_link_counts(aligned: DataFrame) -> DataFrame:
    """Stored rows of ``aligned`` with n_links, n_best and count_sum instead of ``links``.

    The count of a pair of ids is the number of rows that hold it linked. ``n_best`` counts the links whose count is
    the highest of their first id, ``count_sum`` adds up the counts of all links.
    """
    rows = aligned.select(F.monotonically_increasing_id().alias("row"), "*").transform(stored)
    single = rows.select("row", F.explode("links").alias("l")).select("row", "l.a", "l.b", "l.n")
    counts = single.groupBy("a", "b").agg(F.count(F.lit(1)).alias("rows")).transform(stored)
    best = counts.groupBy("a").agg(F.max("rows").alias("most"))
    judged = counts.join(best, "a").select("a", "b", "rows", (F.col("rows") == F.col("most")).alias("best")).transform(stored)
    if judged.count() <= BROADCAST_LINKS:
        judged = F.broadcast(judged)
    sums = (single.join(judged, ["a", "b"]).groupBy("row")
            .agg(F.sum("n").alias("n_links"), F.sum(F.when(F.col("best"), F.col("n")).otherwise(0)).alias("n_best"),
                 F.sum(F.col("n") * F.col("rows")).alias("count_sum")))
    return rows.drop("links").join(sums, "row", "left").drop("row").fillna(0, ["n_links", "n_best", "count_sum"])


def document_alignment(spark: SparkSession, root: str, tokenizer_dir: str | None = None) -> DataFrame:
    """How a byte-level and a piece tokenizer agree on every document; ``tokenizer_dir`` defaults to TOKENIZER_DIR."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    aligned = align_tokenizers(spark.read.parquet(f"{root}/documents.parquet"), f"{folder}/byte_bpe_50k.json", f"{folder}/piece_bpe_32k.model")
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256)).alias("groups_sha256")
    return (with_link_counts(aligned.select("doc_id", "n_a", "n_b", "n_groups", digest, "links"))
            .select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"))
