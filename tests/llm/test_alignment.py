"""Aligned tokens against a plain pass over each text."""

from __future__ import annotations

import collections
import os

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from starmart.llm.alignment import align_tokenizers, merge_in_lockstep, with_link_counts

# Made-up texts, some of them odd on purpose.
TEXTS = ["Hello world, it's a test of 12345 things.", None, "", " ", "a  b", "two\nlines\tand tabs", "Übergrößenträger für Ihn çà", "中文和 english",
         "emoji 😀 and <|endoftext|> and <s>", "a▁b", " odd", "tail ", "Hello world, it's a test of 12345 things.", "internationalisation " * 900]


@pytest.fixture(scope="module")
def files():
    return [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


def plain_alignment(text, files):
    """(ids a, ids b, groups, link occurrences) by comparing byte ranges."""
    first, second = Tokenizer.from_file(files[0]), sentencepiece.SentencePieceProcessor(model_file=files[1])
    first.encode_special_tokens = True
    whole = f" {text}".encode()
    prints = [*range(33, 127), *range(161, 173), *range(174, 256)]
    byte_of = {chr(b): b for b in prints} | {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in prints)}
    a = [(i, bytes(byte_of[c] for c in first.id_to_token(i))) for i in first.encode(f" {text}", add_special_tokens=False).ids]
    b = [(i, bytes([int(p[3:5], 16)]) if second.is_byte(i) else p.replace("▁", " ").encode())
         for i in second.encode(text) for p in [second.id_to_piece(i)]]
    if not text or b"".join(t for _, t in a) != whole or b"".join(t for _, t in b) != whole:
        return [], [], "", collections.Counter()
    ranges = []
    for tokens in (a, b):
        ends = np.cumsum([len(t) for _, t in tokens]).tolist()
        ranges.append([(i, start, end) for (i, _), start, end in zip(tokens, [0, *ends], ends)])
    cuts = sorted({e for *_, e in ranges[0]} & {e for *_, e in ranges[1]})
    groups = ";".join("|".join(",".join(str(i) for i, s, e in side if start <= s and e <= end) for side in ranges) for start, end in zip([0, *cuts], cuts))
    links = collections.Counter((i, j) for i, s, e in ranges[0] for j, t, f in ranges[1] if s < f and t < e)
    return a, b, groups, links


def test_alignment_matches_byte_ranges(spark, files):
    texts = [t if t is None or len(t) < 5000 else t[:5000] for t in TEXTS]
    expected = [plain_alignment(t or "", files) for t in texts]
    counts = collections.Counter(pair for *_, links in expected for pair in links)
    best = {a: max(n for (x, _), n in counts.items() if x == a) for a, _ in counts}
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    aligned = align_tokenizers(docs, *files)
    found = {r.doc_id: r for r in with_link_counts(aligned).collect()}
    assert found.keys() == set(range(len(texts)))
    for i, (a, b, groups, links) in enumerate(expected):
        r = found[i]
        assert (r.n_a, r.n_b, r.groups) == (len(a), len(b), groups)
        assert r.n_groups == (groups.count(";") + 1 if groups else 0)
        assert (r.n_links, r.count_sum) == (sum(links.values()), sum(n * counts[pair] for pair, n in links.items()))
        assert r.n_best == sum(n for pair, n in links.items() if counts[pair] == best[pair[0]])
    assert sum(not e[2] for e in expected) == 3  # NULL, empty, and the one that holds the piece model's own space
    assert with_link_counts(align_tokenizers(docs.limit(0), *files)).count() == 0


def test_long_texts_give_the_same_links_in_stretches():
    rng = np.random.default_rng(3)
    ends = [np.append(np.sort(rng.choice(np.arange(1, 5000), n, replace=False)), 5000) for n in (1700, 2100)]
    whole = {tuple(x) for x in zip(*merge_in_lockstep(*ends, np.array([1701]), np.array([2101]), stretch=10_000))}
    parts = list(zip(*merge_in_lockstep(*ends, np.array([1701]), np.array([2101]), stretch=7)))
    assert len(parts) == len(whole) and set(parts) == whole
