"""SimHash groups against a comparison of all pairs, on made-up texts."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest
import xxhash

from starmart.llm.simhash import bucket_links, drop_near_duplicates, fingerprint, near_duplicates


def plain_fingerprint(text, k=4):
    text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    if not words:
        return 0
    shingles = [" ".join(words[i:i + k]) for i in range(max(1, len(words) - k + 1))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), seed=42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_components(values, radius=4):
    """Smallest index reachable from each index by links of at most ``radius`` bits."""
    label, todo = {}, list(range(len(values)))
    for i in todo:
        if i in label:
            continue
        label[i], queue = i, [i]
        while queue:
            a = queue.pop()
            for b in todo:
                if b not in label and (values[a] ^ values[b]).bit_count() <= radius:
                    label[b] = i
                    queue.append(b)
    return label


def made_up_texts(n=160):
    rng = random.Random(3)
    words = ["Alpha", "beta", "Über", "été", "no", "of", "THE", "x1", " gap", "end."]
    texts = [None, "", " \t\n", "one", "One", "two words", "same same same same same same"]
    while len(texts) < n:
        base = [rng.choice(words) + str(rng.randrange(50)) for _ in range(rng.choice([3, 60, 400]))]
        texts.append(" ".join(base))
        for _ in range(rng.randrange(4)):
            near = list(base)
            near[rng.randrange(len(near))] = "changed"
            texts.append("\n".join(near))
    return texts


def test_fingerprint_is_the_majority_of_shingle_hashes():
    for text in made_up_texts():
        assert fingerprint(text, 4) == plain_fingerprint(text)


@pytest.mark.parametrize("size", [5, 30, 200])
def test_bucket_links_connect_what_all_pairs_connect(size):
    rng = np.random.default_rng(size)
    values, bucket = [], []
    for k in range(4):
        centres = rng.integers(0, 1 << 63, 4, dtype=np.uint64)
        for _ in range(size):
            flips = rng.choice(64, rng.integers(0, 7), replace=False)
            values.append(int(rng.choice(centres)) ^ sum(1 << int(f) for f in flips))
            bucket.append(k)
    a, b = bucket_links(np.array(values, np.uint64), np.array(bucket), 4)
    links = {v: set() for v in values}
    for x, y in zip(a.tolist(), b.tolist()):
        links[x].add(y)
        links[y].add(x)
    for k in range(4):
        own = sorted({v for v, g in zip(values, bucket) if g == k})
        expected = plain_components(own)
        reached = {}
        for i, v in enumerate(own):
            if v in reached:
                continue
            reached[v], queue = i, [v]
            while queue:
                for y in links[queue.pop()]:
                    if y not in reached:
                        reached[y] = i
                        queue.append(y)
        assert [reached[v] for v in own] == [expected[i] for i in range(len(own))]
    assert len(a) < len(values)


def test_groups_match_all_pairs_and_one_document_of_each_stays(spark):
    texts = made_up_texts()
    rows = [(i * 3 + 1, t, "kept") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows + rows[-2:], "doc_id long, text string, fp string").repartition(5)
    expected = plain_components([plain_fingerprint(t) for t in texts])
    got = near_duplicates(docs).collect()
    assert len(got) == len(rows) + 2
    assert {r.doc_id: r.component_id for r in got} == {i * 3 + 1: c * 3 + 1 for i, c in expected.items()}
    left = drop_near_duplicates(docs)
    assert left.columns == docs.columns
    assert sorted(r.doc_id for r in left.collect()) == sorted({c * 3 + 1 for c in expected.values()})


def test_odd_rows(spark):
    schema = "doc_id long, text string"
    assert near_duplicates(spark.createDataFrame([], schema)).count() == 0
    assert drop_near_duplicates(spark.createDataFrame([], schema)).count() == 0
    docs = spark.createDataFrame([(None, "a b c d e"), (None, "a b c d e"), (7, None), (5, "")], schema)
    assert {(r.doc_id, r.component_id) for r in near_duplicates(docs).collect()} == {(None, None), (7, 5), (5, 5)}
    assert sorted((r.doc_id or 0) for r in drop_near_duplicates(docs).collect()) == [0, 5]
