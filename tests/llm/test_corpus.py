"""Shared passages, benchmark leaks, the training mix and the whole pipeline, on made-up and given documents."""

from __future__ import annotations

import collections
import random

from pyspark.sql import Window

import corpus_pipeline
from starmart.llm.contamination import contaminated, drop_contaminated
from starmart.llm.mixture import fit_weights, keep_probabilities, sample_mix, tempered_targets
from starmart.llm.repeats import document_repeats, repeated_passages


def runs_of(words, n=50):
    return [tuple(words[i:i + n]) for i in range(len(words) - n + 1)]


def test_repeats_are_the_documents_that_share_fifty_words(spark, small):
    """All of them are found; any other reported passage consists of shared text of 26 words or more throughout."""
    texts = {r.doc_id: (r.text or "").split() for r in spark.read.parquet(f"{small}/documents.parquet").collect()}
    owners = collections.defaultdict(set)
    for i, words in texts.items():
        for run in runs_of(words):
            owners[run].add(i)
    expected = {i for i, words in texts.items() if any(len(owners[run]) > 1 for run in runs_of(words))}
    rows = document_repeats(spark, small).collect()
    assert expected <= {r.doc_id for r in rows}
    shorter = collections.defaultdict(set)
    for i, words in texts.items():
        for run in runs_of(words, 26):
            shorter[run].add(i)
    for r in rows:
        if r.doc_id not in expected:
            words = texts[r.doc_id][r.start_word:r.end_word]
            shared = {i + k for i, run in enumerate(runs_of(words, 26)) if len(shorter[run]) > 1 for k in range(26)}
            assert shared == set(range(len(words)))
    assert all(0 <= r.start_word <= r.end_word - 50 and r.end_word <= len(texts[r.doc_id]) for r in rows)


def test_passage_ends_are_exact(spark):
    rng = random.Random(2)
    fresh = lambda n: [f"w{rng.randrange(10**9)}" for _ in range(n)]
    shared = fresh(64)
    rows = [(1, fresh(30) + shared + fresh(80)), (2, shared + fresh(5)), (3, fresh(7) + shared), (4, fresh(200)),
            (5, fresh(20) + shared[:49] + fresh(20)), (6, [])]
    docs = spark.createDataFrame([(i, " ".join(w)) for i, w in rows] + [(7, None)], "doc_id long, text string")
    found = {r.doc_id: (r.start_word, r.end_word) for r in repeated_passages(docs).collect()}
    assert found == {1: (30, 94), 2: (0, 64), 3: (7, 71)}
    assert repeated_passages(docs.limit(0)).count() == 0


def test_passages_repeated_inside_a_document_keep_their_ends(spark):
    """Rows of the same document, or with other words before them, stand between the two that share the passage."""
    rng = random.Random(5)
    fresh = lambda n: [f"w{rng.randrange(10**9)}" for _ in range(n)]
    shared = fresh(60)
    own = [w for _ in range(6) for w in shared + fresh(9)]
    rows = [(1, own), (2, fresh(11) + shared + fresh(4))]
    half = fresh(90)
    rows += [(3, half), (4, fresh(3) + half[:70] + fresh(30))] + [(i, fresh(8) + half[25:90] + fresh(5)) for i in range(5, 12)]
    docs = spark.createDataFrame([(i, " ".join(w)) for i, w in rows], "doc_id long, text string")
    given = spark.conf.get("spark.sql.shuffle.partitions")
    for partitions in ("1", "40"):
        spark.conf.set("spark.sql.shuffle.partitions", partitions)
        found = {(r.doc_id, r.start_word, r.end_word) for r in repeated_passages(docs).collect()}
        spark.conf.set("spark.sql.shuffle.partitions", given)
        assert {f for f in found if f[0] < 3} == {(1, 69 * k, 69 * k + 60) for k in range(6)} | {(2, 11, 71)}
        assert {f for f in found if f[0] > 2} == {(3, 0, 90), (4, 3, 73)} | {(i, 8, 73) for i in range(5, 12)}


ITEM = "if Anna buys 12 apples and gives 5 km of rope to Bob then how many apples does Anna have when 12 are gone"


def test_reworded_numbers_and_names_are_still_the_same_question(spark):
    same = ITEM.replace("12", "37").replace("5 km", "9 miles").replace("Anna", "Clara")
    mixed = same.replace("37 are", "44 are").replace("does Clara", "does David")
    texts = [f"some words before {ITEM} and after", f"other words {same}", f"other words {mixed}", None, "", "if Anna buys"]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, item_id string")
    items = spark.createDataFrame([(7, ITEM), (8, None), (9, "")], "item_id long, text string")
    assert {(r.doc_id, r.item_id) for r in contaminated(docs, items).collect()} == {(0, 7), (1, 7)}
    left = drop_contaminated(docs, items)
    assert left.columns == docs.columns and sorted(r.doc_id for r in left.collect()) == [2, 3, 4, 5]
    assert drop_contaminated(docs, items.limit(0)).count() == 6 and contaminated(docs.limit(0), items).count() == 0


def test_names_that_begin_sentences_and_written_numbers_are_slots(spark):
    item = "Tom has 5 apples. Tom gives 2 apples to Anna. How many apples does Tom have?"
    texts = [item.replace("Tom", "Ben"), item.replace("5", "1,200").replace("2", "2.5"),
             "Some apples. Others give many apples to people. How many people have apples?"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r.share for r in contaminated(docs, spark.createDataFrame([(7, item)], "item_id long, text string")).collect()}
    assert found == {0: 1.0, 1: 1.0}


def test_other_units_number_words_and_capitals_are_the_same_question(spark):
    item = "a farmer walks 5 km to the market with 12 eggs and sells 3 of them to Anna before the rain comes back"
    texts = [item.replace("km", "yards"), item.replace("km", "kilometres").replace("12", "twenty-four"), item.replace("Anna", "BERTA").replace("3 of", "three of"),
             item.upper(), item.replace("5 km", "7km"), "a farmer with 12 eggs sells milk and walks 5 km home to his family after the rain",
             "a teacher drives 5 km to the school with 12 books and lends 3 of them to Anna after the lesson ends"]
    docs = spark.createDataFrame([(i, f"some words before {t} and after") for i, t in enumerate(texts)], "doc_id long, text string")
    found = contaminated(docs, spark.createDataFrame([(7, item)], "item_id long, text string")).collect()
    assert sorted(r.doc_id for r in found) == [0, 1, 2, 3, 4]


def test_short_items_are_found_inside_longer_texts(spark):
    docs = spark.createDataFrame([(0, "they asked who wrote hamlet and waited for an answer"), (1, "who wrote hamlet"), (2, "who wrote it"),
                                  (3, "the sum of all of them was 42 or so"), (4, "the sum of all of them was 43 or so")], "doc_id long, text string")
    items = spark.createDataFrame([(7, "who wrote hamlet"), (8, "42")], "item_id long, text string")
    assert {(r.doc_id, r.item_id) for r in contaminated(docs, items).collect()} == {(0, 7), (1, 7), (3, 8)}


def test_weights_match_every_margin(spark):
    rng = random.Random(4)
    cells = spark.createDataFrame([(s, g, t, float(rng.randrange(1, 900))) for s in "abc" for g in ("en", "de") for t in "xyz"],
                                  "source string, lang string, topic string, tokens double")
    targets = tempered_targets(cells, 0.5)
    fitted = fit_weights(cells, targets).toPandas()
    wanted = {(r.margin, r.value): r.target for r in targets.collect()}
    for margin in ("source", "lang", "topic"):
        for value, weight in fitted.groupby(margin)["weight"].sum().items():
            assert abs(weight - wanted[margin, value]) < 2e-4


def test_totals_of_all_cells_need_no_window(spark, monkeypatch):
    """A window over a constant would put every cell into one task."""
    asked, given = [], Window.partitionBy
    monkeypatch.setattr(Window, "partitionBy", lambda *by: asked.append(by) or given(*by))
    cells = spark.createDataFrame([("a", "en", "x", 3.0), ("b", "en", "x", 1.0)], "source string, lang string, topic string, tokens double")
    targets = spark.createDataFrame([("source", "a", 1.0), ("source", "b", 1.0), ("source", "z", 2.0), ("lang", "en", 1.0),
                                     ("topic", "x", 1.0)], "margin string, value string, target double")
    assert {r.source: round(r.weight, 3) for r in fit_weights(cells, targets).collect()} == {"a": 0.5, "b": 0.5}
    assert asked and all(isinstance(by, str) for key in asked for by in key)


def test_mix_of_odd_rows(spark):
    docs = spark.createDataFrame([(1, None, None, None), (2, "", "a", "en"), (2, "", "a", "en"), (None, "x y", "b", None)],
                                 "doc_id long, text string, source string, lang string")
    drawn = sample_mix(docs, least_tokens=10_000).collect()
    assert 0 < len(drawn) <= 4 and all(0 < r.keep_probability <= 1 for r in drawn)
    assert sample_mix(docs.limit(0)).count() == 0


def test_a_rare_cell_does_not_shrink_the_mix(spark):
    rows = [(i, f"word{i} " * 40, "ab"[i % 4 == 0], "en") for i in range(2000)]
    schema = "doc_id long, text string, source string, lang string"
    before = sample_mix(spark.createDataFrame(rows, schema)).count()
    drawn = sample_mix(spark.createDataFrame([*rows, (2000, "three short words", "c", None)], schema)).collect()
    assert 420 < before < 580 and abs(len(drawn) - before) < 60
    assert [r.keep_probability for r in drawn if r.doc_id == 2000] == [1.0]


def test_wanted_tokens_are_met_with_small_cells_whole(spark):
    cells = spark.createDataFrame([("a", 1000.0, 0.4), ("b", 100.0, 0.3), ("c", 10.0, 0.3), ("d", 90.0, 0.0)],
                                  "source string, tokens double, weight double")
    part = {r.source: r.keep_probability for r in keep_probabilities(cells, 300.0).collect()}
    assert part == {"a": 0.19, "b": 1.0, "c": 1.0, "d": 0.0}
    assert [r.keep_probability for r in keep_probabilities(cells, 1200.0).orderBy("source").collect()] == [1.0, 1.0, 1.0, 0.0]


def test_small_tables_are_sampled_at_the_wanted_share(spark):
    docs = spark.createDataFrame([(i, f"word{i} " * 20, "a", "en") for i in range(400)], "doc_id long, text string, source string, lang string")
    assert 70 < sample_mix(docs, share=0.25).count() < 130


def test_pipeline_stages_on_odd_rows(spark, tmp_path):
    """Made-up rows with NULLs, empty texts, repeats and columns named like the stages' own."""
    prose = "the quick brown fox jumps over the lazy dog while the old farmer looks at the sky and waits for rain"
    rows = [(1, prose, "en", "a", 1.5, True), (1, prose, "en", "a", 1.5, True), (2, None, None, None, None, None), (3, "", "en", "b", 0.0, False),
            (None, prose + " today", None, "a", 2.0, None), (4, "word " * 60_000, "en", "b", 3.0, True)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, quality_score double, fp boolean")
    tables = {"documents": docs, "labels": spark.createDataFrame([(1, 1, 0), (9, None, 1)], "doc_id long, quality int, toxic int"),
              "benchmark": spark.createDataFrame([(1, "who wrote the old farmer and the sea"), (2, None)], "item_id long, text string")}
    for name, table in tables.items():
        table.write.parquet(f"{tmp_path}/{name}.parquet")
    for given in (docs, docs.limit(0)):
        for _, stage in corpus_pipeline.STAGES:
            found = stage(spark, given, str(tmp_path))
            assert found.columns[:6] == docs.columns
            kept = found.select("doc_id", "quality_score").distinct().collect()
            assert {tuple(r) for r in kept} <= {(r[0], r[4]) for r in rows} and found.count() <= given.count()


def test_pipeline_keeps_the_columns_and_filters(spark, small):
    given = spark.read.parquet(f"{small}/documents.parquet")
    result = corpus_pipeline.run(spark, small)
    assert result.columns == [*given.columns, "keep_probability"]
    assert 0 < result.count() == result.select("doc_id").distinct().count() < given.count()
