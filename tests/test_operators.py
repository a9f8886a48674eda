"""Operators against brute-force Python on rows built here, odd rows included."""

from __future__ import annotations

import itertools
import random
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from starmart.operators.modeling import (
    bridge_weights,
    co_occurrence,
    explode_json_list,
    explode_list,
    sum_at_grain,
    value_dimension,
    weighted_allocation,
)
from starmart.operators.quantiles import exact_percentiles
from starmart.operators.ranking import dense_rank_keys, top_n_per_group


def _keys():
    rng = random.Random(7)
    alphabet = ["a", "b", "Z", "0", "9", "é", "ß", "中", " ", "_"]
    keys = ["".join(rng.choice(alphabet) for _ in range(rng.randint(0, 6))) for _ in range(400)]
    return keys + keys[:50] + ["tt0000101", "tt10004711", "tt9", "nm1"]


def test_dense_rank_matches_code_point_order(spark):
    keys = _keys()
    df = spark.createDataFrame([(k,) for k in keys] + [(None,)], "k string")
    expected = {k: i + 1 for i, k in enumerate(sorted(set(keys)))}
    for parts in (1, 3, 16):
        got = {r.k: r.rank for r in dense_rank_keys(df.repartition(5), "k", "rank", partitions=parts).collect()}
        assert got == expected


def test_value_dimension_prefix(spark):
    df = spark.createDataFrame([("drama",), ("Drama",), ("Comedy",), ("Drama",)], "g string")
    got = sorted(tuple(r) for r in value_dimension(df, "g", "gen_", "genre_nm", "sk_genre").collect())
    assert got == [("Comedy", "gen_1"), ("Drama", "gen_2"), ("drama", "gen_3")]


def test_top_n_per_group_breaks_ties_by_key(spark):
    rows = [("g1", "b", 5), ("g1", "a", 5), ("g1", "c", 7), ("g2", "x", 1), ("g1", "d", 1)]
    df = spark.createDataFrame(rows, "g string, k string, v int")
    got = top_n_per_group(df, ["g"], [F.desc("v"), F.asc("k")], 2).select("g", "rank", "k").collect()
    assert sorted(tuple(r) for r in got) == [("g1", 1, "c"), ("g1", 2, "a"), ("g2", 1, "x")]
    overall = top_n_per_group(df, [], [F.desc("v"), F.asc("k")], 3).orderBy("rank").select("k").collect()
    assert [r.k for r in overall] == ["c", "a", "b"]


def test_co_occurrence_equals_pair_loops(spark):
    rng = random.Random(3)
    rows = [(f"t{rng.randint(0, 30)}", f"p{rng.randint(0, 40)}", f"g{rng.randint(0, 2)}") for _ in range(600)]
    df = spark.createDataFrame(rows, "t string, p string, g string")
    expected = Counter()
    members = {}
    for t, p, g in set(rows):
        members.setdefault((g, t), set()).add(p)
    for (g, _), people in members.items():
        for a, b in itertools.combinations(sorted(people), 2):
            expected[(g, a, b)] += 1
    got = {(r.g, r.item1, r.item2): r.baskets for r in co_occurrence(df, "t", "p", by=["g"]).collect()}
    assert got == dict(expected)


def test_co_occurrence_with_a_hot_basket_split_by_skew_join(spark, capsys):
    # One basket holds about a third of the rows; tiny skew thresholds make adaptive execution split it.
    # Coalescing is off so the small map side keeps several tasks, the boundaries a skew split cuts along.
    rng = random.Random(11)
    letters = "abcdefghijklmnopqrstuvwxyz0123456789"
    rows = [("hot", f"p{i}" + "".join(rng.choice(letters) for _ in range(200))) for i in range(150)] + \
           [(f"t{rng.randint(0, 60)}", f"p{rng.randint(0, 200)}") for _ in range(300)]
    expected = Counter()
    members = {}
    for t, p in set(rows):
        members.setdefault(t, set()).add(p)
    for people in members.values():
        for a, b in itertools.combinations(sorted(people), 2):
            expected[(a, b)] += 1
    settings = {"spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "256",
                "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1",
                "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256",
                "spark.sql.adaptive.coalescePartitions.enabled": "false",
                "spark.sql.autoBroadcastJoinThreshold": "-1"}
    before = {k: spark.conf.get(k, None) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        df = spark.createDataFrame(rows, "t string, p string").repartition(8)
        pairs = co_occurrence(df, "t", "p")
        got = {(r.item1, r.item2): r.baskets for r in pairs.collect()}
        capsys.readouterr()
        pairs.explain()
        plan = capsys.readouterr().out
    finally:
        for k, v in before.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)
    assert "SortMergeJoin(skew=true)" in plan
    assert got == dict(expected)


def test_exact_percentiles_match_linear_interpolation(spark):
    rng = random.Random(11)
    rows = [(f"g{rng.randint(0, 3)}", rng.randint(1, 9)) for _ in range(500)] + [("single", 4)]
    df = spark.createDataFrame(rows, "g string, v long")
    got = {r.g: r for r in exact_percentiles(df, ["g"], "v", {"q1": 0.25, "med": 0.5, "q3": 0.75}).collect()}
    for g in {g for g, _ in rows}:
        values = np.array([v for gg, v in rows if gg == g])
        assert got[g].n == len(values)
        for name, p in (("q1", 0.25), ("med", 0.5), ("q3", 0.75)):
            assert abs(getattr(got[g], name) - np.percentile(values, p * 100, method="linear")) < 1e-12


def test_bridge_weights_sum_to_one(spark):
    df = spark.createDataFrame([("a", 1), ("a", 2), ("a", 3), ("b", 1), ("c", 5), ("c", 5)], "o string, x int")
    sums = {r.o: r.s for r in bridge_weights(df, "o", "w").groupBy("o").agg(F.sum("w").alias("s")).collect()}
    assert all(abs(s - 1.0) < 1e-12 for s in sums.values()) and len(sums) == 3


def test_bridge_weights_keep_every_row_and_null_owners(spark):
    rows = [("a", 1), ("a", 1), (None, 2), (None, 3), ("b", 4)]
    df = spark.createDataFrame(rows, "o string, x int")
    got = sorted((r.o or "", r.x, r.w) for r in bridge_weights(df, "o", "w").collect())
    assert got == [("", 2, 0.5), ("", 3, 0.5), ("a", 1, 0.5), ("a", 1, 0.5), ("b", 4, 1.0)]
    multi = bridge_weights(spark.createDataFrame([("a", "x", 1), ("a", "x", 2), ("a", "y", 3)],
                                                 "o string, p string, v int"), ["o", "p"], "w")
    assert sorted((r.v, r.w) for r in multi.collect()) == [(1, 0.5), (2, 0.5), (3, 1.0)]
    assert multi.columns == ["o", "p", "v", "w"]


def test_sum_at_grain_ignores_repeated_rows(spark):
    rows = [("y", "e1", 100), ("y", "e1", 100), ("y", "e2", 100), ("z", "e3", 7)]
    df = spark.createDataFrame(rows, "y string, e string, v long")
    once = {r.y: r.s for r in sum_at_grain(df, ["y"], "e", "v", "s").collect()}
    doubled = {r.y: r.s for r in sum_at_grain(df.unionAll(df), ["y"], "e", "v", "s").collect()}
    assert once == doubled == {"y": 200, "z": 7}


def test_weighted_allocation_preserves_totals(spark):
    fact = spark.createDataFrame([("s1", 90), ("s2", 10), ("s3", 5)], "k string, v long")
    bridge = bridge_weights(spark.createDataFrame([("s1", "a"), ("s1", "b"), ("s1", "c"), ("s2", "a")],
                                                  "k string, g string"), "k", "w")
    out = weighted_allocation(fact, bridge, "k", "v", "w", ["g"], "alloc")
    assert abs(out.agg(F.sum("alloc")).first()[0] - 100.0) < 1e-9


def test_list_explodes(spark):
    # Made-up comma lists and character lists with odd entries.
    df = spark.createDataFrame([("p", "a,,a", '["x","y"]'), ("q", None, None), ("r", "b", "Host")],
                               "id string, l string, c string")
    tokens = sorted(tuple(r) for r in explode_list(df, "l", "tok").select("id", "tok").collect())
    assert tokens == [("p", ""), ("p", "a"), ("p", "a"), ("r", "b")]
    chars = sorted(tuple(r) for r in explode_json_list(df, "c", "ch", "rk").select("id", "ch", "rk").collect())
    assert chars == [("p", "x", 1), ("p", "y", 2), ("q", None, 1), ("r", "Host", 1)]
