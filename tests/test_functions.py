"""Column expressions on small rows built here, including odd ones."""

from __future__ import annotations

from pyspark.sql import functions as F

from starmart.functions import bucketize, half_even_ratio, json_string_list, rint_round, split_list, tenths


def test_half_even_ratio_rounds_ties_to_even(spark):
    rows = [(5, 2), (7, 2), (1, 3), (2, 3), (125, 1000), (135, 1000), (0, 7), (9, 0)]
    df = spark.createDataFrame(rows, "num long, den long")
    got = [r[0] for r in df.select(half_even_ratio("num", "den", 0)).collect()]
    assert got == [2.0, 4.0, 0.0, 1.0, 0.0, 0.0, 0.0, None]
    got2 = [r[0] for r in df.select(half_even_ratio("num", "den", 2)).collect()]
    assert got2 == [2.5, 3.5, 0.33, 0.67, 0.12, 0.14, 0.0, None]


def test_tenths_and_rint(spark):
    df = spark.createDataFrame([(6.4,), (10.9,), (0.1,), (None,)], "x double")
    assert [r[0] for r in df.select(tenths("x")).collect()] == [64, 109, 1, None]
    df2 = spark.createDataFrame([(0.125,), (0.375,), (2.5,), (3.5,)], "x double")
    assert [r[0] for r in df2.select(rint_round("x", 2)).collect()] == [0.12, 0.38, 2.5, 3.5]
    assert [r[0] for r in df2.select(rint_round("x", 0)).collect()] == [0.0, 0.0, 2.0, 4.0]


def test_split_list_keeps_tokens_as_written(spark):
    # Made-up lists with a repeated token, spaces and an empty element.
    df = spark.createDataFrame([("actor,actor",), (" a,b ",), ("x,,y",), (None,), ("a.b",)], "s string")
    got = [r[0] for r in df.select(split_list("s")).collect()]
    assert got == [["actor", "actor"], [" a", "b "], ["x", "", "y"], None, ["a.b"]]


def test_json_string_list_keeps_invalid_text_whole(spark):
    # Made-up character lists: valid, escaped, empty, bare text, malformed and non-string lists.
    texts = ['["A","B"]', '["x \\"q\\" y"]', "[]", "Self", '["A",]', None, '["A"] junk', "[1,2]",
             ' [ "sp" ] ', '["é\\u00e9"]']
    df = spark.createDataFrame([(t,) for t in texts], "c string")
    got = [r[0] for r in df.select(json_string_list("c")).collect()]
    assert got == [["A", "B"], ['x "q" y'], [], ["Self"], ['["A",]'], None, ['["A"] junk'], ["[1,2]"], ["sp"],
                   ["éé"]]


def test_bucketize_is_right_closed(spark):
    df = spark.createDataFrame([(y,) for y in [1979, 1980, 1999, 2000, 2012, 2013, None]], "y int")
    labels = bucketize("y", [float("-inf"), 1979, 1999, 2012, float("inf")], ["a", "b", "c", "d"])
    assert [r[0] for r in df.select(labels).collect()] == ["a", "b", "b", "c", "c", "d", None]
    out_of_range = spark.createDataFrame([(0,), (5,), (6,)], "n int").select(bucketize("n", [0, 5], ["low"]))
    assert [r[0] for r in out_of_range.collect()] == [None, "low", None]


def test_struct_min_puts_nulls_first(spark):
    df = spark.createDataFrame([("k", "b", None), ("k", None, "j"), ("k", "a", "z")], "k string, c string, j string")
    row = df.groupBy("k").agg(F.min(F.struct("c", "j")).alias("m")).first()
    assert row.m.c is None and row.m.j == "j"
