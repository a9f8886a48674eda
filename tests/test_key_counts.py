"""Counting keys takes no more memory in a task when the table grows."""

from __future__ import annotations

from starmart.plans.quality import duplicate_keys, key_counts


def test_keys_are_counted_in_parts_that_do_not_grow(spark):
    rows = [(f"k{i}", i % 3) for i in range(300)] + [("k7", 1)] * 2 + [(None, 1)] * 3
    df = spark.createDataFrame(rows, "k string, n int")
    counts = key_counts(df, ["k", "n"], rows_per_partition=50)
    assert counts.rdd.getNumPartitions() == 7 and counts.count() == 301
    # Nothing is counted before rows are dealt out by key.
    plan = key_counts(df, ["k", "n"])._jdf.queryExecution().executedPlan().toString()
    assert "HashAggregate" in plan and "HashAggregate" not in plan[plan.index("Exchange"):]
    assert {tuple(r) for r in duplicate_keys(df, "t", ["k", "n"]).collect()} == {("t", "k7|1", 3), ("t", "\\N|1", 3)}
