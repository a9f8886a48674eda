"""Exact percentiles of integer-valued measures from their value histogram.

A per-group exact median usually gathers every value of the group into one
task. Pair strengths, career spans and similar measures are small integers
with many repeats, so each group is first reduced to (value, count) with a
partial aggregation; the percentile is then read off the cumulative counts. The
result equals linear interpolation at position p * (n - 1) of the sorted values.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def value_histogram(df: DataFrame, by: Sequence[str], value: str) -> DataFrame:
    """Rows (by, value, _c, _cum, _n): count, running count in value order, and group size."""
    hist = df.where(F.col(value).isNotNull()).groupBy(*by, value).agg(F.count(F.lit(1)).alias("_c"))
    group = Window.partitionBy(*by) if by else Window.partitionBy(F.lit(0))
    running = group.orderBy(value).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (hist.withColumn("_cum", F.sum("_c").over(running))
            .withColumn("_n", F.sum("_c").over(group.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))))


def _value_at(index, value: str):
    """Aggregate: the value at 0-based position ``index`` of the sorted group."""
    return F.min(F.when(F.col("_cum") > index, F.col(value)))


def histogram_percentiles(hist: DataFrame, by: Sequence[str], value: str,
                          percentiles: Mapping[str, float]) -> DataFrame:
    """Exact interpolated percentiles per group from ``value_histogram`` rows.

    Returns (by..., n, <name> for each percentile) with doubles.
    """
    n = F.col("_n")
    aggs = [F.max("_n").alias("n")]
    for name, p in percentiles.items():
        pos = (n - 1).cast("double") * F.lit(float(p))
        lo, hi = F.floor(pos), F.ceil(pos)
        aggs += [_value_at(lo, value).alias(f"_{name}_lo"), _value_at(hi, value).alias(f"_{name}_hi"),
                 F.max(pos - lo).alias(f"_{name}_f")]
    out = hist.groupBy(*by).agg(*aggs)
    cols = [*by, "n"]
    for name in percentiles:
        lo_v, hi_v, frac = F.col(f"_{name}_lo"), F.col(f"_{name}_hi"), F.col(f"_{name}_f")
        out = out.withColumn(name, lo_v.cast("double") + (hi_v - lo_v).cast("double") * frac)
        cols.append(name)
    return out.select(*cols)


def exact_percentiles(df: DataFrame, by: Sequence[str], value: str,
                      percentiles: Mapping[str, float]) -> DataFrame:
    """Exact interpolated percentiles of an integer column per group."""
    return histogram_percentiles(value_histogram(df, by, value), by, value, percentiles)
