"""Dimensional-modelling operators over arbitrary column names.

These are the building blocks of the warehouse: exploding list columns,
value dimensions with ordered surrogate keys, bridge weights, grain-aware sums
and weighted allocation over a bridge, and co-occurrence pairs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.functions.lists import json_string_list, split_list
from starmart.operators.ranking import dense_rank_keys
from starmart.session import shuffled


def explode_list(df: DataFrame, col: str, out: str, sep: str = ",") -> DataFrame:
    """One row per token of a separated list; NULL lists give no row.

    Tokens are not trimmed or de-duplicated: a repeated token gives two rows.
    """
    return df.withColumn(out, F.explode(split_list(col, sep)))


def list_weight(col: str, sep: str = ",") -> Column:
    """Weight of each row that ``explode_list`` makes of a list: 1 / its length, without counting the rows."""
    return F.lit(1.0) / F.size(split_list(col, sep))


def value_dimension(values: DataFrame, col: str, prefix: str, name_col: str, key_col: str) -> DataFrame:
    """Distinct values of ``col`` keyed ``prefix`` + 1..n in code-point order."""
    ranked = dense_rank_keys(values, col, "_n")
    return ranked.select(F.col(col).alias(name_col),
                         F.concat(F.lit(prefix), F.col("_n").cast("string")).alias(key_col))


def bridge_weights(df: DataFrame, owner: str | Sequence[str], out: str) -> DataFrame:
    """Weight every row 1 / (rows of its owner), so each owner's weights sum to 1.

    The row counts come from a partial aggregation joined back on the owner, not
    from a window, so an owner with very many rows is not gathered into one task.
    NULL owners are counted as one owner, as a window would.
    """
    owners = [owner] if isinstance(owner, str) else list(owner)
    keys = [f"_owner{i}" for i in range(len(owners))]
    counts = (df.groupBy(*[F.col(o).alias(k) for o, k in zip(owners, keys)])
              .agg((F.lit(1.0) / F.count(F.lit(1))).alias(out)))
    cond = [F.col(o).eqNullSafe(F.col(k)) for o, k in zip(owners, keys)]
    return df.join(shuffled(counts), cond).drop(*keys)


def explode_json_list(df: DataFrame, col: str, out: str | None = None, rank_col: str = "char_rank") -> DataFrame:
    """One row per element of a JSON list of strings, with its 1-based position.

    NULL and ``[]`` give one row with a NULL element and rank 1; text that is not
    a JSON list of strings gives one row holding the raw text.
    """
    out = out or col
    exploded = df.select("*", F.posexplode_outer(json_string_list(col)).alias("_pos", "_elem"))
    return (exploded.drop(col)
            .withColumn(out, F.col("_elem"))
            .withColumn(rank_col, (F.coalesce(F.col("_pos"), F.lit(0)) + 1).cast("int"))
            .drop("_pos", "_elem"))


def sum_at_grain(df: DataFrame, by: Sequence[str], grain: str, measure: str, out: str) -> DataFrame:
    """Sum a measure counted once per grain key (its largest value) within each group.

    A measure repeated on several rows of one grain key (votes of an episode on
    each of its credit rows) is taken once, so repeating rows leaves the result
    unchanged.
    """
    per_grain = df.groupBy(*by, grain).agg(F.max(measure).alias("_m"))
    return per_grain.groupBy(*by).agg(F.sum("_m").alias(out))


def weighted_allocation(fact: DataFrame, bridge: DataFrame, key: str, measure: str, weight: str,
                        by: Sequence[str], out: str) -> DataFrame:
    """Split a measure over the bridge members of its key by their weights.

    Weights of a key sum to 1, so the allocated totals add up to the measure's
    total over keys that have bridge rows.
    """
    joined = fact.join(bridge, key)
    return joined.groupBy(*by).agg(F.sum(F.col(measure) * F.col(weight)).alias(out))


def co_occurrence(df: DataFrame, basket: str, item: str, by: Sequence[str] = (),
                  left: str = "item1", right: str = "item2", count_col: str = "baskets") -> DataFrame:
    """Unordered pairs of different items sharing a basket, with the number of baskets.

    ``left`` is the smaller item in code-point order. The input is reduced to
    distinct (by, basket, item) first; pairs come from an equi self-join on the
    basket, which adaptive execution splits when one basket is very large, and
    are counted with a partial aggregation before the shuffle.
    """
    keys = [*by, basket]
    members = df.select(*keys, item).distinct()
    a = members.select(*keys, F.col(item).alias(left))
    b = members.select(*keys, F.col(item).alias(right))
    pairs = a.join(shuffled(b), keys).where(F.col(left) < F.col(right))
    return pairs.groupBy(*by, left, right).agg(F.count(F.lit(1)).alias(count_col))
