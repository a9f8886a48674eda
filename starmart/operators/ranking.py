"""Distributed ranking: dense keys and top-n per group.

``dense_rank_keys`` numbers the distinct values of a column 1..n in code-point
order without sending them through one task: the values are range-partitioned,
sorted inside each partition and numbered by position, and each partition adds
the number of values in the partitions before it. The numbered values are
checkpointed to reliable storage first, so the sampled range boundaries are
fixed and a recomputation after executor loss cannot renumber them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.session import ensure_checkpoint_dir, shuffled


def dense_rank_keys(df: DataFrame, key: str, rank_col: str = "rank",
                    partitions: int | None = None) -> DataFrame:
    """Distinct non-NULL values of ``key`` with their 1-based rank in ascending order."""
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    n_parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = df.select(F.col(key)).where(F.col(key).isNotNull()).distinct()
    numbered = (keys.repartitionByRange(n_parts, F.col(key).asc())
                .sortWithinPartitions(key)
                .withColumn("_part", F.spark_partition_id())
                .withColumn("_pos", F.monotonically_increasing_id() - F.shiftleft(F.spark_partition_id().cast("long"), 33))
                .checkpoint(eager=True))
    # One row per partition, so this ordering window is bounded by the partition count.
    sizes = numbered.groupBy("_part").agg(F.count(F.lit(1)).alias("_size"))
    offsets = sizes.withColumn(
        "_offset",
        F.coalesce(F.sum("_size").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    return (numbered.join(F.broadcast(offsets.select("_part", "_offset")), "_part")
            .select(F.col(key), (F.col("_offset") + F.col("_pos") + 1).cast("long").alias(rank_col)))


def dense_group_key(df: DataFrame, key: str, prefix: str, out: str,
                    candidates: DataFrame | None = None) -> DataFrame:
    """Add ``out`` = ``prefix`` + dense rank of ``key`` among ``candidates`` (default ``df``)."""
    ranks = dense_rank_keys(candidates if candidates is not None else df, key, "_grp_rank")
    return (df.join(shuffled(ranks), key, "left")
            .withColumn(out, F.concat(F.lit(prefix), F.col("_grp_rank").cast("string")))
            .drop("_grp_rank"))


def top_n_per_group(df: DataFrame, by: Sequence[str], order: Sequence[Column], n: int,
                    rank_col: str = "rank") -> DataFrame:
    """The first ``n`` rows of each group of ``by`` in ``order``, numbered 1..n.

    ``order`` must end in a unique key so ties cannot depend on row order. The
    filter on ``row_number`` becomes a window group limit that keeps only n rows
    per group in every task before the shuffle, also when ``by`` is empty.
    """
    w = Window.partitionBy(*by).orderBy(*order) if by else Window.orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= n)
