"""Stored tables that are replaced as a whole, without a moment in which they are missing.

A new version is written to a folder of its own. Only when it is complete does a
log beside it name that folder as the current one, so readers keep the old
version until then, and for good if the write fails.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.sources.sinks import path_exists


def current_version(spark: SparkSession, root: str) -> str | None:
    """Folder of the version in use, None before the first one."""
    log = f"{root}/versions"
    if not path_exists(spark, log):
        return None
    return spark.read.parquet(log).orderBy(F.desc("number")).first()["folder"]


def switch_version(spark: SparkSession, root: str, folder: str) -> None:
    """Make ``folder``, which must be complete, the version in use."""
    log = f"{root}/versions"
    number = spark.read.parquet(log).count() if path_exists(spark, log) else 0
    entry = spark.range(1).select(F.lit(number).cast("long").alias("number"), F.lit(folder).alias("folder"))
    entry.coalesce(1).write.mode("append").parquet(log)


def replace_table(root: str, df: DataFrame) -> DataFrame:
    """Write ``df`` as the new version of the table at ``root``; it may be computed from the old one."""
    spark, folder = df.sparkSession, f"{root}/data-{uuid.uuid4().hex}"
    df.write.parquet(folder)
    switch_version(spark, root, folder)
    return spark.read.parquet(folder)
