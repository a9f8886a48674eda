"""The series dimension with every earlier version of a changed series.

Each load compares the series with their last known state: a series that
differs gets a new version, one that left the scope keeps its last version,
which is no longer current. Loading the same state again changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.plans.title_dump import load_title_lines
from starmart.plans.warehouse import SeriesScope, series_in_scope
from starmart.session import work_root
from starmart.sources.catalog import RawTables
from starmart.sources.versions import current_version, replace_table

ATTRIBUTES = ["primaryTitle", "originalTitle", "startYear", "endYear", "runtimeMinutes", "genres"]
HISTORY_SCHEMA = ("sk_title string, version int, primaryTitle string, originalTitle string, startYear int, endYear int, "
                  "runtimeMinutes int, genres string, is_current boolean")


def with_title_dump(titles: DataFrame, loaded: DataFrame) -> DataFrame:
    """``titles`` after a dump: each loaded title replaces its row or is added, all others stay.

    Of several loaded rows of a title, the one with the greatest file and line number counts.
    """
    values = [c for c in titles.columns if c != "tconst"]
    newest = (loaded.where("outcome = 'loaded'").groupBy("tconst")
              .agg(F.max(F.struct("file", "line_no", *values)).alias("_row"))
              .select("tconst", *[F.col(f"_row.{c}").alias(c) for c in values]))
    return titles.join(newest, "tconst", "left_anti").unionByName(newest)


def next_versions(history: DataFrame, series: DataFrame) -> DataFrame:
    """``history`` after ``series``, with the columns of the title table, became the state of all series.

    Texts are compared exactly, and NULL equals NULL. A series that comes back after it left gets a new version. Of
    several rows with one id, the smallest counts.
    """
    state = series.groupBy(F.col("tconst").alias("sk_title")).agg(F.min(F.struct(*ATTRIBUTES)).alias("_new"))
    newest = F.max("version").over(Window.partitionBy("sk_title"))
    both = history.withColumn("_newest", F.col("version") == newest).join(state, "sk_title", "full_outer")
    holds = F.coalesce(F.col("is_current") & F.struct(*ATTRIBUTES).eqNullSafe(F.col("_new")), F.lit(False))
    kept = F.when(F.col("version").isNotNull(), F.struct("version", *ATTRIBUTES, holds.alias("is_current")))
    is_news = F.col("_new").isNotNull() & F.coalesce("_newest", F.lit(True)) & ~holds
    added = F.when(is_news, F.struct((F.coalesce("version", F.lit(0)) + 1).alias("version"),
                                     *[F.col(f"_new.{c}").alias(c) for c in ATTRIBUTES], F.lit(True).alias("is_current")))
    return both.select("sk_title", F.inline(F.array_compact(F.array(kept, added))))


def record_titles(table: str, titles: DataFrame, scope: SeriesScope = SeriesScope()) -> DataFrame:
    """Bring the history stored at ``table`` up to date with all ``titles`` and return it; the first call creates it."""
    spark = titles.sparkSession
    stored = current_version(spark, table)
    history = spark.createDataFrame([], HISTORY_SCHEMA) if stored is None else spark.read.schema(HISTORY_SCHEMA).parquet(stored)
    return replace_table(table, next_versions(history, series_in_scope(titles, scope)))


def dim_title_history(spark: SparkSession, root: str) -> DataFrame:
    """The series of ``root`` and what its later title dump changed, one row per version of a series."""
    work, titles = work_root(spark, "title-history"), RawTables(spark, root).title_basics
    loaded = load_title_lines(spark.read.parquet(f"{root}/title_dump_lines.parquet"), f"{work}/loaded")
    record_titles(f"{work}/history", titles)
    return record_titles(f"{work}/history", with_title_dump(titles, loaded))
