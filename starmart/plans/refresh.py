"""Bringing a built warehouse up to date with merged and withdrawn titles and the newest ratings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.lists import split_list
from starmart.plans.feed import apply_redirects, merge_ratings, redirect_map
from starmart.plans.warehouse import WAREHOUSE_TABLES, Warehouse
from starmart.session import work_root
from starmart.sources.catalog import RawTables, table_path
from starmart.sources.versions import switch_version

MEASURES = {"num_episodes": "episodes", "total_votes": "votes", "avg_rating": "rating"}


def redirect_lists(df: DataFrame, column: str, redirects: DataFrame) -> DataFrame:
    """Re-key the ids in a comma-separated ``column``, in their order; withdrawn ones go, and an emptied list is NULL.

    Each distinct list is rewritten once, and only lists that change are joined back.
    """
    ids = (df.where(F.col(column).isNotNull()).select(F.col(column).alias("_list")).distinct()
           .select("_list", F.posexplode(split_list("_list")).alias("_i", "old_tconst"))
           .join(redirects.withColumn("_hit", F.lit(True)), "old_tconst", "left"))
    kept = F.when(F.col("_hit").isNull() | F.col("new_tconst").isNotNull(),
                  F.struct("_i", F.coalesce("new_tconst", "old_tconst").alias("id")))
    rewritten = F.array_join(F.array_sort(F.collect_list(kept))["id"], ",")
    changed = (ids.groupBy("_list").agg(F.max("_hit").alias("_hit"), F.nullif(rewritten, F.lit("")).alias("_new"))
               .where("_hit"))
    return (df.join(changed, df[column] == changed["_list"], "left")
            .withColumn(column, F.when(F.col("_hit"), F.col("_new")).otherwise(F.col(column))).select(*df.columns))


def updated_tables(raw: RawTables) -> dict[str, DataFrame]:
    """The warehouse's five inputs after all title redirects and the whole rating feed.

    A merged title's own rows go, and what refers to it follows to the new id.
    """
    moved = redirect_map(raw.title_redirects)
    old = moved.select(F.col("old_tconst").alias("tconst"))

    def without_old(table: str) -> DataFrame:
        return raw[table].join(old, "tconst", "left_anti")

    ratings = merge_ratings(apply_redirects(raw.title_ratings, ["tconst"], moved), without_old("rating_feed"))
    return {"title_basics": without_old("title_basics"),
            "title_episode": apply_redirects(without_old("title_episode"), ["parentTconst"], moved),
            "title_principals": apply_redirects(raw.title_principals, ["tconst"], moved),
            "name_basics": redirect_lists(raw.name_basics, "knownForTitles", moved),
            "title_ratings": ratings.select("tconst", "averageRating", "numVotes")}


def season_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Seasons of two ``fact_series_performance`` tables whose episodes, votes or rating differ."""
    def seasons(perf: DataFrame, when: str) -> DataFrame:
        measures = [F.col(c).alias(f"{name}_{when}") for c, name in MEASURES.items()]
        return perf.select("sk_season_id", *measures).distinct().withColumn(f"_{when}", F.lit(True))

    both = seasons(before, "before").join(seasons(after, "after"), "sk_season_id", "full_outer")
    change = (F.when(F.col("_before").isNull(), "added").when(F.col("_after").isNull(), "removed")
              .when(~F.struct(*[f"{n}_before" for n in MEASURES.values()])
                    .eqNullSafe(F.struct(*[F.col(f"{n}_after").alias(f"{n}_before") for n in MEASURES.values()])), "changed"))
    return both.withColumn("change", change).where(F.col("change").isNotNull()).select(
        "sk_season_id", "change", *[f"{n}_{when}" for n in MEASURES.values() for when in ("before", "after")])


def refresh(spark: SparkSession, raw: RawTables, root: str, before: DataFrame, work: str) -> DataFrame:
    """Build all tables anew in ``work``, make them the current version of the warehouse at ``root``, report changes.

    The old version stays in use if anything fails before the last table is written.
    """
    for name, df in updated_tables(raw).items():
        df.write.parquet(table_path(f"{work}/inputs", name))
    fresh = Warehouse(RawTables(spark, f"{work}/inputs"), store=f"{work}/warehouse")
    for name in WAREHOUSE_TABLES:
        fresh.table(name)
    switch_version(spark, root, f"{work}/warehouse")
    return season_changes(before, fresh.fact_series_performance)


def refresh_warehouse(spark: SparkSession, root: str) -> DataFrame:
    """Put the warehouse of ``root`` in use, refresh it, and return the seasons whose figures changed."""
    built, work = Warehouse.shared(spark, root), work_root(spark, "refresh")
    switch_version(spark, f"{work}/current", built.build_all())
    return refresh(spark, RawTables(spark, root), f"{work}/current", built.fact_series_performance, work)
