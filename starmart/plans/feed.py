"""Changes to the catalogue: the daily rating feed and merged or withdrawn title ids.

``latest_observations`` picks each title's newest feed row by
(dump_ts, ingested_at, numVotes, averageRating) with one max-of-struct
aggregation, so late and repeated rows can never replace a newer one and the
result does not depend on arrival order. ``merge_ratings`` upserts those into the
current ratings; ``apply_redirects`` re-keys or deletes rows of child tables
for redirected ids. Approximate counts and quantiles are for inputs too large
to count exactly per group.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.functions.buckets import utc_month
from starmart.plans.collaboration import edges_of
from starmart.plans.participation import dated_participations
from starmart.plans.warehouse import Warehouse
from starmart.session import work_root
from starmart.sources.catalog import RawTables, table_path
from starmart.sources.versions import current_version, replace_table


def latest_observations(feed: DataFrame) -> DataFrame:
    """Per title: the newest observation and the number of feed rows."""
    newest = F.max(F.struct("dump_ts", "ingested_at", "numVotes", "averageRating")).alias("_last")
    return feed.groupBy("tconst").agg(newest, F.count(F.lit(1)).alias("observations")).select(
        "tconst", "_last.averageRating", "_last.numVotes", "_last.dump_ts", "observations")


def merge_ratings(current: DataFrame, feed: DataFrame) -> DataFrame:
    """Upsert the feed into current ratings: feed titles take their latest observation.

    Titles only in ``current`` keep their row (the one with most votes, then the
    highest rating, if repeated). Applying the same feed again changes nothing.
    """
    kept = current.groupBy("tconst").agg(F.max(F.struct("numVotes", "averageRating")).alias("_c")).select(
        "tconst", F.col("_c.averageRating").alias("cur_rating"), F.col("_c.numVotes").alias("cur_votes"))
    latest = latest_observations(feed).select("tconst", F.col("averageRating").alias("new_rating"),
                                              F.col("numVotes").alias("new_votes"), F.lit(True).alias("_in_feed"))
    merged = kept.join(latest, "tconst", "full_outer")
    from_feed = F.coalesce(F.col("_in_feed"), F.lit(False))
    return merged.select(
        "tconst",
        F.when(from_feed, F.col("new_rating")).otherwise(F.col("cur_rating")).alias("averageRating"),
        F.when(from_feed, F.col("new_votes")).otherwise(F.col("cur_votes")).alias("numVotes"),
        F.when(from_feed, F.lit("feed")).otherwise(F.lit("current")).alias("source"))


def merge_ratings_in_place(spark: SparkSession, table: str, feed: DataFrame) -> DataFrame:
    """Merge ``feed`` into the versioned ratings table at ``table`` and make the result its current version.

    A failed write leaves the old version in use.
    """
    current = spark.read.parquet(current_version(spark, table))
    return replace_table(table, merge_ratings(current.select("tconst", "averageRating", "numVotes"), feed))


def rating_history(feed: DataFrame) -> DataFrame:
    """Each title's ratings as dated versions: a version lasts while the rating stays the same.

    One observation counts per title and dump: the one ingested last, then with most votes, then the highest
    rating. Late, repeated and reordered rows therefore change nothing. A title has one such row per dump, so the
    windows over a title stay small however often its rows repeat.
    """
    counted = (feed.groupBy("tconst", "dump_ts").agg(F.max(F.struct("ingested_at", "numVotes", "averageRating")).alias("o"))
               .select("tconst", "dump_ts", "o.numVotes", "o.averageRating"))
    in_time = Window.partitionBy("tconst").orderBy("dump_ts")
    changed = ~F.col("averageRating").eqNullSafe(F.lag("averageRating").over(in_time))
    numbered = counted.withColumn("_new", changed.cast("int")).withColumn("version", F.sum("_new").over(in_time).cast("int"))
    versions = numbered.groupBy("tconst", "version").agg(
        F.first("averageRating").alias("averageRating"), F.min("dump_ts").alias("valid_from"),
        F.max_by("numVotes", "dump_ts").alias("numVotes"), F.count(F.lit(1)).alias("observations"))
    following = F.lead("valid_from").over(Window.partitionBy("tconst").orderBy("version"))
    return versions.select("tconst", "version", "averageRating", "valid_from", following.alias("valid_to"), "numVotes",
                           "observations")


def redirect_map(redirects: DataFrame) -> DataFrame:
    """old id -> new id (NULL for a withdrawal); the latest change of an id wins."""
    latest = redirects.groupBy("old_tconst").agg(F.max(F.struct("changed_at", "new_tconst")).alias("_r"))
    return latest.select("old_tconst", F.col("_r.new_tconst").alias("new_tconst"))


def apply_redirects(df: DataFrame, columns: Sequence[str], redirects: DataFrame) -> DataFrame:
    """Re-key ``columns`` through the redirect map; drop rows that reference a withdrawn id.

    Each change applies once (no chains). Rows that collide after re-keying are
    all kept.
    """
    out = df
    for i, col in enumerate(columns):
        m = redirects.select(F.col("old_tconst").alias(f"_old{i}"), F.col("new_tconst").alias(f"_new{i}"))
        out = (out.join(m, out[col] == m[f"_old{i}"], "left")
               .where(F.col(f"_old{i}").isNull() | F.col(f"_new{i}").isNotNull())
               .withColumn(col, F.coalesce(F.col(f"_new{i}"), F.col(col)))
               .drop(f"_old{i}", f"_new{i}"))
    return out.select(*df.columns)


# Id columns of each child table that follow a title redirect.
REDIRECTED_COLUMNS: dict[str, list[str]] = {
    "title_principals": ["tconst"],
    "title_episode": ["tconst", "parentTconst"],
    "title_ratings": ["tconst"],
    "title_akas": ["titleId"],
    "title_crew": ["tconst"],
}


def cascade_redirects(raw: RawTables, out_root: str,
                      columns: Mapping[str, Sequence[str]] = REDIRECTED_COLUMNS) -> dict[str, str]:
    """Rewrite every child table through the redirect log and write it under ``out_root``."""
    mapping = redirect_map(raw.title_redirects)
    written = {}
    for table, cols in columns.items():
        path = table_path(out_root, table, "{name}")
        apply_redirects(raw[table], cols, mapping).write.mode("overwrite").parquet(path)
        written[table] = path
    return written


def approx_feed_distinct_titles(feed: DataFrame, rsd: float = 0.01) -> DataFrame:
    month = utc_month("dump_ts").alias("month_start")
    return feed.groupBy(month).agg(F.count(F.lit(1)).alias("observations"),
                                   F.approx_count_distinct("tconst", rsd).alias("approx_titles"))


def approx_decade_participants(dated: DataFrame, rsd: float = 0.01) -> DataFrame:
    return dated.groupBy("decade").agg(F.approx_count_distinct("sk_person", rsd).alias("approx_participants"),
                                       F.count(F.lit(1)).alias("total_participations"))


def approx_collaboration_quantiles(edges: DataFrame, accuracy: int = 10000) -> DataFrame:
    q = F.percentile_approx("shared_titles_count", [0.25, 0.5, 0.75], accuracy)
    return edges.groupBy("genre").agg(F.count(F.lit(1)).alias("pairs"), q.alias("_q")).select(
        "genre", "pairs", F.col("_q")[0].cast("long").alias("q1"), F.col("_q")[1].cast("long").alias("q2"),
        F.col("_q")[2].cast("long").alias("q3"))


# -- queries over a raw root ---------------------------------------------------------


def ratings_merge_upsert(spark: SparkSession, root: str) -> DataFrame:
    """Copy the current ratings to a working table and merge the whole feed into it in place."""
    raw = RawTables(spark, root)
    table = table_path(work_root(spark, "ratings"), "title_ratings", "{name}")
    replace_table(table, raw.title_ratings)
    return merge_ratings_in_place(spark, table, raw.rating_feed)


def title_rating_history(spark: SparkSession, root: str) -> DataFrame:
    """Write the rating history of every title in the feed as a table and return it."""
    table = table_path(work_root(spark, "rating-history"), "title_rating_history", "{name}")
    return replace_table(table, rating_history(RawTables(spark, root).rating_feed))


def cascade_title_redirects(spark: SparkSession, root: str) -> DataFrame:
    """Rewrite the child tables through the redirect log; return the rewritten credits."""
    written = cascade_redirects(RawTables(spark, root), work_root(spark, "redirects"))
    return spark.read.parquet(written["title_principals"])


def approx_feed_distinct_titles_query(spark: SparkSession, root: str) -> DataFrame:
    return approx_feed_distinct_titles(RawTables(spark, root).rating_feed)


def approx_decade_participants_query(spark: SparkSession, root: str) -> DataFrame:
    return approx_decade_participants(dated_participations(Warehouse.shared(spark, root)))


def approx_collaboration_quantiles_query(spark: SparkSession, root: str) -> DataFrame:
    return approx_collaboration_quantiles(edges_of(Warehouse.shared(spark, root)))
