"""Structured Streaming jobs over the daily rating feed.

The jobs are stateful streaming aggregations in update mode. Each micro-batch
emits the new complete state of the keys it touched; the sink appends those
rows to ``<target>/updates/batch_id=N`` (overwriting that one folder, so a batch
replayed after a restart writes the same files again), and the table is read as
the newest batch's row per key. ``compact_upsert_table`` stores that table as a
snapshot, after which only newer batches are read beside it. Progress and aggregation state live in the
checkpoint, so a stopped job resumes where it left off and no row is counted
twice or lost.

The aggregates are order-insensitive (max/min of structs and counts), so late
rows update their key correctly and repeated rows only add to the counts.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from starmart.functions.buckets import utc_month
from starmart.plans.feed import latest_observations
from starmart.plans.ratings import exact_mean
from starmart.plans.warehouse import Warehouse
from starmart.schemas import RAW_SCHEMAS
from starmart.session import work_root
from starmart.sources.sinks import path_exists
from starmart.sources.versions import current_version, replace_table


def read_feed_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None,
                     file_glob: str | None = None) -> DataFrame:
    """The rating feed as an unbounded stream of the Parquet files arriving in folder ``source``.

    ``file_glob`` limits the stream to matching file names, for a folder that
    also holds other tables.
    """
    reader = spark.readStream.schema(RAW_SCHEMAS["rating_feed"])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    return reader.parquet(source)


def monthly_growth_state(feed: DataFrame, lateness: str | None = None) -> DataFrame:
    """Per title and calendar month of dump_ts: first and last votes, rating range, rows.

    With ``lateness`` the stream carries a watermark on dump_ts and drops rows
    later than that; without it every late row still updates its month.
    """
    if lateness:
        feed = feed.withWatermark("dump_ts", lateness)
    month = utc_month("dump_ts").alias("month_start")
    agg = feed.groupBy("tconst", month).agg(
        F.min(F.struct("dump_ts", "numVotes")).alias("_first"),
        F.max(F.struct("dump_ts", "numVotes")).alias("_last"),
        F.min("averageRating").alias("min_rating"), F.max("averageRating").alias("max_rating"),
        F.count(F.lit(1)).alias("observations"))
    return agg.select("tconst", "month_start", F.col("_first.numVotes").alias("first_votes"),
                      F.col("_last.numVotes").alias("last_votes"),
                      (F.col("_last.numVotes") - F.col("_first.numVotes")).alias("votes_gained"),
                      "min_rating", "max_rating", "observations")


def _batch_writer(target: str):
    updates, started = f"{target.rstrip('/')}/updates", False

    def write(batch: DataFrame, batch_id: int) -> None:
        nonlocal started
        spark = batch.sparkSession
        if not started and path_exists(spark, updates):
            newest = spark.read.schema("batch_id long").parquet(updates).agg(F.max("batch_id")).first()[0]
            if newest is not None and batch_id < newest:
                raise ValueError(f"{target} holds batches up to {newest}, but the checkpoint begins at {batch_id}: "
                                 "a stream without its checkpoint needs a new target")
        started = True
        batch.write.mode("overwrite").parquet(f"{updates}/batch_id={batch_id}")

    return write


def start_upsert_stream(state: DataFrame, target: str, checkpoint: str, available_now: bool = True,
                        processing_time: str | None = None, name: str | None = None,
                        write: Callable[[DataFrame, int], None] | None = None) -> StreamingQuery:
    """Run a streaming aggregation into the versioned upsert table at ``target``, or into what ``write`` fills."""
    writer = (state.writeStream.outputMode("update")
              .option("checkpointLocation", checkpoint)
              .foreachBatch(write or _batch_writer(target)))
    if name:
        writer = writer.queryName(name)
    if processing_time:
        writer = writer.trigger(processingTime=processing_time)
    elif available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def _newest_rows(spark: SparkSession, target: str, keys: Sequence[str], schema: str) -> DataFrame:
    """For each key, its row from the newest batch that wrote it, with that ``batch_id``."""
    target, schema = target.rstrip("/"), f"{schema}, batch_id long"
    updates = spark.read.schema(schema).parquet(f"{target}/updates")
    snapshot = current_version(spark, f"{target}/snapshots")
    if snapshot is not None:
        held = spark.read.schema(schema).parquet(snapshot)
        through = held.agg(F.max("batch_id")).first()[0]
        updates = updates.where(F.col("batch_id") > F.lit(-1 if through is None else through)).unionByName(held)
    values = [c for c in updates.columns if c not in keys and c != "batch_id"]
    newest = updates.groupBy(*keys).agg(F.max(F.struct("batch_id", *values)).alias("_v"))
    return newest.select(*keys, *[F.col(f"_v.{c}").alias(c) for c in values], "_v.batch_id")


def read_upsert_table(spark: SparkSession, target: str, keys: Sequence[str], schema: str) -> DataFrame:
    """The current table: for each key, its row from the newest batch that wrote it."""
    return _newest_rows(spark, target, keys, schema).drop("batch_id")


def compact_upsert_table(spark: SparkSession, target: str, keys: Sequence[str], schema: str) -> None:
    """Store the current table as a snapshot, so that readers skip the batches that it covers.

    Run it while no stream writes to ``target``. Covered batches stay on disk, for the storage's own retention rules.
    """
    replace_table(f"{target.rstrip('/')}/snapshots", _newest_rows(spark, target, keys, schema))


LATEST_SCHEMA = "tconst string, averageRating double, numVotes bigint, dump_ts timestamp, observations bigint"
GROWTH_SCHEMA = ("tconst string, month_start timestamp, first_votes bigint, last_votes bigint, votes_gained bigint, "
                 "min_rating double, max_rating double, observations bigint")
EPISODE_SCHEMA = "tconst string, sk_season_id string, averageRating double, numVotes bigint, dump_ts timestamp"
SEASON_SCHEMA = "sk_season_id string, rated_episodes bigint, total_votes bigint, avg_rating double, latest_dump timestamp"


def run_latest_ratings(spark: SparkSession, source: str, target: str, checkpoint: str,
                       max_files_per_trigger: int | None = None, file_glob: str | None = None) -> DataFrame:
    """Process everything available in the feed, then return the latest rating per title."""
    state = latest_observations(read_feed_stream(spark, source, max_files_per_trigger, file_glob))
    start_upsert_stream(state, target, checkpoint).awaitTermination()
    return read_upsert_table(spark, target, ["tconst"], LATEST_SCHEMA)


def run_monthly_growth(spark: SparkSession, source: str, target: str, checkpoint: str,
                       max_files_per_trigger: int | None = None, lateness: str | None = None,
                       file_glob: str | None = None) -> DataFrame:
    """Process everything available in the feed, then return the monthly vote growth table."""
    state = monthly_growth_state(read_feed_stream(spark, source, max_files_per_trigger, file_glob), lateness)
    start_upsert_stream(state, target, checkpoint).awaitTermination()
    return read_upsert_table(spark, target, ["tconst", "month_start"], GROWTH_SCHEMA)


def season_figures(latest: DataFrame) -> DataFrame:
    """Per season: its observed episodes, their votes and mean rating, and the newest dump among them."""
    return latest.groupBy("sk_season_id").agg(
        F.count(F.lit(1)).alias("rated_episodes"), F.sum("numVotes").alias("total_votes"),
        exact_mean("averageRating").alias("avg_rating"), F.max("dump_ts").alias("latest_dump"))


def _season_writer(target: str, episodes: DataFrame, compact_every: int):
    """Keeps two upsert tables: the latest observation per episode, and from it the figures of each season it touches.

    A season's figures are computed anew from its episodes, never added up, so a batch that is replayed after a stop
    writes the same rows again.
    """
    latest, keys = f"{target}/episodes", ["tconst", "sk_season_id"]
    write_latest, write_seasons = _batch_writer(latest), _batch_writer(f"{target}/seasons")

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        write_latest(batch.join(episodes, "tconst").select("tconst", "sk_season_id", "averageRating", "numVotes", "dump_ts"), batch_id)
        touched = (spark.read.schema(EPISODE_SCHEMA).parquet(f"{latest}/updates/batch_id={batch_id}")
                   .select("sk_season_id").distinct())
        current = read_upsert_table(spark, latest, keys, EPISODE_SCHEMA)
        write_seasons(season_figures(current.join(touched, "sk_season_id", "left_semi")), batch_id)
        if batch_id % compact_every == compact_every - 1:
            compact_upsert_table(spark, latest, keys, EPISODE_SCHEMA)

    return write


def run_season_ratings(spark: SparkSession, source: str, dim_episode: DataFrame, target: str, checkpoint: str,
                       max_files_per_trigger: int | None = None, file_glob: str | None = None,
                       compact_every: int = 50) -> DataFrame:
    """Process everything available in the feed, then return the rating and votes of every season with observed episodes.

    An episode counts with its latest observation. Feed rows of other titles and episodes without a season count
    nowhere. Every ``compact_every`` batches, the episodes' table gets a snapshot, so a batch never reads the whole log.
    """
    episodes = (dim_episode.where("sk_season is not null")
                .select(F.col("sk_episode").alias("tconst"), F.concat("sk_title", F.lit("_s"), "sk_season").alias("sk_season_id"))
                .distinct())
    feed = read_feed_stream(spark, source, max_files_per_trigger, file_glob).join(episodes, "tconst", "left_semi")
    start_upsert_stream(latest_observations(feed), target, checkpoint,
                        write=_season_writer(target, episodes, compact_every)).awaitTermination()
    return read_upsert_table(spark, f"{target}/seasons", ["sk_season_id"], SEASON_SCHEMA)


# -- queries over a raw root ---------------------------------------------------------

# The feed in a folder of raw tables. As a pattern, it names a stream's source whether it is one file or a folder of them.
FEED = "rating_feed.parque[t]"


def rating_feed_latest_stream(spark: SparkSession, root: str) -> DataFrame:
    """Stream the whole feed of ``root`` into a fresh latest-rating table and return it."""
    work = work_root(spark, "latest-ratings")
    return run_latest_ratings(spark, f"{root}/{FEED}", f"{work}/table", f"{work}/checkpoint")


def monthly_vote_growth(spark: SparkSession, root: str) -> DataFrame:
    """Stream the whole feed of ``root`` into a fresh monthly growth table and return it."""
    work = work_root(spark, "monthly-growth")
    return run_monthly_growth(spark, f"{root}/{FEED}", f"{work}/table", f"{work}/checkpoint")


def season_ratings_stream(spark: SparkSession, root: str) -> DataFrame:
    """Stream the whole feed of ``root`` into a fresh table of season ratings and return it."""
    work = work_root(spark, "season-ratings")
    return run_season_ratings(spark, f"{root}/{FEED}", Warehouse.shared(spark, root).dim_episode, f"{work}/table", f"{work}/checkpoint")
