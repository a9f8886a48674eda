"""The star-schema warehouse: fifteen dimensions, bridges and facts.

Scope: non-adult TV series that started in 2000 or later (``SeriesScope``).
Everything else is cut to the people and titles credited at series level on
those series (``dim_filter``), with semi-joins written early so the large credit
table shrinks before any explode or join.

``Warehouse`` holds the tables as lazy DataFrames built on demand from the raw
tables; a table can be replaced by its stored copy (``use``), which is how the
build job makes later tables read the ones it has already written.

Surrogate keys: ids stay as they are (``tconst`` becomes ``sk_title`` or
``sk_episode``, ``nconst`` becomes ``sk_person``). Group keys of the bridges are
dense ranks of the owner id in code-point order: profession and genre groups
are numbered over all candidates before the scope cut (so they have gaps),
known-for groups after it.
"""

from __future__ import annotations

import functools
import os
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.buckets import bucketize
from starmart.functions.numeric import half_even_ratio, rint_round, tenths
from starmart.operators.modeling import bridge_weights, explode_json_list, explode_list, list_weight, value_dimension
from starmart.operators.ranking import dense_group_key, dense_rank_keys
from starmart.session import shuffled, work_root
from starmart.sources.catalog import RawTables, table_path

# Build order: every table only depends on tables before it.
WAREHOUSE_TABLES = [
    "dim_filter", "dim_episode", "dim_profession", "bridge_profession_group", "dim_genres",
    "bridge_genres", "dim_person", "dim_roles", "dim_title", "bridge_kwn_titles",
    "fact_participations", "fact_ratings", "dim_time", "dim_season", "fact_series_performance",
]

# Television eras by last year: up to 1979, 1999 and 2012, then the streaming era.
TV_ERA_EDGES = [float("-inf"), 1979, 1999, 2012, float("inf")]
TV_ERA_LABELS = ["Classic Era", "Cable Era", "Quality Era", "Streaming Era"]
# Coarse periods by last year: up to 1999, 2009 and 2019, then 2020 onwards.
PERIOD_EDGES = [float("-inf"), 1999, 2009, 2019, float("inf")]
PERIOD_LABELS = ["Before 2000", "2000-2009", "2010-2019", "2020+"]


@dataclass(frozen=True)
class SeriesScope:
    """Which titles the warehouse is about."""

    title_type: str = "tvSeries"
    is_adult: int = 0
    min_start_year: int = 2000


def series_in_scope(titles: DataFrame, scope: SeriesScope = SeriesScope()) -> DataFrame:
    """Rows of the title table that are series in scope; a NULL start year is out."""
    return titles.where((F.col("titleType") == scope.title_type) & (F.col("isAdult") == scope.is_adult)
                        & (F.col("startYear") >= scope.min_start_year))


def _table(fn):
    """Memoize a warehouse table per instance, unless replaced through ``use``."""
    name = fn.__name__

    @functools.wraps(fn)
    def getter(self):
        return self.derived(name, lambda: fn(self))

    return property(getter)


def _root_signature(spark: SparkSession, root: str) -> tuple:
    """What changes when any file under ``root`` does. On remote storage Spark lists the files, without reading them."""
    if "://" in root and not root.startswith("file:"):
        files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(root)
        return tuple(files.agg(F.count("path"), F.sum("length"),
                               F.bit_xor(F.xxhash64("path", "length", "modificationTime"))).first())
    local = root[len("file:"):] if root.startswith("file:") else root
    entries = []
    for dirpath, _, files in os.walk(local):
        for f in sorted(files):
            st = os.stat(os.path.join(dirpath, f))
            entries.append((os.path.relpath(os.path.join(dirpath, f), local), st.st_size, int(st.st_mtime)))
    return tuple(sorted(entries))


_SHARED: dict[tuple, "Warehouse"] = {}


class Warehouse:
    """Lazy star-schema tables over one set of raw tables."""

    def __init__(self, raw: RawTables, scope: SeriesScope = SeriesScope(),
                 first_year: int = 1900, last_year: int = 2030, runtime_from_all_titles: bool = True,
                 store: str | None = None):
        self.raw = raw
        self.spark: SparkSession = raw.spark
        self.scope = scope
        self.first_year = first_year
        self.last_year = last_year
        self.runtime_from_all_titles = runtime_from_all_titles
        self.store = store
        self._tables: dict[str, DataFrame] = {}

    @classmethod
    def from_root(cls, spark: SparkSession, root: str, **kwargs) -> "Warehouse":
        """A purely lazy warehouse: every query plans from the raw tables."""
        return cls(RawTables(spark, root), **kwargs)

    @classmethod
    def shared(cls, spark: SparkSession, root: str) -> "Warehouse":
        """The session's materialized warehouse over ``root``.

        Tables are written as Parquet under the checkpoint folder the first time
        they are needed and read back afterwards, so analyses share one build
        of each table. A change to the files under the root starts a new build.
        """
        key = (spark.sparkContext.applicationId, root.rstrip("/"), _root_signature(spark, root))
        if key not in _SHARED:
            _SHARED[key] = cls(RawTables(spark, root), store=work_root(spark, "warehouse"))
        return _SHARED[key]

    def derived(self, name: str, build: Callable[[], DataFrame]) -> DataFrame:
        """Memoize a table or intermediate result; with a store, write it and read it back."""
        if name not in self._tables:
            df = build()
            if self.store is not None:
                path = table_path(self.store, name, "{name}")
                df.write.mode("overwrite").parquet(path)
                df = self.spark.read.parquet(path)
            self._tables[name] = df
        return self._tables[name]

    def table(self, name: str) -> DataFrame:
        if name not in WAREHOUSE_TABLES:
            raise KeyError(name)
        return getattr(self, name)

    def build_all(self) -> str:
        """Write every table that is not stored yet, in dependency order; returns their folder."""
        if self.store is None:
            raise ValueError("a warehouse without a store cannot be written")
        for name in WAREHOUSE_TABLES:
            self.table(name)
        return self.store

    def use(self, name: str, df: DataFrame) -> None:
        """Replace a table, e.g. by its written copy, for every table built after."""
        self._tables[name] = df

    def register_views(self, prefix: str = "") -> None:
        """Expose every table as a temporary view, for Spark SQL users."""
        for name in WAREHOUSE_TABLES:
            self.table(name).createOrReplaceTempView(prefix + name)

    # -- scope -----------------------------------------------------------------

    @property
    def series(self) -> DataFrame:
        return series_in_scope(self.raw.title_basics, self.scope)

    @_table
    def dim_filter(self) -> DataFrame:
        """Distinct series-level credits: (sk_title, titleType, isAdult, sk_person)."""
        credits = self.raw.title_principals.select("tconst", "nconst")
        series = self.series.select("tconst", "titleType", "isAdult")
        return (credits.join(shuffled(series), "tconst")
                .select(F.col("tconst").alias("sk_title"), "titleType", "isAdult",
                        F.col("nconst").alias("sk_person"))
                .distinct())

    @property
    def _scope_titles(self) -> DataFrame:
        return shuffled(self.dim_filter.select("sk_title").distinct())

    @property
    def _scope_people(self) -> DataFrame:
        return shuffled(self.dim_filter.select("sk_person").distinct())

    # -- episodes ----------------------------------------------------------------

    @_table
    def dim_episode(self) -> DataFrame:
        """Episodes of credited series in scope; NULL season and episode numbers kept."""
        episodes = self.raw.title_episode
        return (episodes.join(self._scope_titles.withColumnRenamed("sk_title", "parentTconst"),
                              "parentTconst", "left_semi")
                .select(F.col("tconst").alias("sk_episode"), F.col("parentTconst").alias("sk_title"),
                        F.col("seasonNumber").alias("sk_season"), F.col("episodeNumber").alias("episode_num")))

    @_table
    def dim_season(self) -> DataFrame:
        """Distinct non-NULL seasons, keyed ``<sk_title>_s<n>``."""
        return (self.dim_episode.where(F.col("sk_season").isNotNull())
                .select("sk_title", "sk_season").distinct()
                .select(F.concat("sk_title", F.lit("_s"), F.col("sk_season").cast("string")).alias("sk_season_id"),
                        "sk_title", "sk_season"))

    # -- professions ---------------------------------------------------------------

    @_table
    def dim_profession(self) -> DataFrame:
        """Professions named by any person, keyed prf_1..n in code-point order."""
        tokens = explode_list(self.raw.name_basics.select("primaryProfession"), "primaryProfession", "profession_nm")
        return value_dimension(tokens.select("profession_nm"), "profession_nm", "prf_", "profession_nm", "sk_profession")

    @_table
    def bridge_profession_group(self) -> DataFrame:
        """People in scope to their professions, weighted 1 / professions of the person."""
        named = self.raw.name_basics.where(F.col("primaryProfession").isNotNull()).select(
            "nconst", "primaryProfession", list_weight("primaryProfession").alias("weight_factor_prf"))
        groups = dense_rank_keys(named, "nconst", "_g")
        rows = (explode_list(named, "primaryProfession", "profession_nm")
                .join(self._scope_people.withColumnRenamed("sk_person", "nconst"), "nconst", "left_semi"))
        return (rows.join(self.dim_profession, "profession_nm")
                .join(shuffled(groups), "nconst")
                .select(F.col("nconst").alias("sk_person"), "sk_profession",
                        F.concat(F.lit("p_grp_"), F.col("_g").cast("string")).alias("sk_profession_group"),
                        "weight_factor_prf"))

    @_table
    def dim_person(self) -> DataFrame:
        """People in scope with at least one profession."""
        groups = self.bridge_profession_group.select("sk_person", "sk_profession_group").distinct()
        names = self.raw.name_basics.select(F.col("nconst").alias("sk_person"), "primaryName", "birthYear", "deathYear")
        return names.join(shuffled(groups), "sk_person").select("sk_person", "primaryName", "birthYear", "deathYear",
                                                      "sk_profession_group")

    # -- genres ----------------------------------------------------------------------

    @_table
    def dim_genres(self) -> DataFrame:
        """Genres of series in scope, credited or not, keyed gen_1..n in code-point order."""
        tokens = explode_list(self.series.select("genres"), "genres", "genre_nm")
        return value_dimension(tokens.select("genre_nm"), "genre_nm", "gen_", "genre_nm", "sk_genre")

    @_table
    def bridge_genres(self) -> DataFrame:
        """Credited series to their genres, weighted 1 / genres of the series."""
        tagged = self.series.where(F.col("genres").isNotNull()).select(
            "tconst", "genres", list_weight("genres").alias("weight_factor_gen"))
        groups = dense_rank_keys(tagged, "tconst", "_g")
        rows = (explode_list(tagged, "genres", "genre_nm")
                .join(self._scope_titles.withColumnRenamed("sk_title", "tconst"), "tconst", "left_semi"))
        return (rows.join(self.dim_genres, "genre_nm")
                .join(shuffled(groups), "tconst")
                .select(F.col("tconst").alias("sk_title"), "sk_genre",
                        F.concat(F.lit("g_grp_"), F.col("_g").cast("string")).alias("sk_genre_group"),
                        "weight_factor_gen"))

    # -- titles and roles ----------------------------------------------------------------

    @_table
    def dim_title(self) -> DataFrame:
        """Every series in scope, credited or not, with its genre group (NULL if none)."""
        groups = self.bridge_genres.select("sk_title", "sk_genre_group").distinct()
        titles = self.series.select(F.col("tconst").alias("sk_title"), "titleType", "primaryTitle", "originalTitle",
                                    "startYear", "endYear", "runtimeMinutes")
        return titles.join(shuffled(groups), "sk_title", "left").select(
            "sk_title", "titleType", "primaryTitle", "originalTitle", "startYear", "endYear", "runtimeMinutes",
            "sk_genre_group")

    @_table
    def dim_roles(self) -> DataFrame:
        """One row per character of each series-level credit in scope."""
        credits = self.raw.title_principals.select("tconst", "ordering", "nconst", "category", "job", "characters")
        scope = self.dim_filter.select(F.col("sk_title").alias("tconst"), F.col("sk_person").alias("nconst"),
                                       "titleType")
        rows = explode_json_list(credits.join(shuffled(scope), ["tconst", "nconst"]), "characters", "characters", "char_rank")
        rows = rows.withColumn("sk_role", F.concat_ws("_", "nconst", "tconst", F.col("ordering").cast("string"),
                                                      F.col("char_rank").cast("string")))
        # Rows that share a role key keep the smallest (category, job, characters), NULL first.
        deduped = (rows.groupBy("sk_role", "nconst", "tconst", "titleType", "char_rank")
                   .agg(F.min(F.struct("category", "job", "characters")).alias("_v")))
        return deduped.select("sk_role", F.col("nconst").alias("sk_person"), F.col("tconst").alias("sk_title"),
                              "titleType", "_v.category", "_v.job", "_v.characters", "char_rank")

    @_table
    def bridge_kwn_titles(self) -> DataFrame:
        """In-scope known-for pairs, grouped by title, weighted 1 / pairs of the person."""
        rows = (explode_list(self.raw.name_basics.select("nconst", "knownForTitles"), "knownForTitles", "sk_title")
                .select("sk_title", F.col("nconst").alias("sk_person")))
        rows = rows.join(shuffled(self.dim_filter.select("sk_title", "sk_person")), ["sk_title", "sk_person"], "left_semi")
        rows = dense_group_key(rows, "sk_title", "kwn_t_grp_", "sk_kwn_title_group")
        return bridge_weights(rows, "sk_person", "weighting_factor_grp").select(
            "sk_title", "sk_person", "sk_kwn_title_group", "weighting_factor_grp")

    # -- facts -----------------------------------------------------------------------------

    @_table
    def fact_participations(self) -> DataFrame:
        """Factless fact, one row per role, with title, person and known-for attributes."""
        roles = self.dim_roles.select("sk_role", "sk_person", "sk_title", "category", "job", "characters")
        titles = self.dim_title.select("sk_title", "titleType", "primaryTitle", "runtimeMinutes", "sk_genre_group")
        people = self.dim_person.select("sk_person", "primaryName", "sk_profession_group")
        known = self.bridge_kwn_titles.select("sk_person", "sk_title", "sk_kwn_title_group").distinct()
        fact = (roles.join(shuffled(titles), "sk_title")
                .join(shuffled(people), "sk_person", "left")
                .join(shuffled(known), ["sk_person", "sk_title"], "left"))
        return fact.select("sk_person", "primaryName", "sk_title", "titleType", "primaryTitle", "runtimeMinutes",
                           "sk_genre_group", "sk_role", "category", "job", "characters", "sk_profession_group",
                           "sk_kwn_title_group", F.lit(1).alias("participation_count"))

    @_table
    def fact_ratings(self) -> DataFrame:
        """Episode-level credits of rated in-scope episodes whose category is a profession."""
        episodes = self.dim_episode.select(F.col("sk_episode").alias("tconst"), "sk_title")
        rated = self.raw.title_ratings.join(shuffled(episodes), "tconst")
        credits = self.raw.title_principals.select("tconst", "nconst", "category")
        professions = self.dim_profession.withColumnRenamed("profession_nm", "category")
        rows = (rated.join(shuffled(credits), "tconst")
                .join(professions, "category")
                .join(shuffled(self.dim_title.select("sk_title", "sk_genre_group")), "sk_title", "left"))
        return rows.select(F.col("tconst").alias("sk_episode"), F.col("nconst").alias("sk_person"), "sk_profession",
                           "sk_genre_group", F.col("averageRating").alias("average_rating"),
                           F.col("numVotes").alias("num_votes"))

    @_table
    def dim_time(self) -> DataFrame:
        """One row per year with decade, television era and period.

        The covered range grows at either end to include every year that a title names.
        """
        span = self.raw.title_basics.agg(
            F.least(F.lit(self.first_year), F.min("startYear"), F.min("endYear")).alias("first"),
            F.greatest(F.lit(self.last_year), F.max("startYear"), F.max("endYear")).alias("last"))
        years = span.select(F.explode(F.sequence("first", "last")).alias("year"))
        return years.select(
            (F.col("year") - (self.first_year - 1)).cast("int").alias("sk_time"),
            "year",
            (F.floor(F.col("year") / 10) * 10).cast("int").alias("decade"),
            bucketize("year", TV_ERA_EDGES, TV_ERA_LABELS).alias("tv_era"),
            bucketize("year", PERIOD_EDGES, PERIOD_LABELS).alias("period"))

    @_table
    def fact_series_performance(self) -> DataFrame:
        """Season aggregates of in-scope series, repeated per genre, dated by premiere year."""
        episodes = self.dim_episode.where(F.col("sk_season").isNotNull())
        ratings = self.raw.title_ratings.select(F.col("tconst").alias("sk_episode"), "averageRating", "numVotes")
        runtime_source = self.raw.title_basics if self.runtime_from_all_titles else self.series
        runtimes = runtime_source.select(F.col("tconst").alias("sk_episode"), "runtimeMinutes")
        rows = (episodes.join(shuffled(ratings), "sk_episode", "left")
                .join(shuffled(runtimes), "sk_episode", "left")
                .withColumn("_t", tenths("averageRating")))
        n_rated = F.count("_t")
        s1 = F.sum("_t")
        s2 = F.sum(F.col("_t") * F.col("_t"))
        seasons = rows.groupBy("sk_title", "sk_season").agg(
            F.count(F.lit(1)).alias("num_episodes"),
            F.coalesce(F.sum("runtimeMinutes"), F.lit(0)).cast("long").alias("total_runtime_min"),
            F.coalesce(F.sum("numVotes"), F.lit(0)).cast("long").alias("total_votes"),
            n_rated.alias("_n"), s1.alias("_s1"), s2.alias("_s2"),
            F.max("averageRating").alias("_max"), F.min("averageRating").alias("_min"))
        # Exact sample variance in tenths squared: (n*S2 - S1^2) / (n * (n - 1)).
        var_num = F.col("_n") * F.col("_s2") - F.col("_s1") * F.col("_s1")
        stddev = F.sqrt(var_num.cast("double") / (F.col("_n") * (F.col("_n") - 1)).cast("double"))
        measures = seasons.select(
            "sk_title", "sk_season", "num_episodes", "total_runtime_min", "total_votes",
            F.when(F.col("_n") > 0, half_even_ratio("_s1", "_n") / F.lit(10.0)).alias("avg_rating"),
            rint_round("_max", 1).alias("rating_max"),
            rint_round("_min", 1).alias("rating_min"),
            F.when(F.col("_n") >= 2, F.rint(stddev * 10) / 100).alias("stddev_rating"))
        years = self.dim_title.select("sk_title", "startYear")
        time = (self.dim_time.where(F.col("year").between(self.first_year, self.last_year))
                .select("sk_time", F.col("year").alias("startYear")))
        genres = self.bridge_genres.select("sk_title", "sk_genre").distinct()
        fact = (measures.join(shuffled(self.dim_season), ["sk_title", "sk_season"])
                .join(shuffled(years), "sk_title")
                .join(time, "startYear")
                .join(shuffled(genres), "sk_title"))
        return fact.select("sk_title", "sk_season_id", "sk_time", "sk_genre", "num_episodes", "total_runtime_min",
                           "total_votes", "avg_rating", "rating_max", "rating_min", "stddev_rating")


def warehouse_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One warehouse table built from the raw tables under ``root``."""
    return Warehouse.shared(spark, root).table(name)


def dim_filter(spark: SparkSession, root: str) -> DataFrame:
    return warehouse_table(spark, root, "dim_filter")


def dim_episode(spark: SparkSession, root: str) -> DataFrame:
    return warehouse_table(spark, root, "dim_episode")


def dim_profession(spark: SparkSession, root: str) -> DataFrame:
    return warehouse_table(spark, root, "dim_profession")


def bridge_profession_group(spark: SparkSession, root: str) -> DataFrame:
    return warehouse_table(spark, root, "bridge_profession_group")


def dim_genres(spark: SparkSession, root: str) -> DataFrame:
    return warehouse_table(spark, root, "dim_genres")


def bridge_genres(spark: SparkSession, root: str) -> DataFrame:
    return warehouse_table(spark, root, "bridge_genres")


def dim_person(spark: SparkSession, root: str) -> DataFrame:
    return warehouse_table(spark, root, "dim_person")


def dim_roles(spark: SparkSession, root: str) -> DataFrame:
    return warehouse_table(spark, root, "dim_roles")


def dim_title(spark: SparkSession, root: str) -> DataFrame:
    return warehouse_table(spark, root, "dim_title")


def bridge_kwn_titles(spark: SparkSession, root: str) -> DataFrame:
    return warehouse_table(spark, root, "bridge_kwn_titles")


def fact_participations(spark: SparkSession, root: str) -> DataFrame:
    return warehouse_table(spark, root, "fact_participations")


def fact_ratings(spark: SparkSession, root: str) -> DataFrame:
    return warehouse_table(spark, root, "fact_ratings")


def dim_time(spark: SparkSession, root: str) -> DataFrame:
    return warehouse_table(spark, root, "dim_time")


def dim_season(spark: SparkSession, root: str) -> DataFrame:
    return warehouse_table(spark, root, "dim_season")


def fact_series_performance(spark: SparkSession, root: str) -> DataFrame:
    return warehouse_table(spark, root, "fact_series_performance")
