"""Rating and audience analytics over the two rating facts.

Two grains are in play and every query states which one it uses:

* ``seasons``: ``fact_series_performance`` repeats each season once per genre
  of its series, so season-level questions first reduce it to one row per
  ``sk_season_id``;
* ``fact_ratings`` holds one row per episode-level credit, so a plain mean of
  ``average_rating`` is weighted by crew size and votes must be counted once
  per episode (``sum_at_grain``).

Ratings are one-decimal values (NUMERIC(3,1) in the raw layer), so means are
computed from exact sums of tenths: equal means compare equal and rankings
never depend on the order a cluster adds numbers up.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.functions.buckets import bucketize
from starmart.functions.numeric import mean_of_tenths, safe_correlation, safe_intercept, safe_slope, tenths
from starmart.operators.modeling import bridge_weights, sum_at_grain, weighted_allocation
from starmart.operators.ranking import top_n_per_group
from starmart.plans.warehouse import Warehouse


def exact_mean(c: str) -> F.Column:
    """Aggregate: exact mean of a one-decimal column, NULLs ignored."""
    return mean_of_tenths(F.sum(tenths(c)), F.count(c))


def exact_mean_hundredths(c: str) -> F.Column:
    """Aggregate: exact mean of a two-decimal column, NULLs ignored."""
    units = F.round(F.col(c) * F.lit(100)).cast("long")
    return F.when(F.count(c) > 0, F.sum(units).cast("double") / (F.count(c) * F.lit(100.0)))


def season_performance(perf: DataFrame, dim_season: DataFrame) -> DataFrame:
    """One row per season: the season measures without their per-genre repetition."""
    seasons = perf.select("sk_title", "sk_season_id", "sk_time", "num_episodes", "total_runtime_min", "total_votes",
                          "avg_rating", "rating_max", "rating_min", "stddev_rating").distinct()
    return seasons.join(dim_season.select("sk_season_id", "sk_season"), "sk_season_id")


def rated_episodes(fact_ratings: DataFrame, dim_episode: DataFrame, dim_title: DataFrame) -> DataFrame:
    """Episode credits with the parent series, its premiere year and the episode number."""
    episodes = dim_episode.select("sk_episode", "sk_title", "episode_num")
    years = dim_title.select("sk_title", F.col("startYear").alias("year"))
    return fact_ratings.join(episodes, "sk_episode").join(years, "sk_title", "left")


def _genre_names(bridge_genres: DataFrame, dim_genres: DataFrame) -> DataFrame:
    return bridge_genres.select("sk_genre_group", "sk_genre").join(dim_genres, "sk_genre").select(
        "sk_genre_group", "genre_nm")


def rating_measures(rated: DataFrame, by: list[str]) -> DataFrame:
    """The three rating measures per group of ``by`` over episode credits.

    avg_rating is the mean over credit rows (so weighted by crew size),
    corrected_votes counts each episode's votes once, unique_episodes counts
    distinct episodes; fact_rows is the number of credit rows. The credits are
    read once: first summed up per episode, then per group.
    """
    per_episode = rated.groupBy(*by, "sk_episode").agg(
        F.sum(tenths("average_rating")).alias("_tenths"), F.count("average_rating").alias("_ratings"),
        F.max("num_votes").alias("_votes"), F.count(F.lit(1)).alias("_rows"))
    return per_episode.groupBy(*by).agg(
        mean_of_tenths(F.sum("_tenths"), F.sum("_ratings")).alias("avg_rating"),
        F.sum("_votes").cast("long").alias("corrected_votes"), F.count("sk_episode").alias("unique_episodes"),
        F.sum("_rows").alias("fact_rows"))


def rating_measures_by_year(rated: DataFrame) -> DataFrame:
    return rating_measures(rated.where(F.col("year").isNotNull()), ["year"])


def rating_by_season(seasons: DataFrame, max_season: int = 20) -> DataFrame:
    kept = seasons.where(F.col("avg_rating").isNotNull() & (F.col("sk_season") <= max_season))
    per = kept.groupBy("sk_season").agg(F.count(F.lit(1)).alias("seasons"),
                                        exact_mean("avg_rating").alias("mean_rating"))
    slope = per.select(safe_slope("sk_season", "mean_rating")).scalar()
    intercept = per.select(safe_intercept("sk_season", "mean_rating")).scalar()
    return per.select("sk_season", "seasons", "mean_rating", slope.alias("trend_slope"),
                      intercept.alias("trend_intercept"))


def most_voted_series(seasons: DataFrame, dim_title: DataFrame, n: int = 10) -> DataFrame:
    per = seasons.groupBy("sk_title").agg(F.sum("total_votes").alias("total_votes"),
                                          F.count(F.lit(1)).alias("seasons"))
    top = top_n_per_group(per, [], [F.desc("total_votes"), F.asc("sk_title")], n)
    return top.join(dim_title.select("sk_title", "primaryTitle"), "sk_title", "left").select(
        F.col("rank").cast("int").alias("rank"), "sk_title", "primaryTitle",
        F.col("total_votes").cast("long").alias("total_votes"), "seasons")


def top_series_trajectory(top: DataFrame, seasons: DataFrame) -> DataFrame:
    series = F.broadcast(top.select(F.col("rank").alias("series_rank"), "sk_title", "primaryTitle"))
    return series.join(seasons, "sk_title").select(
        "series_rank", "sk_title", "primaryTitle", "sk_season", "avg_rating", "total_votes", "num_episodes")


def _perf_by_genre_year(perf: DataFrame, dim_genres: DataFrame, dim_time: DataFrame) -> DataFrame:
    return (perf.join(dim_genres, "sk_genre")
            .join(dim_time.select("sk_time", "year"), "sk_time"))


def season_rating_pivot(perf: DataFrame, dim_genres: DataFrame, dim_time: DataFrame,
                        genres: list[str] | None = None) -> DataFrame:
    """Mean season rating with one row per year and one column per genre, for dashboards.

    Columns are lower-case, so that spellings of one genre share a column. Pass ``genres`` to fix the columns;
    otherwise Spark finds the distinct genres first, a small vocabulary.
    """
    rows = _perf_by_genre_year(perf, dim_genres, dim_time).withColumn("genre", F.lower("genre_nm"))
    return rows.groupBy("year").pivot("genre", genres).agg(exact_mean("avg_rating"))


def genre_rating_matrix(perf: DataFrame, dim_genres: DataFrame, dim_time: DataFrame) -> DataFrame:
    rows = _perf_by_genre_year(perf, dim_genres, dim_time)
    return rows.groupBy("genre_nm", "year").agg(exact_mean("avg_rating").alias("mean_rating"),
                                                F.countDistinct("sk_title").alias("series_count"),
                                                F.count(F.lit(1)).alias("seasons"))


def top_genre_trend(perf: DataFrame, dim_genres: DataFrame, dim_time: DataFrame, n: int = 5) -> DataFrame:
    rows = _perf_by_genre_year(perf, dim_genres, dim_time)
    genres = rows.groupBy("genre_nm").agg(F.countDistinct("sk_title").alias("_series"))
    top = F.broadcast(top_n_per_group(genres, [], [F.desc("_series"), F.asc("genre_nm")], n)
                      .select("genre_nm", F.col("rank").cast("int").alias("genre_rank")))
    return (rows.join(top, "genre_nm")
            .groupBy("genre_rank", "genre_nm", "year")
            .agg(exact_mean("avg_rating").alias("mean_rating"), F.count(F.lit(1)).alias("seasons")))


# Series longevity by number of seasons: 1, 2-3, 4-6, 7 or more.
LONGEVITY_EDGES = [0, 1, 3, 6, float("inf")]
LONGEVITY_LABELS = ["Mini", "Short", "Medium", "Long"]
# Season length by number of episodes: 1-5, 6-10, 11-19, 20 or more.
SEASON_LENGTH_EDGES = [0, 5, 10, 19, float("inf")]
SEASON_LENGTH_LABELS = ["Very Short", "Short", "Medium", "Long"]


def consistency_by_longevity(seasons: DataFrame) -> DataFrame:
    counts = seasons.groupBy("sk_title").agg(F.count(F.lit(1)).alias("season_count"))
    labelled = seasons.join(counts, "sk_title").withColumn(
        "longevity", bucketize("season_count", LONGEVITY_EDGES, LONGEVITY_LABELS))
    return labelled.groupBy("longevity").agg(F.countDistinct("sk_title").alias("series"),
                                             exact_mean_hundredths("stddev_rating").alias("avg_stddev"),
                                             exact_mean("avg_rating").alias("avg_rating"))


def engagement_trend(seasons: DataFrame, dim_time: DataFrame) -> DataFrame:
    rows = seasons.join(dim_time.select("sk_time", "year", "decade", "tv_era"), "sk_time")
    return rows.groupBy("year", "decade", "tv_era").agg(
        F.sum("total_votes").cast("long").alias("total_votes"), exact_mean("avg_rating").alias("mean_rating"),
        F.count(F.lit(1)).alias("seasons"), F.countDistinct("sk_title").alias("series")).select(
        "year", "decade", "tv_era", "total_votes", "mean_rating", "seasons", "series")


def genres_and_engagement_by_decade(perf: DataFrame, seasons: DataFrame, dim_genres: DataFrame,
                                    dim_time: DataFrame) -> DataFrame:
    """Size, votes and mean season rating of each genre per premiere decade, and of the whole decade (NULL genre).

    Genres are ranked by their number of series. A season with several genres counts once in the whole decade.
    """
    decades = dim_time.select("sk_time", "decade")
    measures = [F.countDistinct("sk_title").alias("series"), F.countDistinct("sk_season_id").alias("seasons"),
                F.sum("total_votes").cast("long").alias("total_votes"), exact_mean("avg_rating").alias("mean_rating")]
    by_genre = perf.join(dim_genres, "sk_genre").join(decades, "sk_time").groupBy("decade", "genre_nm").agg(*measures)
    by_size = Window.partitionBy("decade").orderBy(F.desc("series"), F.asc("genre_nm"))
    columns = ["decade", "genre_nm", "genre_rank", "series", "seasons", "total_votes", "mean_rating"]
    whole = (seasons.join(decades, "sk_time").groupBy("decade").agg(*measures)
             .withColumns({"genre_nm": F.lit(None).cast("string"), "genre_rank": F.lit(None).cast("int")}))
    return by_genre.withColumn("genre_rank", F.row_number().over(by_size)).select(columns).unionByName(whole.select(columns))


def engagement_by_era(seasons: DataFrame, dim_time: DataFrame) -> DataFrame:
    """Total votes and mean season rating per television era and per coarse period of premiere."""
    rows = seasons.join(dim_time.select("sk_time", "tv_era", "period"), "sk_time")

    def per(level: str) -> DataFrame:
        return rows.groupBy(F.col(level).alias("label")).agg(
            F.sum("total_votes").cast("long").alias("total_votes"), exact_mean("avg_rating").alias("mean_rating"),
            F.count(F.lit(1)).alias("seasons"), F.countDistinct("sk_title").alias("series")).select(
            F.lit(level).alias("grouping"), "label", "total_votes", "mean_rating", "seasons", "series")

    return per("tv_era").unionByName(per("period"))


def profession_weighted_votes(fact_ratings: DataFrame, bridge_profession_group: DataFrame,
                              dim_profession: DataFrame) -> DataFrame:
    """Each episode's votes split evenly over its people, then over a person's professions by bridge weight.

    People without bridge rows take no part, so the allocated totals add up to
    the votes of the episodes that have anyone else.
    """
    bridge = bridge_profession_group.select("sk_person", F.col("sk_profession").alias("bridge_profession"),
                                            "weight_factor_prf")
    people = (fact_ratings.join(bridge, "sk_person", "left_semi")
              .groupBy("sk_episode", "sk_person").agg(F.max("num_votes").alias("votes")))
    shares = bridge_weights(people, "sk_episode", "share").withColumn("votes", F.col("votes") * F.col("share"))
    per_person = weighted_allocation(shares, bridge, "sk_person", "votes", "weight_factor_prf",
                                     ["bridge_profession", "sk_person"], "votes")
    allocated = per_person.groupBy("bridge_profession").agg(F.sum("votes").alias("allocated_votes"),
                                                            F.count("sk_person").alias("people"))
    names = dim_profession.select(F.col("sk_profession").alias("bridge_profession"), "profession_nm")
    return (allocated.join(names, "bridge_profession")
            .select("profession_nm", F.col("bridge_profession").alias("sk_profession"), "allocated_votes", "people"))


def genre_ratings(fact_ratings: DataFrame, bridge_genres: DataFrame, dim_genres: DataFrame) -> DataFrame:
    rows = fact_ratings.join(_genre_names(bridge_genres, dim_genres), "sk_genre_group")
    return rating_measures(rows, ["genre_nm"]).select("genre_nm", "avg_rating", "unique_episodes", "corrected_votes")


def genre_vote_share(rated: DataFrame, bridge_genres: DataFrame, dim_genres: DataFrame) -> DataFrame:
    rows = rated.where(F.col("year").isNotNull()).join(_genre_names(bridge_genres, dim_genres), "sk_genre_group")
    votes = sum_at_grain(rows, ["year", "genre_nm"], "sk_episode", "num_votes", "votes")
    # One row per genre of a year, so this window is bounded by the number of genres.
    year_total = F.sum("votes").over(Window.partitionBy("year"))
    return votes.select("year", "genre_nm", F.col("votes").cast("long"),
                        F.when(year_total != 0, F.col("votes") / year_total * 100).alias("share_pct"))


def top_credited(fact_ratings: DataFrame, dim_profession: DataFrame, dim_person: DataFrame,
                 professions: list[str], min_votes: int = 100000, n: int = 10) -> DataFrame:
    """Best mean episode rating among people of the given professions with enough corrected votes."""
    keys = F.broadcast(dim_profession.where(F.col("profession_nm").isin(professions)).select("sk_profession"))
    rows = fact_ratings.join(keys, "sk_profession")
    kept = (rating_measures(rows, ["sk_person"])
            .withColumnsRenamed({"corrected_votes": "total_votes", "unique_episodes": "episodes"})
            .where(F.col("total_votes") >= min_votes))
    top = top_n_per_group(kept, [], [F.desc("avg_rating"), F.desc("total_votes"), F.asc("sk_person")], n)
    return top.join(dim_person.select("sk_person", "primaryName"), "sk_person", "left").select(
        F.col("rank").cast("int").alias("rank"), "sk_person", "primaryName", "avg_rating", "total_votes", "episodes")


def length_rating_correlation(rated: DataFrame, bridge_genres: DataFrame, dim_genres: DataFrame) -> DataFrame:
    per_series = rated.groupBy("sk_title").agg(F.countDistinct("sk_episode").alias("x"),
                                               exact_mean("average_rating").alias("y"))
    genres = (bridge_genres.select("sk_title", "sk_genre").join(dim_genres, "sk_genre")
              .groupBy("sk_title").agg(F.collect_set("genre_nm").alias("genres")))
    scopes = F.concat(F.array(F.lit("ALL")), F.coalesce("genres", F.array().cast("array<string>")))
    scoped = per_series.join(genres, "sk_title", "left").select(F.explode(scopes).alias("scope"), "x", "y")
    return scoped.groupBy("scope").agg(F.count(F.lit(1)).alias("series"),
                                       safe_correlation("x", "y").alias("pearson_r"),
                                       safe_slope("x", "y").alias("slope"))


def jump_the_shark(rated: DataFrame, min_votes: int = 50000, drop: int = 2) -> DataFrame:
    """Mean rating by episode number for heavily voted episodes, with the peak and first decline.

    ``drop`` is the decline in tenths of a point (2 = 0.2); comparisons use
    exact sums of tenths. The windows go over one row per episode number.
    """
    rows = rated.where((F.col("num_votes") > min_votes) & F.col("episode_num").isNotNull())
    per = rows.groupBy("episode_num").agg(F.sum(tenths("average_rating")).alias("_s"),
                                          F.count(F.lit(1)).alias("_n"),
                                          F.countDistinct("sk_episode").alias("episodes"))
    per = per.withColumn("avg_rating", mean_of_tenths("_s", "_n"))
    numbers = Window.partitionBy(F.lit(0))
    peak = F.max(F.struct("avg_rating", (-F.col("episode_num")).alias("neg"), "_s", "_n")).over(numbers)
    per = per.withColumn("_p", peak).withColumn("peak_episode_num", (-F.col("_p.neg")).cast("int"))
    # avg <= peak - drop/10  <=>  s * peak_n <= (peak_s - drop * peak_n) * n
    declined = (F.col("_s") * F.col("_p._n")) <= (F.col("_p._s") - F.lit(drop) * F.col("_p._n")) * F.col("_n")
    later = F.when((F.col("episode_num") > F.col("peak_episode_num")) & declined, F.col("episode_num"))
    return per.select("episode_num", "avg_rating", "episodes", "peak_episode_num",
                      F.min(later).over(numbers).cast("int").alias("decline_episode_num"))


def season_length_impact(seasons: DataFrame) -> DataFrame:
    labelled = seasons.withColumn("length_group", bucketize("num_episodes", SEASON_LENGTH_EDGES, SEASON_LENGTH_LABELS))
    return labelled.where(F.col("length_group").isNotNull()).groupBy("length_group").agg(
        F.count(F.lit(1)).alias("seasons"), exact_mean("avg_rating").alias("avg_rating"),
        exact_mean_hundredths("stddev_rating").alias("avg_stddev"))


def genre_weighted_votes(bridge_genres: DataFrame, ratings: DataFrame, dim_genres: DataFrame) -> DataFrame:
    """Each credited series' votes split over its genres by bridge weight."""
    votes = ratings.select(F.col("tconst").alias("sk_title"), "numVotes")
    bridge = bridge_genres.select("sk_title", "sk_genre", "weight_factor_gen")
    per_series = weighted_allocation(votes, bridge, "sk_title", "numVotes", "weight_factor_gen", ["sk_genre", "sk_title"],
                                     "votes")
    return (per_series.groupBy("sk_genre").agg(F.sum("votes").alias("allocated_votes"), F.count("sk_title").alias("rated_series"))
            .join(dim_genres, "sk_genre").select("genre_nm", "sk_genre", "allocated_votes", "rated_series"))


def current_ratings(ratings: DataFrame) -> DataFrame:
    """(id, numVotes, averageRating) per title; one rated twice counts with the row of most votes, then the higher rating."""
    return (ratings.groupBy(F.col("tconst").alias("id")).agg(F.max(F.struct("numVotes", "averageRating")).alias("r"))
            .select("id", "r.numVotes", "r.averageRating"))


def series_rating_estimate(dim_filter: DataFrame, dim_episode: DataFrame, ratings: DataFrame) -> DataFrame:
    """Each credited series' own rating, and an estimate (0 to 10) that never looks at it.

    The estimate lies on the least-squares line from mean episode rating to series rating through all other series
    that have both. A series without rated episodes gets the mean rating of the others. With no others to learn from, the
    episodes' mean stands in, or else 5. All sums are exact integers, so a series taken out of them leaves no trace.
    """
    rated = current_ratings(ratings)
    own = rated.select(F.col("id").alias("sk_title"), F.col("averageRating").alias("known_rating"))
    episodes = (dim_episode.join(rated, F.col("sk_episode") == F.col("id")).groupBy("sk_title")
                .agg(F.round(F.avg(tenths("averageRating")) * 10).cast("long").alias("x")))
    series = (dim_filter.select("sk_title").distinct().join(own, "sk_title", "left").join(episodes, "sk_title", "left")
              .withColumn("y", tenths("known_rating")))
    x, y = F.col("x"), F.col("y")
    both = F.when(x.isNotNull() & y.isNotNull(), 1)
    terms = {"n": both, "x": both * x, "y": both * y, "xx": both * x * x, "xy": both * x * y,
             "rated": F.when(y.isNotNull(), 1), "all_y": y}
    terms = {name: F.coalesce(term.cast("long"), F.lit(0).cast("long")) for name, term in terms.items()}
    totals = series.agg(F.struct(*[F.sum(term).alias(name) for name, term in terms.items()])).scalar()
    others = series.withColumn("total", totals).select("sk_title", "known_rating", F.col("x").alias("at"), *[
        (F.col(f"total.{name}") - term).cast("double").alias(name) for name, term in terms.items()])
    slope = F.expr("(n * xy - x * y) / nullif(n * xx - x * x, 0)")
    line = (F.col("y") + slope * (F.col("n") * F.col("at") - F.col("x"))) / F.expr("nullif(n, 0)")
    estimate = F.coalesce(line / 10, F.expr("all_y / nullif(rated, 0)") / 10, F.col("at") / 100, F.lit(5.0))
    return others.select("sk_title", "known_rating", F.greatest(F.lit(0.0), F.least(F.lit(10.0), estimate)).alias("estimated_rating"))


def series_profile(dim_title: DataFrame, dim_filter: DataFrame, dim_episode: DataFrame, ratings: DataFrame,
                   akas: DataFrame) -> DataFrame:
    """One row per credited series: title data, people, seasons, episodes, own and episode ratings, release regions."""
    rated = current_ratings(ratings)
    people = dim_filter.groupBy("sk_title").agg(F.countDistinct("sk_person").alias("participants"))
    episodes = (dim_episode.join(rated, F.col("sk_episode") == F.col("id"), "left").groupBy("sk_title")
                .agg(F.countDistinct("sk_season").alias("seasons"), F.count(F.lit(1)).alias("episodes"),
                     F.count("id").alias("rated_episodes"), F.sum("numVotes").alias("episode_votes")))
    own = rated.select(F.col("id").alias("sk_title"), F.col("averageRating").alias("average_rating"),
                       F.col("numVotes").alias("num_votes"))
    regions = akas.groupBy(F.col("titleId").alias("sk_title")).agg(F.countDistinct("region").alias("regions"))
    counts = ["seasons", "episodes", "rated_episodes", "episode_votes", "regions"]
    return (dim_title.join(people, "sk_title").join(episodes, "sk_title", "left").join(own, "sk_title", "left")
            .join(regions, "sk_title", "left").fillna(0, counts)
            .select("sk_title", "primaryTitle", "originalTitle", "startYear", "endYear", "runtimeMinutes", "sk_genre_group",
                    "participants", "seasons", "episodes", "rated_episodes", "average_rating", "num_votes", "episode_votes",
                    "regions"))


# -- queries over a raw root ---------------------------------------------------------


def seasons_of(wh: Warehouse) -> DataFrame:
    return wh.derived("season_performance", lambda: season_performance(wh.fact_series_performance, wh.dim_season))


def rated_of(wh: Warehouse) -> DataFrame:
    return wh.derived("rated_episodes", lambda: rated_episodes(wh.fact_ratings, wh.dim_episode, wh.dim_title))


def _wh(spark: SparkSession, root: str) -> Warehouse:
    return Warehouse.shared(spark, root)


def rating_measures_by_year_query(spark: SparkSession, root: str) -> DataFrame:
    return rating_measures_by_year(rated_of(_wh(spark, root)))


def rating_by_season_query(spark: SparkSession, root: str) -> DataFrame:
    return rating_by_season(seasons_of(_wh(spark, root)))


def most_voted_series_query(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    wh = _wh(spark, root)
    return most_voted_series(seasons_of(wh), wh.dim_title, n)


def top_series_trajectory_query(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    wh = _wh(spark, root)
    return top_series_trajectory(most_voted_series(seasons_of(wh), wh.dim_title, n), seasons_of(wh))


def genre_rating_matrix_query(spark: SparkSession, root: str) -> DataFrame:
    wh = _wh(spark, root)
    return genre_rating_matrix(wh.fact_series_performance, wh.dim_genres, wh.dim_time)


def top_genre_trend_query(spark: SparkSession, root: str, n: int = 5) -> DataFrame:
    wh = _wh(spark, root)
    return top_genre_trend(wh.fact_series_performance, wh.dim_genres, wh.dim_time, n)


def consistency_by_longevity_query(spark: SparkSession, root: str) -> DataFrame:
    return consistency_by_longevity(seasons_of(_wh(spark, root)))


def engagement_trend_query(spark: SparkSession, root: str) -> DataFrame:
    wh = _wh(spark, root)
    return engagement_trend(seasons_of(wh), wh.dim_time)


def genres_and_engagement_by_decade_query(spark: SparkSession, root: str) -> DataFrame:
    wh = _wh(spark, root)
    return genres_and_engagement_by_decade(wh.fact_series_performance, seasons_of(wh), wh.dim_genres, wh.dim_time)


def engagement_by_era_query(spark: SparkSession, root: str) -> DataFrame:
    wh = _wh(spark, root)
    return engagement_by_era(seasons_of(wh), wh.dim_time)


def profession_weighted_votes_query(spark: SparkSession, root: str) -> DataFrame:
    wh = _wh(spark, root)
    return profession_weighted_votes(wh.fact_ratings, wh.bridge_profession_group, wh.dim_profession)


def genre_ratings_query(spark: SparkSession, root: str) -> DataFrame:
    wh = _wh(spark, root)
    return genre_ratings(wh.fact_ratings, wh.bridge_genres, wh.dim_genres)


def genre_vote_share_query(spark: SparkSession, root: str) -> DataFrame:
    wh = _wh(spark, root)
    return genre_vote_share(rated_of(wh), wh.bridge_genres, wh.dim_genres)


def top_actors(spark: SparkSession, root: str, min_votes: int = 100000, n: int = 10) -> DataFrame:
    wh = _wh(spark, root)
    return top_credited(wh.fact_ratings, wh.dim_profession, wh.dim_person, ["actor", "actress"], min_votes, n)


def top_directors(spark: SparkSession, root: str, min_votes: int = 100000, n: int = 10) -> DataFrame:
    wh = _wh(spark, root)
    return top_credited(wh.fact_ratings, wh.dim_profession, wh.dim_person, ["director"], min_votes, n)


def length_rating_correlation_query(spark: SparkSession, root: str) -> DataFrame:
    wh = _wh(spark, root)
    return length_rating_correlation(rated_of(wh), wh.bridge_genres, wh.dim_genres)


def jump_the_shark_query(spark: SparkSession, root: str, min_votes: int = 50000) -> DataFrame:
    return jump_the_shark(rated_of(_wh(spark, root)), min_votes)


def season_length_impact_query(spark: SparkSession, root: str) -> DataFrame:
    return season_length_impact(seasons_of(_wh(spark, root)))


def genre_weighted_votes_query(spark: SparkSession, root: str) -> DataFrame:
    wh = _wh(spark, root)
    return genre_weighted_votes(wh.bridge_genres, wh.raw.title_ratings, wh.dim_genres)


def season_rating_pivot_query(spark: SparkSession, root: str) -> DataFrame:
    wh = _wh(spark, root)
    return season_rating_pivot(wh.fact_series_performance, wh.dim_genres, wh.dim_time)


def series_rating_estimate_query(spark: SparkSession, root: str) -> DataFrame:
    wh = _wh(spark, root)
    return series_rating_estimate(wh.dim_filter, wh.dim_episode, wh.raw.title_ratings)


def series_profile_query(spark: SparkSession, root: str) -> DataFrame:
    wh = _wh(spark, root)
    return series_profile(wh.dim_title, wh.dim_filter, wh.dim_episode, wh.raw.title_ratings, wh.raw.title_akas)
