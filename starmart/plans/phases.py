"""Turning points in the ratings of a series.

The rated seasons of a series are cut into phases so that the squared distances between episode ratings and the
mean of their phase, plus a fixed price for each phase, are smallest. The best cut of the first seasons is
built up season by season in one array expression, from the best cuts of fewer seasons.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.numeric import mean_of_tenths, tenths
from starmart.plans.warehouse import Warehouse

TOTALS = "array<struct<n:bigint,s:bigint,q:bigint>>"
CUTS = "array<struct<cost:double,phases:int,firsts:array<int>>>"


def current_ratings(title_ratings: DataFrame) -> DataFrame:
    """One rating per title: the one with most votes, then the highest."""
    return title_ratings.groupBy("tconst").agg(F.max(F.struct("numVotes", "averageRating")).alias("r")).select("tconst", "r.*")


def _best_cut(seasons: str, totals: str, price: float) -> Column:
    """First seasons (by index) of the phases. Of equal costs, the fewest phases win, then the earlier start."""
    def spread(i: Column, j: Column) -> Column:
        """Squared distances from the mean for seasons i to j - 1, from running sums of tenths."""
        a, b = F.get(totals, i), F.get(totals, j)
        s = b["s"] - a["s"]
        return (b["q"] - a["q"] - s * s / (b["n"] - a["n"])) / 100

    def extended(best: Column, j: Column) -> Column:
        """The best cuts so far and the one of the first j seasons. Rounding makes equal costs equal."""
        options = F.transform(F.sequence(F.lit(0), j - 1), lambda i: F.struct(
            F.round(F.get(best, i)["cost"] + spread(i, j) + price, 9).alias("cost"), (F.get(best, i)["phases"] + 1).alias("phases"),
            F.concat(F.get(best, i)["firsts"], F.array(i)).alias("firsts")))
        return F.concat(best, F.array(F.array_min(options))).cast(CUTS)

    start = F.array(F.struct(F.lit(0.0).alias("cost"), F.lit(0).alias("phases"), F.array().cast("array<int>").alias("firsts"))).cast(CUTS)
    return F.element_at(F.aggregate(F.sequence(F.lit(1), F.size(seasons)), start, extended), -1)["firsts"]


def rating_phases(episodes: DataFrame, price: float = 1.0) -> DataFrame:
    """Phases of each ``sk_title`` over ``episodes`` (sk_title, sk_season, averageRating), none of which is NULL.

    ``price`` is what each further phase must save. ``change`` is the step from the mean of the phase before.
    """
    value = tenths("averageRating")
    seasons = (episodes.groupBy("sk_title", "sk_season").agg(F.count(F.lit(1)).alias("n"), F.sum(value).alias("s"), F.sum(value * value).alias("q"))
               .groupBy("sk_title").agg(F.array_sort(F.collect_list(F.struct("sk_season", "n", "s", "q"))).alias("seasons")))
    zero = F.array(F.struct(*[F.lit(0).cast("long").alias(c) for c in "nsq"])).cast(TOTALS)
    totals = F.aggregate("seasons", zero, lambda sums, x: F.concat(sums, F.array(F.struct(
        *[(F.element_at(sums, -1)[c] + x[c]).alias(c) for c in "nsq"]))).cast(TOTALS))
    cut = (seasons.withColumn("totals", totals).withColumn("firsts", _best_cut("seasons", "totals", price))
           .withColumn("ends", F.concat(F.slice("firsts", 2, F.size("firsts")), F.array(F.size("seasons")))))

    def phase(first: Column, i: Column) -> Column:
        end = F.get("ends", i)
        n = F.get("totals", end)["n"] - F.get("totals", first)["n"]
        s = F.get("totals", end)["s"] - F.get("totals", first)["s"]
        return F.struct((i + 1).alias("phase"), F.get("seasons", first)["sk_season"].alias("first_season"),
                        F.get("seasons", end - 1)["sk_season"].alias("last_season"), n.alias("episodes"), mean_of_tenths(s, n).alias("mean_rating"))

    return (cut.withColumn("phases", F.transform("firsts", phase)).select("sk_title", "phases", F.explode("phases").alias("p"))
            .select("sk_title", "p.*", (F.col("p.mean_rating") - F.get("phases", F.col("p.phase") - 2)["mean_rating"]).alias("change")))


def series_rating_phases(spark: SparkSession, root: str) -> DataFrame:
    """The seasons at which the ratings of each series clearly changed."""
    wh = Warehouse.shared(spark, root)
    ratings = current_ratings(wh.raw.title_ratings).withColumnRenamed("tconst", "sk_episode")
    return rating_phases(wh.dim_episode.where("sk_season is not null").join(ratings, "sk_episode"))
