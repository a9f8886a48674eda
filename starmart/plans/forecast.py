"""Forecasts of how the coming season of a series will be rated.

A season usually differs from the one before it by a common drift, falls back
after an unusually good or bad season, and moves towards the usual level. How
strongly, is learned by least squares from all other series: a series' own
ratings never enter the weights of its forecasts, only the seasons before the
forecast one do. So past forecasts stay as they were when new ratings arrive.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.plans.ratings import seasons_of
from starmart.plans.warehouse import Warehouse

#: Added to the sums of squares, in squared hundredths of a point: with few known seasons the weights stay near zero.
RIDGE = 10_000.0


def season_forecasts(seasons: DataFrame) -> DataFrame:
    """(sk_title, sk_season, known_rating, predicted_rating) of every rated season but a series' first, and its coming one.

    ``seasons`` has one row per season with sk_title, sk_season and avg_rating; seasons without a rating are left out.
    The coming season follows the last rated one and has no known_rating. With no other series to learn from, the last
    rating is the forecast. All sums are whole hundredths, so a rerun gives the same forecasts.
    """
    rated = seasons.where("avg_rating is not null").select(
        "sk_title", "sk_season", F.col("avg_rating").alias("known_rating"), F.round(F.col("avg_rating") * 100).cast("long").alias("y"))
    coming = rated.groupBy("sk_title").agg((F.max("sk_season") + 1).alias("sk_season"))
    series = Window.partitionBy("sk_title")
    before = series.orderBy("sk_season").rowsBetween(Window.unboundedPreceding, -1)
    rows = (rated.unionByName(coming, allowMissingColumns=True)
            .withColumns({"last": F.last("y").over(before), "usual": F.round(F.avg("y").over(before)).cast("long")})
            .where("last is not null")
            .withColumns({"jump": F.col("last") - F.col("usual"), "change": F.col("y") - F.col("last")}))

    known = F.when(F.col("y").isNotNull(), F.lit(1).cast("long"))
    level, jump, change = F.col("last"), F.col("jump"), F.col("change")
    terms = {"n": known, "l": known * level, "j": known * jump, "c": change, "ll": known * level * level,
             "jj": known * jump * jump, "lj": known * level * jump, "lc": level * change, "jc": jump * change}
    terms = {name: F.coalesce(term, F.lit(0).cast("long")) for name, term in terms.items()}
    totals = rows.agg(F.struct(*[F.sum(term).alias(name) for name, term in terms.items()])).scalar()
    others = (rows.withColumn("_all", totals)
              .withColumns({f"_{name}": (F.col(f"_all.{name}") - F.sum(term).over(series)).cast("double") for name, term in terms.items()}))

    n = F.nullif(F.col("_n"), F.lit(0.0))

    def mean(name: str):
        return F.col(f"_{name}") / n

    def spread(a: str, b: str):
        return mean(a + b) - mean(a) * mean(b)

    others = others.withColumns({"ll": spread("l", "l") + F.lit(RIDGE) / n, "jj": spread("j", "j") + F.lit(RIDGE) / n,
                                 "lj": spread("l", "j"), "lc": spread("l", "c"), "jc": spread("j", "c")})
    weight_level = F.expr("(lc * jj - jc * lj) / (ll * jj - lj * lj)")
    weight_jump = F.expr("(jc * ll - lc * lj) / (ll * jj - lj * lj)")
    shift = mean("c") + weight_level * (level - mean("l")) + weight_jump * (jump - mean("j"))
    forecast = (level + F.coalesce(shift, F.lit(0.0))) / 100
    return others.select("sk_title", "sk_season", "known_rating",
                         F.greatest(F.lit(0.0), F.least(F.lit(10.0), forecast)).alias("predicted_rating"))


def next_season_rating(spark: SparkSession, root: str) -> DataFrame:
    """Forecasts for the coming season of every rated series of ``root``, beside those for its past seasons."""
    return season_forecasts(seasons_of(Warehouse.shared(spark, root)))
