"""How many different people took part, for any set of decades and genres, from stored summaries.

A summary row holds a sketch of the people of one decade and genre. Sketches merge without counting anyone twice, so
the summaries answer every such question without reading the credits again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.plans.warehouse import Warehouse
from starmart.session import stored

#: Sketches of 2^14 cells: estimates are off by less than 1% as a rule.
SKETCH_BITS = 14


def participant_summaries(credits: DataFrame, titles: DataFrame, title_genres: DataFrame) -> DataFrame:
    """(decade, genre, people, titles, led_titles): one mergeable row per decade and genre.

    ``credits`` has sk_title and sk_person, ``titles`` sk_title and startYear, ``title_genres`` sk_title and genre. Each
    title leads the row of its first genre, so ``led_titles`` adds up over genres without counting a title twice.
    """
    decade = (F.floor(F.col("startYear") / 10) * 10).cast("int").alias("decade")
    placed = title_genres.distinct().join(titles.select("sk_title", decade), "sk_title").join(credits.select("sk_title").distinct(), "sk_title")
    leading = title_genres.groupBy("sk_title").agg(F.min("genre").alias("first"))
    counts = (placed.join(leading, "sk_title").groupBy("decade", "genre")
              .agg(F.countDistinct("sk_title").alias("titles"), F.count_if(F.col("genre") == F.col("first")).alias("led_titles")))
    sketches = (credits.select("sk_title", "sk_person").join(placed, "sk_title").groupBy("decade", "genre")
                .agg(F.hll_sketch_agg("sk_person", SKETCH_BITS).alias("people")))
    return sketches.join(counts, ["decade", "genre"])


def people_of(sketches: str = "people") -> Column:
    """Aggregate: estimated number of different people over several summaries."""
    return F.hll_sketch_estimate(F.hll_union_agg(sketches)).alias("approx_people")


def reach(summaries: DataFrame) -> DataFrame:
    """People and titles per decade and genre, per decade, per genre and overall; NULL stands for all."""
    decade, genre = F.col("decade"), F.col("genre")
    every = F.lit(None)
    views = [([decade, genre], "titles"), ([decade, every.cast("string").alias("genre")], "led_titles"),
             ([every.cast("int").alias("decade"), genre], "titles"), ([every.cast("int").alias("decade"), every.cast("string").alias("genre")], "led_titles")]
    parts = [summaries.groupBy(*keys).agg(people_of(), F.sum(titles).alias("titles")) for keys, titles in views]
    result = parts[0]
    for part in parts[1:]:
        result = result.unionByName(part)
    return result


def participant_reach(spark: SparkSession, root: str) -> DataFrame:
    """Distinct people per decade, genre and both, read from summaries that this job stores."""
    wh = Warehouse.shared(spark, root)
    genres = wh.bridge_genres.join(wh.dim_genres, "sk_genre").select("sk_title", F.col("genre_nm").alias("genre"))
    return reach(stored(participant_summaries(wh.dim_filter, wh.dim_title, genres), "participant-summaries"))
