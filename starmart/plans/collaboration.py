"""The co-credit graph: people linked by the series they share.

Pairs are generated once per title from the distinct (title, person) rows of
the participation fact with an equi self-join on the title; genres are joined
to those title pairs afterwards and names last, so a title with three genres
does not repeat the pairing work. Person 1 is always the smaller id in
code-point order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.numeric import half_even_ratio
from starmart.operators.quantiles import histogram_percentiles, value_histogram
from starmart.operators.ranking import top_n_per_group
from starmart.plans.participation import enriched_participations
from starmart.plans.warehouse import Warehouse
from starmart.session import shuffled


def title_pairs(fact: DataFrame) -> DataFrame:
    """(sk_title, person1_id, person2_id) for every two different people credited on a title."""
    members = fact.select("sk_title", "sk_person").distinct()
    a = members.select("sk_title", F.col("sk_person").alias("person1_id"))
    b = members.select("sk_title", F.col("sk_person").alias("person2_id"))
    return a.join(shuffled(b), "sk_title").where(F.col("person1_id") < F.col("person2_id"))


def _with_names(pairs: DataFrame, names: DataFrame) -> DataFrame:
    n1 = names.select(F.col("sk_person").alias("person1_id"), F.col("primaryName").alias("person1_name"))
    n2 = names.select(F.col("sk_person").alias("person2_id"), F.col("primaryName").alias("person2_name"))
    return pairs.join(shuffled(n1), "person1_id", "left").join(shuffled(n2), "person2_id", "left")


def strongest_collaborations(pairs: DataFrame, dim_person: DataFrame, n: int = 30) -> DataFrame:
    counts = pairs.groupBy("person1_id", "person2_id").agg(F.count(F.lit(1)).alias("shared_titles_count"))
    top = top_n_per_group(counts, [], [F.desc("shared_titles_count"), F.asc("person1_id"), F.asc("person2_id")], n)
    return _with_names(top, dim_person.select("sk_person", "primaryName")).select(
        F.col("rank").cast("int").alias("rank"), "person1_id", "person2_id", "shared_titles_count", "person1_name",
        "person2_name")


def collaborations_by_genre(pairs: DataFrame, enriched: DataFrame) -> DataFrame:
    """Weighted edges per genre: titles of that genre shared by each pair."""
    title_genres = enriched.select("sk_title", F.col("genre_nm").alias("genre")).distinct()
    edges = (pairs.join(shuffled(title_genres), "sk_title")
             .groupBy("genre", "person1_id", "person2_id").agg(F.count(F.lit(1)).alias("shared_titles_count")))
    names = enriched.groupBy("sk_person").agg(F.max("primaryName").alias("primaryName"))
    return _with_names(edges, names).select("genre", "person1_id", "person2_id", "shared_titles_count",
                                            "person1_name", "person2_name")


def _genres_by_rows(edges: DataFrame, n: int) -> DataFrame:
    per = edges.groupBy("genre").agg(F.count(F.lit(1)).alias("pair_count"),
                                     F.avg("shared_titles_count").alias("mean_strength"))
    return top_n_per_group(per, [], [F.desc("pair_count"), F.asc("genre")], n)


def genres_by_pair_count(edges: DataFrame, n: int = 10) -> DataFrame:
    return _genres_by_rows(edges, n).select(F.col("rank").cast("int").alias("rank"), "genre", "pair_count",
                                            "mean_strength")


def top_collaborations_by_genre(edges: DataFrame, genres: int = 10, n: int = 5) -> DataFrame:
    top_genres = F.broadcast(_genres_by_rows(edges, genres).select("genre"))
    top = top_n_per_group(edges.join(top_genres, "genre", "left_semi"), ["genre"],
                          [F.desc("shared_titles_count"), F.asc("person1_id"), F.asc("person2_id")], n)
    return top.select("genre", F.col("rank").cast("int").alias("rank"), "person1_id", "person2_id",
                      "shared_titles_count", "person1_name", "person2_name")


def genre_collaboration_stats(edges: DataFrame) -> DataFrame:
    base = edges.groupBy("genre").agg(F.count(F.lit(1)).alias("pairs_count"),
                                      F.sum("shared_titles_count").alias("_sum"),
                                      F.max("shared_titles_count").alias("max_shared"))
    medians = histogram_percentiles(value_histogram(edges, ["genre"], "shared_titles_count"), ["genre"],
                                    "shared_titles_count", {"median": 0.5})
    return (base.join(medians.select("genre", "median"), "genre")
            .select("genre", "pairs_count", half_even_ratio("_sum", "pairs_count", 2).alias("mean_shared"),
                    (F.rint(F.col("median") * 100) / 100).alias("median_shared"), "max_shared"))


def collaboration_histogram(edges: DataFrame, bins: int = 30) -> DataFrame:
    """Equal-width bins of pair strength from the minimum to the maximum, last bin closed."""
    spark = edges.sparkSession
    values = edges.groupBy("shared_titles_count").agg(F.count(F.lit(1)).alias("c"))
    lo = values.select(F.min("shared_titles_count")).scalar()
    hi = values.select(F.max("shared_titles_count")).scalar()
    width = (hi - lo).cast("double") / F.lit(float(bins))

    def start(b):
        return lo.cast("double") + (b - 1).cast("double") * width

    def end(b):
        return lo.cast("double") + b.cast("double") * width

    v = F.col("shared_titles_count").cast("double")
    guess = F.least(F.greatest(F.floor(F.try_divide(v - lo, width)).cast("int") + 1, F.lit(1)), F.lit(bins))
    # Move the estimate to the bin whose computed bounds contain the value.
    fixed = (F.when(hi == lo, F.lit(1))
             .when((guess > 1) & (v < start(guess)), guess - 1)
             .when((guess < bins) & (v >= end(guess)), guess + 1)
             .otherwise(guess))
    counts = values.withColumn("bin", fixed).groupBy("bin").agg(F.sum("c").alias("pairs"))
    frame = spark.range(1, bins + 1, numPartitions=1).select(F.col("id").cast("int").alias("bin"))
    return (frame.join(counts, "bin", "left")
            .where(lo.isNotNull())
            .select("bin", start(F.col("bin")).alias("bin_start"), end(F.col("bin")).alias("bin_end"),
                    F.coalesce(F.col("pairs"), F.lit(0)).cast("long").alias("pairs")))


def person_collaboration_summary(edges: DataFrame) -> DataFrame:
    ends = (edges.select(F.col("person1_id").alias("sk_person"), F.col("person1_name").alias("person_name"),
                         "shared_titles_count")
            .unionByName(edges.select(F.col("person2_id").alias("sk_person"),
                                      F.col("person2_name").alias("person_name"), "shared_titles_count")))
    return ends.groupBy("sk_person").agg(F.max("person_name").alias("person_name"),
                                         F.sum("shared_titles_count").alias("total_collab_strength"),
                                         F.count(F.lit(1)).alias("num_unique_pairs"))


def cross_genre_pairs(edges: DataFrame, min_genres: int = 2) -> DataFrame:
    per = edges.groupBy("person1_id", "person2_id").agg(
        F.count(F.lit(1)).alias("total_collabs"), F.countDistinct("genre").alias("num_genres"),
        F.max("person1_name").alias("person1_name"), F.max("person2_name").alias("person2_name"))
    return per.where(F.col("num_genres") >= min_genres).select(
        "person1_id", "person2_id", "total_collabs", "num_genres", "person1_name", "person2_name")


def collaboration_box_stats(edges: DataFrame, genres: int = 8) -> DataFrame:
    top_genres = F.broadcast(_genres_by_rows(edges, genres).select("genre"))
    hist = value_histogram(edges.join(top_genres, "genre", "left_semi"), ["genre"], "shared_titles_count")
    q = histogram_percentiles(hist, ["genre"], "shared_titles_count", {"q1": 0.25, "median": 0.5, "q3": 0.75})
    q = q.withColumn("iqr", F.col("q3") - F.col("q1"))
    v = F.col("shared_titles_count")
    fences = hist.join(q, "genre").groupBy("genre", "n", "q1", "median", "q3").agg(
        F.min(F.when(v >= F.col("q1") - 1.5 * F.col("iqr"), v)).alias("lower_whisker"),
        F.max(F.when(v <= F.col("q3") + 1.5 * F.col("iqr"), v)).alias("upper_whisker"))
    outliers = (hist.join(fences.select("genre", "lower_whisker", "upper_whisker"), "genre")
                .groupBy("genre").agg(F.sum(F.when((v < F.col("lower_whisker")) | (v > F.col("upper_whisker")),
                                                   F.col("_c")).otherwise(0)).alias("outliers")))
    return fences.join(outliers, "genre").select(
        "genre", F.col("n").alias("pairs"), "q1", "median", "q3", "lower_whisker", "upper_whisker",
        F.col("outliers").cast("long").alias("outliers"))


def collaboration_network(edges: DataFrame, genres: int = 4, n: int = 15) -> DataFrame:
    top_genres = F.broadcast(_genres_by_rows(edges, genres).select("genre"))
    top = top_n_per_group(edges.join(top_genres, "genre", "left_semi"), ["genre"],
                          [F.desc("shared_titles_count"), F.asc("person1_id"), F.asc("person2_id")], n)
    strongest = top.groupBy("genre").agg(F.max("shared_titles_count").alias("_max"))
    return top.join(strongest, "genre").select(
        "genre", F.col("rank").cast("int").alias("rank"), "person1_id", "person2_id",
        F.coalesce("person1_name", F.concat(F.lit("ID:"), "person1_id")).alias("label1"),
        F.coalesce("person2_name", F.concat(F.lit("ID:"), "person2_id")).alias("label2"),
        "shared_titles_count",
        (F.lit(2.0) + F.lit(3.0) * F.col("shared_titles_count") / F.col("_max")).alias("width"))


def collaboration_totals(edges: DataFrame, fact: DataFrame) -> DataFrame:
    participants = fact.select(F.countDistinct("sk_person")).scalar()
    return edges.agg(F.count(F.lit(1)).alias("edges"), F.countDistinct("genre").alias("genres"),
                     F.coalesce(F.sum("shared_titles_count"), F.lit(0)).cast("long").alias("pair_instances")).select(
        "edges", "genres", participants.alias("participants"), "pair_instances")


def person_profile(fact: DataFrame, dim_title: DataFrame, enriched: DataFrame, summary: DataFrame) -> DataFrame:
    """One row per participant: activity, runtime, genre breadth, collaboration strength and years."""
    years = dim_title.select("sk_title", "startYear")
    per = (fact.join(shuffled(years), "sk_title")
           .groupBy("sk_person").agg(
               F.max("primaryName").alias("primaryName"), F.count(F.lit(1)).alias("participations"),
               F.countDistinct("sk_title").alias("titles"),
               F.coalesce(F.sum("runtimeMinutes"), F.lit(0)).cast("long").alias("total_runtime_minutes"),
               F.min("startYear").alias("first_year"), F.max("startYear").alias("last_year")))
    genres = enriched.groupBy("sk_person").agg(F.countDistinct("genre_nm").alias("num_genres"))
    strength = summary.select("sk_person", "total_collab_strength")
    return (per.join(shuffled(genres), "sk_person", "left").join(shuffled(strength), "sk_person", "left")
            .select("sk_person", "primaryName", "participations", "titles", "total_runtime_minutes",
                    F.coalesce("num_genres", F.lit(0)).cast("long").alias("num_genres"),
                    F.coalesce("total_collab_strength", F.lit(0)).cast("long").alias("total_collab_strength"),
                    "first_year", "last_year"))


# -- queries over a raw root ---------------------------------------------------------


def pairs_of(wh: Warehouse) -> DataFrame:
    return wh.derived("title_pairs", lambda: title_pairs(wh.fact_participations))


def edges_of(wh: Warehouse) -> DataFrame:
    return wh.derived("collaborations_by_genre",
                      lambda: collaborations_by_genre(pairs_of(wh), enriched_participations(wh)))


def strongest_collaborations_query(spark: SparkSession, root: str, n: int = 30) -> DataFrame:
    wh = Warehouse.shared(spark, root)
    return strongest_collaborations(pairs_of(wh), wh.dim_person, n)


def collaborations_by_genre_query(spark: SparkSession, root: str) -> DataFrame:
    return edges_of(Warehouse.shared(spark, root))


def top_collaborations_by_genre_query(spark: SparkSession, root: str) -> DataFrame:
    return top_collaborations_by_genre(edges_of(Warehouse.shared(spark, root)))


def genres_by_pair_count_query(spark: SparkSession, root: str) -> DataFrame:
    return genres_by_pair_count(edges_of(Warehouse.shared(spark, root)))


def genre_collaboration_stats_query(spark: SparkSession, root: str) -> DataFrame:
    return genre_collaboration_stats(edges_of(Warehouse.shared(spark, root)))


def collaboration_histogram_query(spark: SparkSession, root: str) -> DataFrame:
    return collaboration_histogram(edges_of(Warehouse.shared(spark, root)))


def person_collaboration_summary_query(spark: SparkSession, root: str) -> DataFrame:
    return person_collaboration_summary(edges_of(Warehouse.shared(spark, root)))


def cross_genre_pairs_query(spark: SparkSession, root: str) -> DataFrame:
    return cross_genre_pairs(edges_of(Warehouse.shared(spark, root)))


def collaboration_box_stats_query(spark: SparkSession, root: str) -> DataFrame:
    return collaboration_box_stats(edges_of(Warehouse.shared(spark, root)))


def collaboration_network_query(spark: SparkSession, root: str) -> DataFrame:
    return collaboration_network(edges_of(Warehouse.shared(spark, root)))


def collaboration_totals_query(spark: SparkSession, root: str) -> DataFrame:
    wh = Warehouse.shared(spark, root)
    return collaboration_totals(edges_of(wh), wh.fact_participations)


def person_profile_query(spark: SparkSession, root: str) -> DataFrame:
    wh = Warehouse.shared(spark, root)
    edges = edges_of(wh)
    return person_profile(wh.fact_participations, wh.dim_title, enriched_participations(wh),
                          person_collaboration_summary(edges))
