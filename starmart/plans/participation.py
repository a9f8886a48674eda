"""Participation analytics over the factless participation fact.

A participation is a row of ``fact_participations``: one role, so a credit
with two characters counts twice. Queries that date participations use the
premiere year of the series (``dim_title.startYear``); decades are
``floor(year / 10) * 10``. Every ranking ends in an ascending id so ties never
depend on row order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.functions.numeric import half_even_ratio
from starmart.operators.quantiles import exact_percentiles, value_histogram
from starmart.operators.ranking import top_n_per_group
from starmart.plans.warehouse import Warehouse
from starmart.session import shuffled


def _names(dim_person: DataFrame, *extra: str) -> DataFrame:
    return shuffled(dim_person.select("sk_person", "primaryName", *extra))


def dated_fact(fact: DataFrame, dim_title: DataFrame) -> DataFrame:
    """Participations with the series premiere year and decade; undated rows dropped."""
    years = dim_title.select("sk_title", "startYear")
    return (fact.join(shuffled(years), "sk_title")
            .where(F.col("startYear").isNotNull())
            .withColumn("decade", (F.floor(F.col("startYear") / 10) * 10).cast("int")))


def participations_with_genres(fact: DataFrame, bridge_genres: DataFrame, dim_genres: DataFrame) -> DataFrame:
    """Distinct (person, name, title, genre) rows of participations on series with genres."""
    genres = bridge_genres.select("sk_title", "sk_genre").join(dim_genres, "sk_genre").select("sk_title", "genre_nm")
    return (fact.select("sk_person", "primaryName", "sk_title").distinct()
            .join(shuffled(genres), "sk_title")
            .select("sk_person", "primaryName", "sk_title", "genre_nm")
            .distinct())


def participations_by_type(fact: DataFrame) -> DataFrame:
    return fact.groupBy("titleType").agg(F.count(F.lit(1)).alias("participations"))


def most_active(fact: DataFrame, dim_person: DataFrame, n: int = 10) -> DataFrame:
    """Top ``n`` people per title type by participations, with name and life years."""
    counts = fact.groupBy("titleType", "sk_person").agg(F.count(F.lit(1)).alias("total_participations"))
    top = top_n_per_group(counts, ["titleType"], [F.desc("total_participations"), F.asc("sk_person")], n)
    return (top.join(_names(dim_person, "birthYear", "deathYear"), "sk_person", "left")
            .select("titleType", F.col("rank").cast("int").alias("rank"), "sk_person", "primaryName", "birthYear",
                    "deathYear", "total_participations"))


def most_active_known_for(active: DataFrame, bridge_kwn_titles: DataFrame, dim_title: DataFrame) -> DataFrame:
    """The most active people expanded to their in-scope known-for series."""
    known = bridge_kwn_titles.select("sk_person", "sk_title").distinct()
    titles = dim_title.select("sk_title", "primaryTitle", "startYear")
    return (F.broadcast(active.select("titleType", "rank", "sk_person", "primaryName", "total_participations"))
            .join(known, "sk_person")
            .join(titles, "sk_title")
            .select("titleType", "rank", "sk_person", "primaryName", "total_participations", "sk_title",
                    "primaryTitle", "startYear"))


def top_runtime(fact: DataFrame, dim_person: DataFrame, n: int = 20) -> DataFrame:
    """Top ``n`` people by runtime summed over their participations (NULL as 0)."""
    totals = fact.groupBy("sk_person").agg(
        F.coalesce(F.sum("runtimeMinutes"), F.lit(0)).cast("long").alias("total_runtime_minutes"),
        F.count(F.lit(1)).alias("participation_count"))
    top = top_n_per_group(totals, [], [F.desc("total_runtime_minutes"), F.desc("participation_count"),
                                       F.asc("sk_person")], n)
    return (top.join(_names(dim_person), "sk_person", "left")
            .select(F.col("rank").cast("int").alias("rank"), "sk_person", "primaryName", "total_runtime_minutes",
                    "participation_count"))


def longest_title(top_people: DataFrame, fact: DataFrame) -> DataFrame:
    """Each listed person's participated series with the longest runtime, NULL runtimes last."""
    people = F.broadcast(top_people.select("sk_person", "primaryName", "total_runtime_minutes", "participation_count"))
    titles = (fact.join(people.select("sk_person"), "sk_person", "left_semi")
              .select("sk_person", "sk_title", "primaryTitle", "runtimeMinutes").distinct())
    best = top_n_per_group(titles, ["sk_person"], [F.desc_nulls_last("runtimeMinutes"), F.asc("sk_title")], 1)
    return people.join(best.drop("rank"), "sk_person").select(
        "sk_person", "primaryName", "total_runtime_minutes", "participation_count", "sk_title", "primaryTitle",
        "runtimeMinutes")


def most_known_titles(bridge_kwn_titles: DataFrame, dim_person: DataFrame, n: int = 20) -> DataFrame:
    counts = bridge_kwn_titles.groupBy("sk_person").agg(F.count(F.lit(1)).alias("known_title_count"))
    top = top_n_per_group(counts, [], [F.desc("known_title_count"), F.asc("sk_person")], n)
    return (top.join(_names(dim_person), "sk_person", "left")
            .select(F.col("rank").cast("int").alias("rank"), "sk_person", "primaryName", "known_title_count"))


def known_vs_actual(known: DataFrame, fact: DataFrame) -> DataFrame:
    """Pearson r and least-squares line of known-for counts (y) on participations (x).

    Sums of the integer counts are exact, so the statistics are computed from
    them directly; NULL where undefined.
    """
    people = F.broadcast(known.select("sk_person", F.col("known_title_count").alias("y")))
    xy = fact.join(people, "sk_person").groupBy("sk_person", "y").agg(F.count(F.lit(1)).alias("x"))
    s = xy.agg(F.count(F.lit(1)).alias("n"), F.sum("x").alias("sx"), F.sum("y").alias("sy"),
               F.sum(F.col("x") * F.col("x")).alias("sxx"), F.sum(F.col("y") * F.col("y")).alias("syy"),
               F.sum(F.col("x") * F.col("y")).alias("sxy"))
    n, sx, sy = F.col("n"), F.col("sx"), F.col("sy")
    num = (n * F.col("sxy") - sx * sy).cast("double")
    dx = (n * F.col("sxx") - sx * sx).cast("double")
    dy = (n * F.col("syy") - sy * sy).cast("double")
    slope = F.when((n >= 2) & (dx > 0), num / dx)
    return s.select(
        n.cast("long").alias("n"),
        F.when((n >= 2) & (dx > 0) & (dy > 0), num / (F.sqrt(dx) * F.sqrt(dy))).alias("pearson_r"),
        slope.alias("slope"),
        F.when((n >= 2) & (dx > 0), (sy.cast("double") - slope * sx.cast("double")) / n.cast("double")).alias("intercept"))


def genre_diversity(fact: DataFrame, bridge_genres: DataFrame, dim_person: DataFrame, n: int = 20) -> DataFrame:
    rows = fact.select("sk_person", "sk_title").join(shuffled(bridge_genres.select("sk_title", "sk_genre")), "sk_title")
    per = rows.groupBy("sk_person").agg(F.countDistinct("sk_genre").alias("distinct_genres_count"),
                                        F.count(F.lit(1)).alias("participation_count"))
    top = top_n_per_group(per, [], [F.desc("distinct_genres_count"), F.desc("participation_count"),
                                    F.asc("sk_person")], n)
    return (top.join(_names(dim_person), "sk_person", "left")
            .select(F.col("rank").cast("int").alias("rank"), "sk_person", "primaryName", "distinct_genres_count",
                    "participation_count"))


def decade_activity(dated: DataFrame) -> DataFrame:
    per = dated.groupBy("decade").agg(F.countDistinct("sk_person").alias("unique_participants"),
                                      F.count(F.lit(1)).alias("total_participations"))
    return per.withColumn("avg_participations_per_person",
                          half_even_ratio("total_participations", "unique_participants", 2))


def new_entrants(dated: DataFrame) -> DataFrame:
    first = dated.groupBy("sk_person").agg(F.min("startYear").alias("first_year"))
    return (first.withColumn("entry_decade", (F.floor(F.col("first_year") / 10) * 10).cast("int"))
            .groupBy("entry_decade").agg(F.count(F.lit(1)).alias("new_entrants")))


def career_peak(dated: DataFrame, dim_person: DataFrame) -> DataFrame:
    """Busiest decade per person (earliest on a tie), first and last decade and span in years."""
    per_decade = dated.groupBy("sk_person", "decade").agg(F.count(F.lit(1)).alias("n"))
    per_person = per_decade.groupBy("sk_person").agg(
        F.max(F.struct(F.col("n"), (-F.col("decade")).alias("neg"))).alias("_peak"),
        F.min("decade").alias("first_decade"), F.max("decade").alias("last_decade"))
    return (per_person.join(_names(dim_person), "sk_person", "left")
            .select("sk_person", "primaryName", (-F.col("_peak.neg")).cast("int").alias("peak_decade"),
                    F.col("_peak.n").alias("peak_participations"), "first_decade", "last_decade",
                    (F.col("last_decade") - F.col("first_decade")).cast("int").alias("career_span_decades")))


def career_distributions(peaks: DataFrame) -> DataFrame:
    by_peak = peaks.groupBy(F.col("peak_decade").alias("value")).agg(F.count(F.lit(1)).alias("people"))
    by_span = peaks.groupBy(F.col("career_span_decades").alias("value")).agg(F.count(F.lit(1)).alias("people"))
    return (by_peak.select(F.lit("peak_decade").alias("measure"), "value", "people")
            .unionByName(by_span.select(F.lit("career_span").alias("measure"), "value", "people")))


def career_summary(peaks: DataFrame) -> DataFrame:
    """People, mean, exact median and max span, and the modal peak decade (smallest on a tie)."""
    base = peaks.agg(F.count(F.lit(1)).alias("people"), F.avg("career_span_decades").alias("mean_span"),
                     F.max("career_span_decades").alias("max_span"))
    median = exact_percentiles(peaks, [], "career_span_decades", {"median_span": 0.5}).select("median_span")
    modes = peaks.groupBy("peak_decade").agg(F.count(F.lit(1)).alias("c"))
    modal = modes.agg(F.max(F.struct(F.col("c"), (-F.col("peak_decade")).alias("neg"))).alias("m"))
    return base.select(
        "people", "mean_span", median.scalar().alias("median_span"), "max_span",
        (-modal.select("m.neg").scalar()).cast("int").alias("modal_peak_decade"))


def career_survival(dated: DataFrame, quiet_years: int = 5) -> DataFrame:
    """Share of careers that last beyond each length, by decade of entry, with unfinished careers counted as such.

    ``dated`` has sk_person and startYear of each credited series. A career has ended if its last series started at
    least ``quiet_years`` before the newest one of all; the others are only known to have lasted this long so far.
    """
    careers = dated.groupBy("sk_person").agg(F.min("startYear").alias("first"), F.max("startYear").alias("last"))
    newest = dated.agg(F.max("startYear").alias("year"))
    over = F.col("last") <= newest.scalar() - quiet_years
    lengths = (careers.select((F.floor(F.col("first") / 10) * 10).cast("int").alias("entry_decade"),
                              (F.col("last") - F.col("first")).cast("int").alias("length"), over.alias("over"))
               .groupBy("entry_decade", "length").agg(F.count_if("over").alias("ended"), F.count_if(~F.col("over")).alias("unfinished")))
    # One row per length, so a decade has as many rows as years at most.
    longer = Window.partitionBy("entry_decade").orderBy(F.desc("length"))
    shorter = Window.partitionBy("entry_decade").orderBy("length")
    return (lengths.withColumn("at_risk", F.sum(F.col("ended") + F.col("unfinished")).over(longer))
            .select("entry_decade", "length", "at_risk", "ended", "unfinished",
                    F.product(1 - F.col("ended") / F.col("at_risk")).over(shorter).alias("survival")))


def genre_specialization(enriched: DataFrame) -> DataFrame:
    per = enriched.groupBy("sk_person").agg(
        F.max("primaryName").alias("primaryName"), F.countDistinct("genre_nm").alias("num_genres"),
        F.count(F.lit(1)).alias("participation_count"))
    per = per.withColumn("intensity", F.col("participation_count") / F.col("num_genres"))
    mean = per.select(F.avg("num_genres")).scalar()
    return per.withColumn("mean_num_genres", mean).select(
        "sk_person", "primaryName", "num_genres", "participation_count", "intensity", "mean_num_genres")


def specialists_generalists(spec: DataFrame, n: int = 10, max_specialist: int = 2,
                            min_generalist: int = 10) -> DataFrame:
    order = [F.desc("participation_count"), F.asc("sk_person")]
    cols = ["person_group", F.col("rank").cast("int").alias("rank"), "sk_person", "primaryName", "num_genres",
            "participation_count", "intensity"]
    spec_rows = top_n_per_group(spec.where(F.col("num_genres") <= max_specialist), [], order, n)
    gen_rows = top_n_per_group(spec.where(F.col("num_genres") > min_generalist), [], order, n)
    return (spec_rows.withColumn("person_group", F.lit("specialist")).select(*cols)
            .unionByName(gen_rows.withColumn("person_group", F.lit("generalist")).select(*cols)))


def role_genre_distribution(fact: DataFrame, bridge_genres: DataFrame, dim_genres: DataFrame) -> DataFrame:
    genres = bridge_genres.select("sk_title", "sk_genre").join(dim_genres, "sk_genre")
    return (fact.where(F.col("category").isNotNull()).select("sk_title", "category")
            .join(shuffled(genres), "sk_title")
            .groupBy("category", "genre_nm").agg(F.count(F.lit(1)).alias("role_count")))


def top_roles(fact: DataFrame, n: int = 10) -> DataFrame:
    counts = fact.where(F.col("category").isNotNull()).groupBy("category").agg(F.count(F.lit(1)).alias("role_count"))
    return top_n_per_group(counts, [], [F.desc("role_count"), F.asc("category")], n).select(
        F.col("rank").cast("int").alias("rank"), "category", "role_count")


def dominant_role_share(distribution: DataFrame, n: int = 10) -> DataFrame:
    totals = distribution.groupBy("genre_nm").agg(F.sum("role_count").alias("total_roles"))
    dominant = top_n_per_group(distribution, ["genre_nm"], [F.desc("role_count"), F.asc("category")], 1)
    shares = (dominant.join(totals, "genre_nm")
              .select("genre_nm", F.col("category").alias("dominant_category"),
                      (F.col("role_count") / F.col("total_roles") * 100).alias("share_pct"), "total_roles"))
    return top_n_per_group(shares, [], [F.desc("share_pct"), F.asc("genre_nm")], n).select(
        F.col("rank").cast("int").alias("rank"), "genre_nm", "dominant_category", "share_pct",
        F.col("total_roles").cast("long").alias("total_roles"))


def participation_intensity(enriched: DataFrame, n: int = 15, genre_mode: str = "all") -> DataFrame:
    """Distinct titles, genres and titles per genre per person; top ``n`` by titles and by ratio.

    ``genre_mode='first'`` counts only the smallest genre name of each title.
    """
    rows = enriched
    if genre_mode == "first":
        rows = enriched.groupBy("sk_person", "primaryName", "sk_title").agg(F.min("genre_nm").alias("genre_nm"))
    per = rows.groupBy("sk_person").agg(
        F.max("primaryName").alias("primaryName"), F.countDistinct("sk_title").alias("total_titles"),
        F.countDistinct("genre_nm").alias("unique_genres"))
    per = per.withColumn("avg_titles_per_genre", F.col("total_titles") / F.col("unique_genres"))
    cols = ["ranking", F.col("rank").cast("int").alias("rank"), "sk_person", "primaryName", "total_titles",
            "unique_genres", "avg_titles_per_genre"]
    by_titles = top_n_per_group(per, [], [F.desc("total_titles"), F.asc("sk_person")], n)
    by_ratio = top_n_per_group(per, [], [F.desc("avg_titles_per_genre"), F.asc("sk_person")], n)
    return (by_titles.withColumn("ranking", F.lit("by_titles")).select(*cols)
            .unionByName(by_ratio.withColumn("ranking", F.lit("by_ratio")).select(*cols)))


def genre_herfindahl(enriched: DataFrame) -> DataFrame:
    per_genre = enriched.groupBy("sk_person", "genre_nm").agg(F.count(F.lit(1)).alias("n"))
    per = per_genre.groupBy("sk_person").agg(F.count(F.lit(1)).alias("num_genres"),
                                             F.sum(F.col("n") * F.col("n")).alias("_sq"), F.sum("n").alias("_t"))
    return per.select("sk_person", "num_genres",
                      (F.col("_sq").cast("double") / (F.col("_t") * F.col("_t")).cast("double")).alias("hhi"))


def titles_per_active_year(dated: DataFrame) -> DataFrame:
    per = dated.groupBy("sk_person").agg(F.countDistinct("sk_title").alias("titles"),
                                         F.min("startYear").alias("first_year"), F.max("startYear").alias("last_year"))
    active = (F.col("last_year") - F.col("first_year") + 1).cast("int")
    return per.select("sk_person", "titles", "first_year", "last_year", active.alias("active_years"),
                      (F.col("titles") / active).alias("titles_per_year"))


def participants_vs_series(dated: DataFrame) -> DataFrame:
    return dated.groupBy("startYear").agg(F.countDistinct("sk_person").alias("participants"),
                                          F.countDistinct("sk_title").alias("series"),
                                          F.count(F.lit(1)).alias("participations"))


# -- queries over a raw root ---------------------------------------------------------


def _wh(spark: SparkSession, root: str) -> Warehouse:
    return Warehouse.shared(spark, root)


def enriched_participations(wh: Warehouse) -> DataFrame:
    return wh.derived("participations_with_genres",
                      lambda: participations_with_genres(wh.fact_participations, wh.bridge_genres, wh.dim_genres))


def participations_with_genres_query(spark: SparkSession, root: str) -> DataFrame:
    return enriched_participations(_wh(spark, root))


def participations_by_type_query(spark: SparkSession, root: str) -> DataFrame:
    return participations_by_type(_wh(spark, root).fact_participations)


def most_active_participants(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    wh = _wh(spark, root)
    return most_active(wh.fact_participations, wh.dim_person, n)


def most_active_known_for_query(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    wh = _wh(spark, root)
    return most_active_known_for(most_active(wh.fact_participations, wh.dim_person, n), wh.bridge_kwn_titles,
                                 wh.dim_title)


def top_runtime_people(spark: SparkSession, root: str, n: int = 20) -> DataFrame:
    wh = _wh(spark, root)
    return top_runtime(wh.fact_participations, wh.dim_person, n)


def longest_title_per_person(spark: SparkSession, root: str, n: int = 20) -> DataFrame:
    wh = _wh(spark, root)
    return longest_title(top_runtime(wh.fact_participations, wh.dim_person, n), wh.fact_participations)


def most_known_titles_query(spark: SparkSession, root: str, n: int = 20) -> DataFrame:
    wh = _wh(spark, root)
    return most_known_titles(wh.bridge_kwn_titles, wh.dim_person, n)


def known_vs_actual_fit(spark: SparkSession, root: str, n: int = 20) -> DataFrame:
    wh = _wh(spark, root)
    return known_vs_actual(most_known_titles(wh.bridge_kwn_titles, wh.dim_person, n), wh.fact_participations)


def genre_diversity_query(spark: SparkSession, root: str, n: int = 20) -> DataFrame:
    wh = _wh(spark, root)
    return genre_diversity(wh.fact_participations, wh.bridge_genres, wh.dim_person, n)


def dated_participations(wh: Warehouse) -> DataFrame:
    return wh.derived("fact_dated", lambda: dated_fact(wh.fact_participations, wh.dim_title))


def decade_activity_query(spark: SparkSession, root: str) -> DataFrame:
    return decade_activity(dated_participations(_wh(spark, root)))


def new_entrants_by_decade(spark: SparkSession, root: str) -> DataFrame:
    return new_entrants(dated_participations(_wh(spark, root)))


def career_peak_query(spark: SparkSession, root: str) -> DataFrame:
    wh = _wh(spark, root)
    return career_peak(dated_participations(wh), wh.dim_person)


def career_distributions_query(spark: SparkSession, root: str) -> DataFrame:
    wh = _wh(spark, root)
    return career_distributions(career_peak(dated_participations(wh), wh.dim_person))


def career_summary_query(spark: SparkSession, root: str) -> DataFrame:
    wh = _wh(spark, root)
    return career_summary(career_peak(dated_participations(wh), wh.dim_person))


def genre_specialization_query(spark: SparkSession, root: str) -> DataFrame:
    return genre_specialization(enriched_participations(_wh(spark, root)))


def specialists_generalists_query(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    return specialists_generalists(genre_specialization(enriched_participations(_wh(spark, root))), n)


def role_genre_distribution_query(spark: SparkSession, root: str) -> DataFrame:
    wh = _wh(spark, root)
    return role_genre_distribution(wh.fact_participations, wh.bridge_genres, wh.dim_genres)


def top_roles_query(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    return top_roles(_wh(spark, root).fact_participations, n)


def dominant_role_share_query(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    wh = _wh(spark, root)
    return dominant_role_share(role_genre_distribution(wh.fact_participations, wh.bridge_genres, wh.dim_genres), n)


def participation_intensity_query(spark: SparkSession, root: str, n: int = 15) -> DataFrame:
    return participation_intensity(enriched_participations(_wh(spark, root)), n)


def genre_herfindahl_query(spark: SparkSession, root: str) -> DataFrame:
    return genre_herfindahl(enriched_participations(_wh(spark, root)))


def titles_per_active_year_query(spark: SparkSession, root: str) -> DataFrame:
    return titles_per_active_year(dated_participations(_wh(spark, root)))


def participants_vs_series_query(spark: SparkSession, root: str) -> DataFrame:
    return participants_vs_series(dated_participations(_wh(spark, root)))


def career_survival_query(spark: SparkSession, root: str) -> DataFrame:
    wh = _wh(spark, root)
    return career_survival(wh.dim_filter.select("sk_title", "sk_person").join(shuffled(wh.dim_title.select("sk_title", "startYear")), "sk_title"))
