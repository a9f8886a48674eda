"""Graph views of the co-credit network: two people are linked when they share a series.

Components, degrees of separation and PageRank run on the (title, person) rows of the participation fact. Communities,
triangles, cores and likely partners run on the distinct pairs of people credited on a series in scope.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.operators.communities import communities
from starmart.operators.graph import bfs_hops, connected_components, membership_pagerank
from starmart.operators.modeling import co_occurrence
from starmart.operators.partners import core_numbers, likely_partners, partner_counts, triangle_counts
from starmart.operators.ranking import top_n_per_group
from starmart.operators.teams import shared_teams
from starmart.plans.collaboration import pairs_of
from starmart.plans.warehouse import Warehouse
from starmart.session import shuffled


def credit_members(fact: DataFrame) -> DataFrame:
    return fact.select("sk_title", "sk_person").distinct()


def most_active_person(fact: DataFrame) -> DataFrame:
    """One row: the person with the most participations, smallest id on a tie."""
    counts = fact.groupBy("sk_person").agg(F.count(F.lit(1)).alias("n"))
    return top_n_per_group(counts, [], [F.desc("n"), F.asc("sk_person")], 1).select("sk_person")


def partner_degrees(pairs: DataFrame) -> DataFrame:
    distinct_pairs = pairs.select("person1_id", "person2_id").distinct()
    ends = (distinct_pairs.select(F.col("person1_id").alias("sk_person"))
            .unionByName(distinct_pairs.select(F.col("person2_id").alias("sk_person"))))
    return ends.groupBy("sk_person").agg(F.count(F.lit(1)).alias("degree"))


def collaboration_components(spark: SparkSession, root: str) -> DataFrame:
    wh = Warehouse.shared(spark, root)
    return connected_components(credit_members(wh.fact_participations), "sk_person", "sk_title")


def separation_degrees(spark: SparkSession, root: str, source: str | None = None) -> DataFrame:
    """Hops from ``source`` (default: the most active participant) through shared titles."""
    wh = Warehouse.shared(spark, root)
    fact = wh.fact_participations
    start = (spark.createDataFrame([(source,)], "sk_person string") if source is not None
             else most_active_person(fact))
    return bfs_hops(credit_members(fact), "sk_person", "sk_title", start)


def collaboration_pagerank(spark: SparkSession, root: str, damping: float = 0.85) -> DataFrame:
    wh = Warehouse.shared(spark, root)
    ranks = membership_pagerank(credit_members(wh.fact_participations), "sk_person", "sk_title", damping)
    return ranks.join(partner_degrees(pairs_of(wh)), "sk_person").select("sk_person", "pagerank", "degree")


def partner_pairs(wh: Warehouse) -> DataFrame:
    """(a, b, weight): every two people who share a series in scope, and the number of these series."""
    return wh.derived("partner_pairs", lambda: co_occurrence(wh.dim_filter, "sk_title", "sk_person", left="a", right="b",
                                                             count_col="weight"))


def _for_everyone(wh: Warehouse, measures: DataFrame) -> DataFrame:
    """``measures`` of a node beside every person in scope and their number of partners, 0 for people without any."""
    people = wh.dim_filter.select("sk_person").distinct()
    counts = partner_counts(partner_pairs(wh)).withColumnRenamed("node", "sk_person")
    return people.join(shuffled(counts), "sk_person", "left").join(shuffled(measures.withColumnRenamed("node", "sk_person")), "sk_person", "left").fillna(0)


def collaboration_communities(spark: SparkSession, root: str) -> DataFrame:
    """People who work with each other more than with others."""
    found = communities(partner_pairs(Warehouse.shared(spark, root)))
    return found.select(F.col("node").alias("sk_person"), F.col("community").alias("community_id"), F.col("size").alias("community_size"))


def partner_triangles(spark: SparkSession, root: str) -> DataFrame:
    """How many of a person's partners work with each other too, and their share of all pairs of partners."""
    wh = Warehouse.shared(spark, root)
    pairs = F.col("partners") * (F.col("partners") - 1) / 2
    return (_for_everyone(wh, triangle_counts(partner_pairs(wh)))
            .select("sk_person", "partners", "triangles", F.when(F.col("partners") > 1, F.col("triangles") / pairs).alias("clustering")))


def collaboration_cores(spark: SparkSession, root: str) -> DataFrame:
    """How deep in the network each person stands: the largest k of a group whose members have k partners in it."""
    wh = Warehouse.shared(spark, root)
    return _for_everyone(wh, core_numbers(partner_pairs(wh))).select("sk_person", "core", "partners")


def likely_partners_query(spark: SparkSession, root: str, n: int = 5) -> DataFrame:
    """The people each person has not worked with yet but shares the most partners with."""
    wh = Warehouse.shared(spark, root)
    found = likely_partners(partner_pairs(wh), n)
    names = wh.dim_person.select(F.col("sk_person").alias("node"), F.col("primaryName").alias("person_name"))
    others = wh.dim_person.select(F.col("sk_person").alias("partner"), F.col("primaryName").alias("partner_name"))
    return (found.join(names, "node", "left").join(others, "partner", "left")
            .select(F.col("node").alias("sk_person"), "rank", F.col("partner").alias("partner_id"), "score", "person_name", "partner_name"))


def recurring_teams(members: DataFrame, titles: DataFrame, least_titles: int = 2) -> DataFrame:
    """Largest teams of three or more people credited together on ``least_titles`` series, with the years of these series."""
    teams = shared_teams(members, "sk_title", "sk_person", 3, least_titles)
    years = titles.select("sk_title", "startYear")
    return (teams.select("team", F.explode("baskets").alias("sk_title")).join(years, "sk_title")
            .groupBy("team").agg(F.count(F.lit(1)).alias("shared_titles"), F.min("startYear").alias("first_year"), F.max("startYear").alias("last_year"))
            .select(F.array_join("team", ",").alias("team"), F.size("team").alias("people"), "shared_titles", "first_year", "last_year"))


def recurring_teams_query(spark: SparkSession, root: str) -> DataFrame:
    wh = Warehouse.shared(spark, root)
    return recurring_teams(wh.dim_filter, wh.dim_title)
