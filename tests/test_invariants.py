"""Laws the warehouse and analytics must keep, checked on the odd tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from starmart.plans import collaboration as collab
from starmart.plans import participation as part
from starmart.plans import quality, ratings
from starmart.plans.warehouse import Warehouse
from starmart.sources.catalog import RawTables


@pytest.fixture(scope="module")
def wh(spark, odd):
    return Warehouse.shared(spark, odd)


def test_bridge_weights_sum_to_one(wh):
    for table, owner, weight in (("bridge_profession_group", "sk_person", "weight_factor_prf"),
                                 ("bridge_genres", "sk_title", "weight_factor_gen"),
                                 ("bridge_kwn_titles", "sk_person", "weighting_factor_grp")):
        sums = wh.table(table).groupBy(owner).agg(F.sum(weight).alias("s"))
        assert sums.where(F.abs(F.col("s") - 1.0) > 1e-9).count() == 0


def test_pair_instances_equal_pairs_per_title(wh):
    edges = collab.edges_of(wh)
    enriched = part.enriched_participations(wh)
    per_title = enriched.groupBy("genre_nm", "sk_title").agg(F.countDistinct("sk_person").alias("n"))
    expected = per_title.agg(F.sum(F.col("n") * (F.col("n") - 1) / 2)).first()[0]
    assert edges.agg(F.sum("shared_titles_count")).first()[0] == expected


def test_corrected_votes_ignore_repeated_credits(spark, odd):
    base = Warehouse(RawTables(spark, odd))
    raw = RawTables(spark, odd)
    raw.override("title_principals", raw.title_principals.unionAll(raw.title_principals))
    doubled = Warehouse(raw)

    def by_year(w):
        rated = ratings.rated_episodes(w.fact_ratings, w.dim_episode, w.dim_title)
        return {r.year: r for r in ratings.rating_measures_by_year(rated).collect()}

    one, two = by_year(base), by_year(doubled)
    assert one.keys() == two.keys()
    for year in one:
        assert one[year].corrected_votes == two[year].corrected_votes
        assert one[year].unique_episodes == two[year].unique_episodes
        assert two[year].fact_rows == 2 * one[year].fact_rows


def test_results_do_not_depend_on_partitioning(spark, odd):
    def snapshot():
        w = Warehouse(RawTables(spark, odd))
        pairs = collab.title_pairs(w.fact_participations)
        edges = collab.collaborations_by_genre(pairs, part.participations_with_genres(
            w.fact_participations, w.bridge_genres, w.dim_genres))
        return (sorted(map(tuple, w.bridge_profession_group.collect())),
                sorted(map(tuple, w.fact_series_performance.collect())),
                sorted(map(tuple, edges.select("genre", "person1_id", "person2_id", "shared_titles_count").collect())))

    before = snapshot()
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        after = snapshot()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert before == after


def test_keyed_dimensions_pass_validation(wh):
    summary = {r.table_name: r for r in quality.validation_summary(
        {name: wh.table(name) for name in quality.WAREHOUSE_KEYS}).collect()}
    for name in ("dim_person", "dim_profession", "dim_genres", "dim_title", "dim_roles"):
        assert summary[name].passed
    assert summary["fact_participations"].row_count == wh.fact_participations.count()
