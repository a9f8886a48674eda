"""A hand-made catalogue whose warehouse and analytics were derived by hand.

The titles, people and credits are made up for the test. They pin the scope
rules, the numbering gaps of the group keys, the character explode, the grain
of every fact and the half-even rounding of season measures.
"""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from starmart.operators.modeling import sum_at_grain
from starmart.plans import collaboration as collab
from starmart.plans import participation as part
from starmart.plans.ratings import exact_mean
from starmart.plans.warehouse import Warehouse
from starmart.schemas import RAW_SCHEMAS, RAW_TABLES
from starmart.sources.catalog import RawTables

N = None
TITLES = [
    ("tt01", "tvSeries", "Alpha", 0, 2005, 40, "Comedy,Drama"),
    ("tt02", "tvSeries", '"Beta', 0, 2000, N, "Action"),
    ("tt03", "tvSeries", "Gamma", 0, 2013, 30, "Drama"),
    ("tt04", "tvSeries", "Delta", 0, 2020, N, N),
    ("tt05", "tvSeries", "Old", 0, 1999, 30, "Western"),
    ("tt06", "tvSeries", "Late", 1, 2010, 30, "Adult"),
    ("tt07", "movie", "Film", 0, 2010, 90, "Horror"),
    ("tt11", "tvEpisode", "E1", 0, 2005, 40, N),
    ("tt12", "tvEpisode", "E2", 0, 2005, 42, N),
    ("tt13", "tvEpisode", "E3", 0, 2006, N, N),
    ("tt14", "tvEpisode", "E4", 0, 2006, 41, N),
    ("tt15", "tvEpisode", "E5", 0, 2013, 30, N),
    ("tt16", "tvEpisode", "E6", 0, 2000, 20, N),
]
NAMES = [("nm1", "Ann", "actor,writer", "tt01,tt03,tt07"), ("nm2", "Bob", "editor", "tt07"),
         ("nm3", "Cy", "director", "tt01"), ("nm4", "Di", N, N), ("nm5", "Ed", "actor", N)]
CREDITS = [("tt01", 1, "nm1", "actor", '["A","B"]'), ("tt01", 2, "nm3", "director", N), ("tt01", 3, "nm4", "self", "Host"),
           ("tt03", 1, "nm1", "actor", "[]"), ("tt03", 2, "nm3", "director", N), ("tt04", 1, "nm1", "writer", N),
           ("tt07", 1, "nm2", "editor", N), ("tt11", 1, "nm1", "actor", '["A"]'), ("tt11", 2, "nm3", "director", N),
           ("tt11", 3, "nm4", "self", N), ("tt12", 1, "nm5", "actor", '["C"]'), ("tt15", 1, "nm1", "actor", N)]
EPISODES = [("tt11", "tt01", 1, 1), ("tt12", "tt01", 1, 2), ("tt13", "tt01", 2, 1), ("tt14", "tt01", N, N),
            ("tt15", "tt03", 1, 1), ("tt16", "tt02", 1, 1)]
RATINGS = [("tt11", 7.0, 100), ("tt12", 7.5, 100), ("tt15", 9.0, 50), ("tt16", 5.0, 10)]


@pytest.fixture(scope="module")
def wh(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("micro"))
    rows = {
        "title_basics": [(t, ty, ti, ti, a, y, N, rt, g) for t, ty, ti, a, y, rt, g in TITLES],
        "name_basics": [(n, nm, N, N, p, k) for n, nm, p, k in NAMES],
        "title_principals": [(t, o, n, c, N, ch) for t, o, n, c, ch in CREDITS],
        "title_episode": EPISODES,
        "title_ratings": RATINGS,
    }
    for table in RAW_TABLES:
        spark.createDataFrame(rows.get(table, []), RAW_SCHEMAS[table]).write.parquet(f"{root}/{table}.parquet")
    return Warehouse(RawTables(spark, root))


def collect(df, *cols):
    return sorted(tuple(r) for r in df.select(*cols).collect())


def test_scope_and_episodes(wh):
    assert collect(wh.dim_filter, "sk_title", "sk_person") == [
        ("tt01", "nm1"), ("tt01", "nm3"), ("tt01", "nm4"), ("tt03", "nm1"), ("tt03", "nm3"), ("tt04", "nm1")]
    assert [r[0] for r in collect(wh.dim_episode, "sk_episode")] == ["tt11", "tt12", "tt13", "tt14", "tt15"]
    assert [r[0] for r in collect(wh.dim_season, "sk_season_id")] == ["tt01_s1", "tt01_s2", "tt03_s1"]


def test_dimensions_and_bridges(wh):
    assert collect(wh.dim_profession, "sk_profession", "profession_nm") == [
        ("prf_1", "actor"), ("prf_2", "director"), ("prf_3", "editor"), ("prf_4", "writer")]
    assert collect(wh.bridge_profession_group, "sk_person", "sk_profession_group", "weight_factor_prf") == [
        ("nm1", "p_grp_1", 0.5), ("nm1", "p_grp_1", 0.5), ("nm3", "p_grp_3", 1.0)]
    assert collect(wh.dim_genres, "sk_genre", "genre_nm") == [("gen_1", "Action"), ("gen_2", "Comedy"),
                                                                ("gen_3", "Drama")]
    assert collect(wh.bridge_genres, "sk_title", "sk_genre_group", "weight_factor_gen") == [
        ("tt01", "g_grp_1", 0.5), ("tt01", "g_grp_1", 0.5), ("tt03", "g_grp_3", 1.0)]
    assert [r[0] for r in collect(wh.dim_person, "sk_person")] == ["nm1", "nm3"]
    titles = {r.sk_title: r for r in wh.dim_title.collect()}
    assert sorted(titles) == ["tt01", "tt02", "tt03", "tt04"]
    assert titles["tt02"].sk_genre_group is None and titles["tt04"].sk_genre_group is None
    assert titles["tt02"].primaryTitle == '"Beta'
    assert collect(wh.bridge_kwn_titles, "sk_title", "sk_person", "sk_kwn_title_group", "weighting_factor_grp") == [
        ("tt01", "nm1", "kwn_t_grp_1", 0.5), ("tt01", "nm3", "kwn_t_grp_1", 1.0), ("tt03", "nm1", "kwn_t_grp_2", 0.5)]


def test_roles_and_participation_fact(wh):
    roles = {r.sk_role: r.characters for r in wh.dim_roles.collect()}
    assert len(roles) == 7
    assert roles["nm1_tt01_1_2"] == "B" and roles["nm4_tt01_3_1"] == "Host" and roles["nm1_tt03_1_1"] is None
    fact = wh.fact_participations.collect()
    assert len(fact) == 7
    assert {r.primaryName for r in fact if r.sk_person == "nm4"} == {None}
    assert {r.participation_count for r in fact} == {1}


def test_rating_facts(wh):
    assert collect(wh.fact_ratings, "sk_episode", "sk_person") == [("tt11", "nm1"), ("tt11", "nm3"),
                                                                   ("tt12", "nm5"), ("tt15", "nm1")]
    perf = collect(wh.fact_series_performance, "sk_season_id", "sk_time", "num_episodes", "total_runtime_min",
                   "total_votes", "avg_rating", "rating_max", "rating_min", "stddev_rating")
    assert perf == [("tt01_s1", 106, 2, 82, 200, 7.2, 7.5, 7.0, 0.35)] * 2 + \
        [("tt01_s2", 106, 1, 0, 0, None, None, None, None)] * 2 + [("tt03_s1", 114, 1, 30, 50, 9.0, 9.0, 9.0, None)]


def test_rating_measures(wh):
    fact = wh.fact_ratings
    assert fact.agg(exact_mean("average_rating")).first()[0] == 7.625
    assert fact.agg(F.sum("num_votes")).first()[0] == 350
    with_key = fact.withColumn("k", F.lit(1))
    assert sum_at_grain(with_key, ["k"], "sk_episode", "num_votes", "v").first().v == 250
    assert fact.select(F.countDistinct("sk_episode")).first()[0] == 3


def test_participation_analytics(wh):
    active = part.most_active(wh.fact_participations, wh.dim_person)
    assert collect(active, "sk_person", "total_participations") == [("nm1", 4), ("nm3", 2), ("nm4", 1)]
    runtime = part.top_runtime(wh.fact_participations, wh.dim_person)
    assert collect(runtime, "sk_person", "total_runtime_minutes") == [("nm1", 110), ("nm3", 70), ("nm4", 40)]
    decades = part.decade_activity(part.dated_fact(wh.fact_participations, wh.dim_title))
    assert collect(decades, "decade", "unique_participants", "total_participations") == [
        (2000, 3, 4), (2010, 2, 2), (2020, 1, 1)]
    enriched = part.participations_with_genres(wh.fact_participations, wh.bridge_genres, wh.dim_genres)
    spec = part.genre_specialization(enriched)
    assert collect(spec, "sk_person", "num_genres", "participation_count") == [
        ("nm1", 2, 3), ("nm3", 2, 3), ("nm4", 2, 2)]


def test_collaborations(wh):
    pairs = collab.title_pairs(wh.fact_participations)
    strongest = collab.strongest_collaborations(pairs, wh.dim_person)
    assert collect(strongest, "person1_id", "person2_id", "shared_titles_count") == [
        ("nm1", "nm3", 2), ("nm1", "nm4", 1), ("nm3", "nm4", 1)]
    enriched = part.participations_with_genres(wh.fact_participations, wh.bridge_genres, wh.dim_genres)
    edges = collab.collaborations_by_genre(pairs, enriched)
    assert collect(edges, "genre", "person1_id", "person2_id", "shared_titles_count") == [
        ("Comedy", "nm1", "nm3", 1), ("Comedy", "nm1", "nm4", 1), ("Comedy", "nm3", "nm4", 1),
        ("Drama", "nm1", "nm3", 2), ("Drama", "nm1", "nm4", 1), ("Drama", "nm3", "nm4", 1)]
