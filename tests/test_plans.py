"""Physical plans: filters and columns reach the scan, no Python in the hot path, no cartesian joins."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from starmart.plans import collaboration as collab
from starmart.plans import participation as part
from starmart.plans import ratings
from starmart.plans.warehouse import Warehouse

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")
QUADRATIC_NODES = ("CartesianProduct", "BroadcastNestedLoopJoin")


def plan_of(df, capsys) -> str:
    capsys.readouterr()
    df.explain(mode="formatted")
    return capsys.readouterr().out


@pytest.fixture(scope="module")
def lazy(spark, tiny):
    return Warehouse.from_root(spark, tiny)


def test_scope_filter_and_columns_reach_the_scan(lazy, capsys):
    plan = plan_of(lazy.dim_filter, capsys)
    scan = [block for block in plan.split("\n\n") if "title_basics" in block and "Scan parquet" in block][0]
    assert "EqualTo(titleType,tvSeries)" in scan and "GreaterThanOrEqual(startYear,2000)" in scan
    assert "ReadSchema: struct<tconst:string,titleType:string,isAdult:int,startYear:int>" in scan


def test_analytic_plans_stay_in_the_jvm(lazy, capsys):
    fact = lazy.fact_participations
    enriched = part.participations_with_genres(fact, lazy.bridge_genres, lazy.dim_genres)
    edges = collab.collaborations_by_genre(collab.title_pairs(fact), enriched)
    seasons = ratings.season_performance(lazy.fact_series_performance, lazy.dim_season)
    frames = [fact, lazy.fact_ratings, seasons, edges, part.genre_specialization(enriched),
              collab.genre_collaboration_stats(edges), ratings.engagement_trend(seasons, lazy.dim_time)]
    for df in frames:
        plan = plan_of(df, capsys)
        assert not any(node in plan for node in PYTHON_NODES)
        assert not any(node in plan for node in QUADRATIC_NODES)


def test_top_n_keeps_n_rows_per_task(lazy, capsys):
    per_type = part.most_active(lazy.fact_participations, lazy.dim_person)
    assert "WindowGroupLimit" in plan_of(per_type, capsys)
    overall = part.top_runtime(lazy.fact_participations, lazy.dim_person)
    assert "TakeOrderedAndProject" in plan_of(overall, capsys)


def test_grain_aware_votes_aggregate_before_shuffle(lazy, capsys):
    rated = ratings.rated_episodes(lazy.fact_ratings, lazy.dim_episode, lazy.dim_title)
    plan = plan_of(ratings.rating_measures_by_year(rated).where(F.col("year") > 0), capsys)
    assert "partial_max" in plan and "partial_sum" in plan
