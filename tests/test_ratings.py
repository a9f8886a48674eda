"""Rankings with a vote floor and the decline after the peak, on made-up ratings; each fact is read once."""

from __future__ import annotations

import re

import pytest

from starmart.plans import ratings
from starmart.plans.ratings import series_rating_estimate, series_rating_estimate_query

FACT = "sk_episode string, sk_person string, sk_profession string, sk_genre_group string, average_rating double, num_votes bigint"


@pytest.fixture(scope="module")
def people(spark):
    return (spark.createDataFrame([("prf_1", "actor"), ("prf_2", "actress"), ("prf_3", "director")],
                                  "sk_profession string, profession_nm string"),
            spark.createDataFrame([(p, p.upper()) for p in "abcd"], "sk_person string, primaryName string"))


def test_top_credited_needs_the_votes_and_breaks_ties(spark, people):
    rows = [("e1", "a", "prf_1", None, 8.0, 60), ("e1", "a", "prf_2", None, 8.0, 60),  # credited twice, votes count once
            ("e2", "b", "prf_1", None, 8.0, 100), ("e3", "c", "prf_2", None, 8.0, 100),  # tied, so the smaller id leads
            ("e4", "d", "prf_1", None, 7.0, 50), ("e5", "d", "prf_1", None, 8.0, 50), ("e6", "c", "prf_3", None, 9.9, 500)]
    fact = spark.createDataFrame(rows, FACT)
    actors = ratings.top_credited(fact, *people, ["actor", "actress"], min_votes=100)
    assert [tuple(r) for r in actors.orderBy("rank").collect()] == [
        (1, "b", "B", 8.0, 100, 1), (2, "c", "C", 8.0, 100, 1), (3, "d", "D", 7.5, 100, 2)]
    directors = ratings.top_credited(fact, *people, ["director"], min_votes=500)
    assert [tuple(r) for r in directors.collect()] == [(1, "c", "C", 9.9, 500, 1)]


def test_first_clear_decline_after_the_peak(spark):
    means = {1: 7.0, 2: 8.5, 3: 8.4, 4: 8.3, 5: 6.0, 6: 8.5}
    rows = [(f"e{n}", n, r, 11) for n, r in means.items()] + [("low", 7, 9.9, 10), ("none", None, 9.9, 99)]
    rated = spark.createDataFrame(rows, "sk_episode string, episode_num int, average_rating double, num_votes bigint")
    found = ratings.jump_the_shark(rated, min_votes=10).orderBy("episode_num").collect()
    assert [(r.episode_num, r.avg_rating) for r in found] == list(means.items())
    assert {(r.peak_episode_num, r.decline_episode_num) for r in found} == {(2, 4)}
    flat = ratings.jump_the_shark(rated.where("episode_num <= 3"), min_votes=10)
    assert {(r.peak_episode_num, r.decline_episode_num) for r in flat.collect()} == {(2, None)}


def test_rating_queries_read_the_fact_once(spark, people, tmp_path):
    spark.createDataFrame([("e1", "a", "prf_1", "g", 8.0, 60)], FACT).selectExpr(
        "*", "2001 AS year", "'s1' AS sk_title", "1 AS episode_num").write.parquet(str(tmp_path / "fact"))
    fact = spark.read.parquet(str(tmp_path / "fact"))
    bridge = spark.createDataFrame([("s1", "gen_1", "g")], "sk_title string, sk_genre string, sk_genre_group string")
    genres = spark.createDataFrame([("gen_1", "Drama")], "sk_genre string, genre_nm string")
    for df in (ratings.rating_measures_by_year(fact), ratings.genre_ratings(fact, bridge, genres),
               ratings.top_credited(fact, *people, ["actor"], 1), ratings.jump_the_shark(fact, 1),
               ratings.length_rating_correlation(fact, bridge, genres)):
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert len(re.findall("FileScan parquet", plan)) == 1, plan


def test_estimates_come_from_the_other_series(spark):
    episodes = spark.createDataFrame([(f"{s}-{n}", s) for s in "abcde" for n in (1, 2)], "sk_episode string, sk_title string")
    credited = spark.createDataFrame([(s,) for s in "abcdefg"] + [("a",)], "sk_title string")
    means = {"a": 4.0, "b": 5.0, "c": 6.0, "d": 8.0, "e": 9.5}
    rows = [(f"{s}-{n}", m + d, 10) for s, m in means.items() for n, d in ((1, 0.5), (2, -0.5))]
    own = {s: means[s] / 2 + 3 for s in "abcd"} | {"f": 9.0}  # on one line, but for f, which has no episodes

    def estimates(own):
        ratings = spark.createDataFrame(rows + [(s, r, 5) for s, r in own.items()], "tconst string, averageRating double, numVotes long")
        return {r.sk_title: (r.known_rating, r.estimated_rating)
                for r in series_rating_estimate(credited, episodes, ratings).collect()}

    found = estimates(own)
    assert {s: known for s, (known, _) in found.items()} == {s: own.get(s) for s in "abcdefg"}
    assert [found[s][1] for s in "abcde"] == pytest.approx([means[s] / 2 + 3 for s in "abcde"])
    assert found["f"][1] == pytest.approx(sum(own[s] for s in "abcd") / 4) and found["g"][1] == pytest.approx(sum(own.values()) / 5)
    for s in own:
        assert estimates(own | {s: 1.0})[s][1] == found[s][1] == estimates({k: v for k, v in own.items() if k != s})[s][1]
    assert {s: e for s, (_, e) in estimates({}).items()} == means | {"f": 5.0, "g": 5.0}


def test_estimates_of_rated_series_beat_their_mean(spark, small):
    known = series_rating_estimate_query(spark, small).where("known_rating is not null")
    error, spread = known.selectExpr("sqrt(avg(pow(estimated_rating - known_rating, 2)))", "stddev_pop(known_rating)").first()
    assert known.count() >= 100 and error <= 0.85 * spread


def test_pivot_has_one_column_per_genre_whatever_its_spelling(spark):
    perf = spark.createDataFrame([("g1", 1, 7.0), ("g2", 1, 8.0), ("g3", 1, 5.0), ("g3", 2, None)],
                                 "sk_genre string, sk_time int, avg_rating double")
    genres = spark.createDataFrame([("g1", "Drama"), ("g2", "drama"), ("g3", "War")], "sk_genre string, genre_nm string")
    years = spark.createDataFrame([(1, 2001), (2, 2002)], "sk_time int, year int")
    wide = ratings.season_rating_pivot(perf, genres, years).orderBy("year")
    assert wide.columns == ["year", "drama", "war"]
    assert [tuple(r) for r in wide.collect()] == [(2001, 7.5, 5.0), (2002, None, None)]
