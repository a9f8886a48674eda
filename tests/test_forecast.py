"""Season forecasts: equal to a plain least-squares fit, better than repeating the last rating, and never looking ahead."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from starmart.plans.forecast import RIDGE, next_season_rating, season_forecasts
from starmart.plans.ratings import seasons_of
from starmart.plans.warehouse import Warehouse

SCHEMA = "sk_title string, sk_season int, avg_rating double"


def fitted(series: dict[str, dict[int, float]]) -> dict[tuple[str, int], float]:
    """The forecasts by one regression per series over the seasons of all others."""
    samples, asked = [], []
    for title, seasons in series.items():
        rated = [(s, round(r * 100)) for s, r in sorted(seasons.items()) if r is not None]
        for i in range(1, len(rated) + 1) if rated else ():
            past = [r for _, r in rated[:i]]
            x = (past[-1], past[-1] - int(np.floor(np.mean(past) + 0.5)))
            if i < len(rated):
                samples.append((title, x, rated[i][1] - past[-1]))
            asked.append((title, rated[i][0] if i < len(rated) else rated[-1][0] + 1, x))
    out = {}
    for title, season, x in asked:
        others = [(a, b) for t, a, b in samples if t != title]
        shift = 0.0
        if others:
            a, b = np.array([o[0] for o in others], float), np.array([o[1] for o in others], float)
            centred = a - a.mean(0)
            weights = np.linalg.solve(centred.T @ centred + RIDGE * np.eye(2), centred.T @ (b - b.mean()))
            shift = b.mean() + weights @ (np.array(x) - a.mean(0))
        out[title, season] = min(10.0, max(0.0, (x[0] + shift) / 100))
    return out


def forecasts(spark, series):
    rows = [(t, s, r) for t, seasons in series.items() for s, r in seasons.items()]
    return {(r.sk_title, r.sk_season): r for r in season_forecasts(spark.createDataFrame(rows, SCHEMA)).collect()}


def test_equals_a_fit_over_the_other_series(spark):
    rng = np.random.default_rng(5)
    series = {f"t{i}": {int(s): round(float(rng.uniform(1, 10)), 2) for s in rng.choice(12, size=rng.integers(1, 8), replace=False)}
              for i in range(20)}
    series |= {"gap": {1: 7.0, 2: None, 5: 7.5}, "unrated": {1: None}, "best": {1: 10.0, 2: 10.0}}
    actual, expected = forecasts(spark, series), fitted(series)
    assert actual.keys() == expected.keys()
    for key, row in actual.items():
        assert row.predicted_rating == pytest.approx(expected[key], abs=1e-6)
        assert row.known_rating == series[key[0]].get(key[1])


def test_few_series_and_no_rows(spark):
    alone = forecasts(spark, {"a": {1: 6.0, 2: 8.0}})
    assert {k: (r.known_rating, r.predicted_rating) for k, r in alone.items()} == {("a", 2): (8.0, 6.0), ("a", 3): (None, 8.0)}
    assert season_forecasts(spark.createDataFrame([], SCHEMA)).count() == 0


def test_later_ratings_leave_earlier_forecasts(spark, tiny):
    seasons = seasons_of(Warehouse.shared(spark, tiny)).select("sk_title", "sk_season", "avg_rating")
    title = seasons.groupBy("sk_title").count().orderBy(F.desc("count"), "sk_title").first()["sk_title"]
    changed = seasons.withColumn("avg_rating", F.when((F.col("sk_title") == title) & (F.col("sk_season") >= 3), 1.0).otherwise(F.col("avg_rating")))
    before, after = ({r.sk_season: r.predicted_rating for r in season_forecasts(s).where(F.col("sk_title") == title).collect()}
                     for s in (seasons, changed))
    assert [before[s] for s in before if s <= 3] == [after[s] for s in before if s <= 3]
    assert before != after


def test_better_than_the_last_rating(spark, small):
    out = next_season_rating(spark, small).toPandas().sort_values(["sk_title", "sk_season"])
    assert out["predicted_rating"].between(0, 10).all() and not out.duplicated(["sk_title", "sk_season"]).any()
    seasons = seasons_of(Warehouse.shared(spark, small)).where("avg_rating is not null").toPandas().sort_values(["sk_title", "sk_season"])
    seasons["last"] = seasons.groupby("sk_title")["avg_rating"].shift()
    known = out.dropna(subset="known_rating").merge(seasons, on=["sk_title", "sk_season"])
    assert len(known) >= 100
    errors = [float(np.sqrt(((known[c] - known["known_rating"]) ** 2).mean())) for c in ("predicted_rating", "last")]
    assert errors[0] < errors[1]
