"""Rating phases, career survival, doubled people and mergeable participant counts on made-up rows and given tables."""

from __future__ import annotations

import collections
import itertools
import random
from fractions import Fraction

from starmart.plans.participation import career_survival
from starmart.plans.phases import rating_phases
from starmart.plans.reach import participant_summaries, people_of, reach
from starmart.plans.warehouse import Warehouse


def best_phases(seasons: dict[int, list[int]]) -> list[tuple[int, int]]:
    """First and last season of each phase, from all ways to cut; ratings in tenths."""
    order, options = sorted(seasons), []
    for cuts in itertools.product((0, 1), repeat=len(order) - 1):
        starts = [0, *[i + 1 for i, cut in enumerate(cuts) if cut]]
        cost = Fraction(len(starts))
        for a, b in zip(starts, [*starts[1:], len(order)]):
            ratings = [r for s in order[a:b] for r in seasons[s]]
            cost += (sum(r * r for r in ratings) - Fraction(sum(ratings) ** 2, len(ratings))) / 100
        options.append((cost, len(starts), starts))
    starts = min(options)[2]
    return [(order[a], order[b - 1]) for a, b in zip(starts, [*starts[1:], len(order)])]


def test_rating_phases_are_the_cheapest_cut(spark):
    rng = random.Random(8)
    shows = {f"s{k}": {s: [rng.choice((60, 65, 70, 80, 85)) for _ in range(rng.randint(1, 4))] for s in rng.sample(range(1, 30), rng.randint(1, 7))}
             for k in range(40)}
    shows["equal"] = {1: [70, 70], 2: [80, 80]}  # one phase costs as much as two
    rows = [(k, s, r / 10) for k, seasons in shows.items() for s, ratings in seasons.items() for r in ratings]
    found = collections.defaultdict(list)
    for r in rating_phases(spark.createDataFrame(rows, "sk_title string, sk_season int, averageRating double")).orderBy("sk_title", "phase").collect():
        found[r.sk_title].append(r)
    assert {k: [(r.first_season, r.last_season) for r in phases] for k, phases in found.items()} == {k: best_phases(s) for k, s in shows.items()}
    for k, phases in found.items():
        before = None
        for r in phases:
            ratings = [x for s, xs in shows[k].items() if r.first_season <= s <= r.last_season for x in xs]
            mean = sum(ratings) / len(ratings) / 10
            assert r.episodes == len(ratings) and abs(r.mean_rating - mean) < 1e-9
            assert r.change is None if before is None else abs(r.change - (mean - before)) < 1e-9
            before = mean


def test_career_survival_counts_unfinished_careers(spark):
    rng = random.Random(4)
    years = {f"p{i}": [rng.randrange(2000, 2025) for _ in range(rng.randint(1, 4))] for i in range(80)} | {"last": [2025]}
    found = career_survival(spark.createDataFrame([(p, y) for p, ys in years.items() for y in ys], "sk_person string, startYear int")).collect()
    careers = collections.defaultdict(list)
    for ys in years.values():
        careers[min(ys) // 10 * 10].append((max(ys) - min(ys), max(ys) <= 2020))
    expected = []
    for decade, rows in sorted(careers.items()):
        survival = 1.0
        for length in sorted({n for n, _ in rows}):
            risk, ended = sum(n >= length for n, _ in rows), rows.count((length, True))
            survival *= 1 - ended / risk
            expected.append((decade, length, risk, ended, rows.count((length, False)), round(survival, 9)))
    assert sorted((*r[:5], round(r.survival, 9)) for r in found) == expected


def test_people_are_counted_once_over_any_set_of_summaries(spark, small):
    wh = Warehouse.shared(spark, small)
    genres = wh.bridge_genres.join(wh.dim_genres, "sk_genre").selectExpr("sk_title", "genre_nm as genre")
    summaries = participant_summaries(wh.dim_filter, wh.dim_title, genres).checkpoint()
    rows = (wh.dim_filter.join(wh.dim_title.select("sk_title", "startYear"), "sk_title").join(genres, "sk_title")
            .selectExpr("int(floor(startYear / 10) * 10) as decade", "genre", "sk_person", "sk_title").distinct().collect())

    def exact(keep) -> tuple[int, int]:
        kept = [r for r in rows if keep(r)]
        return len({r.sk_person for r in kept}), len({r.sk_title for r in kept})

    found = reach(summaries).collect()
    assert len(found) == len({(r.decade, r.genre) for r in rows} | {(r.decade, None) for r in rows} | {(None, r.genre) for r in rows}) + 1
    for r in found:
        people, titles = exact(lambda x: r.decade in (None, x.decade) and r.genre in (None, x.genre))
        assert abs(r.approx_people - people) <= 0.05 * people and r.titles == titles
    some = summaries.where("decade = 2010 and genre in ('Drama', 'Comedy', 'War')").agg(people_of()).first()[0]
    people, _ = exact(lambda x: x.decade == 2010 and x.genre in ("Drama", "Comedy", "War"))
    assert abs(some - people) <= 0.05 * people
