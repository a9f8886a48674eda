"""Measures of the collaboration network against brute force on a made-up graph with one very busy person."""

from __future__ import annotations

import collections
import itertools
import random
from fractions import Fraction

import pytest

from starmart.operators.communities import communities, modularity
from starmart.operators.modeling import co_occurrence
from starmart.operators.partners import core_numbers, likely_partners, triangle_counts
from starmart.operators.teams import shared_teams


def made_up_casts(seed: int = 3) -> dict[str, set[str]]:
    """Casts of 2 to 7 people, mostly of one of four circles; most of them have the hub, some a second busy person."""
    rng = random.Random(seed)
    casts = {}
    for t in range(36):
        circle = [f"p{rng.randrange(4)}{i}" for i in range(9)]
        cast = set(rng.sample(circle, rng.randint(2, 5)))
        cast |= {"hub"} if rng.random() < 0.6 else set()
        cast |= {"ace"} if rng.random() < 0.3 else set()
        casts[f"t{t:02}"] = cast
    return casts | {"alone": {"solo"}}


CASTS = made_up_casts()
WEIGHTS = collections.Counter(pair for cast in CASTS.values() for pair in itertools.combinations(sorted(cast), 2))
NEAR = collections.defaultdict(set)
for left, right in WEIGHTS:
    NEAR[left].add(right)
    NEAR[right].add(left)


@pytest.fixture(scope="module")
def members(spark):
    rows = [(t, p) for t, cast in CASTS.items() for p in sorted(cast)]
    return spark.createDataFrame(rows + rows[:20], "t string, p string")


@pytest.fixture(scope="module")
def pairs(members):
    return co_occurrence(members, "t", "p", left="a", right="b", count_col="weight").checkpoint()


def test_triangles(pairs):
    expected = {p: sum(b in NEAR[a] for a, b in itertools.combinations(sorted(near), 2)) for p, near in NEAR.items()}
    found = {r.node: r.triangles for r in triangle_counts(pairs).collect()}
    assert found == {p: n for p, n in expected.items() if n}
    assert triangle_counts(pairs.limit(0)).count() == 0


def test_cores(pairs):
    expected = {}
    for k in range(1, len(NEAR)):
        left = {p: set(near) for p, near in NEAR.items()}
        while weak := [p for p, near in left.items() if len(near & left.keys()) < k]:
            for p in weak:
                del left[p]
        expected |= dict.fromkeys(left, k)
    assert {r.node: r.core for r in core_numbers(pairs).collect()} == expected
    assert core_numbers(pairs.limit(0)).count() == 0


@pytest.mark.parametrize("busy", [1, 8, 12, 1000])
def test_likely_partners_do_not_depend_on_how_busy_people_are_handled(pairs, busy):
    expected = {}
    for p, near in NEAR.items():
        scores = {o: sum(Fraction(1, len(NEAR[z])) for z in near & NEAR[o]) for o in NEAR if o != p and o not in near and near & NEAR[o]}
        rounded = sorted((-int(s * 10**9 + Fraction(1, 2)), o) for o, s in scores.items())
        expected[p] = [(o, -s / 10**9) for s, o in rounded[:5]]
    found = collections.defaultdict(list)
    for r in likely_partners(pairs, 5, busy).orderBy("node", "rank").collect():
        found[r.node].append((r.partner, r.score))
        assert r.rank == len(found[r.node])
    assert found == {p: rows for p, rows in expected.items() if rows}


def louvain(weights: dict) -> float:
    """Modularity that one node at a time reaches, with communities merged until nothing helps."""
    total, graph = sum(weights.values()), collections.defaultdict(collections.Counter)
    for (a, b), w in weights.items():
        graph[a][b] += w
        graph[b][a] += w
    while True:
        degree = {n: sum(near.values()) for n, near in graph.items()}
        home, sums, moved = {n: n for n in graph}, dict(degree), True
        while moved:
            moved = False
            for n in sorted(graph):
                links = collections.Counter({home[n]: 0})
                for o, w in graph[n].items():
                    if o != n:
                        links[home[o]] += w
                sums[home[n]] -= degree[n]
                gains = {c: w - degree[n] * sums[c] / (2 * total) for c, w in links.items()}
                best = max(sorted(gains), key=gains.get)
                if gains[best] > gains[home[n]] + 1e-9:
                    home[n], moved = best, True
                sums[home[n]] += degree[n]
        merged = collections.defaultdict(collections.Counter)
        for a, near in graph.items():
            for b, w in near.items():
                merged[home[a]][home[b]] += w
        if len(merged) == len(graph):
            return sum(near[n] / (2 * total) - (degree[n] / (2 * total)) ** 2 for n, near in graph.items())
        graph = merged


def test_communities_are_linked_groups_of_high_modularity(pairs):
    found = communities(pairs).checkpoint()
    rows = {r.node: (r.community, r.size) for r in found.collect()}
    assert rows.keys() == NEAR.keys()
    groups = collections.defaultdict(set)
    for p, (c, _) in rows.items():
        groups[c].add(p)
    for c, group in groups.items():
        assert c == min(group) and {rows[p][1] for p in group} == {len(group)}
        reached, waiting = {c}, [c]
        while waiting:
            new = NEAR[waiting.pop()] & group - reached
            reached |= new
            waiting += new
        assert reached == group
    total = sum(WEIGHTS.values())
    expected = sum(w for (a, b), w in WEIGHTS.items() if rows[a] == rows[b]) / total - sum(
        (sum(w for pair, w in WEIGHTS.items() for p in pair if p in group) / (2 * total)) ** 2 for group in groups.values())
    assert abs(modularity(pairs, found) - expected) < 1e-9
    assert expected >= 0.9 * louvain(WEIGHTS)
    assert {r.node: (r.community, r.size) for r in communities(pairs.repartition(5)).collect()} == rows
    assert communities(pairs.limit(0)).count() == 0


@pytest.mark.parametrize("least_items, least_baskets", [(3, 2), (2, 3)])
def test_teams_are_all_largest_common_groups(spark, members, least_items, least_baskets):
    extra = {"x1": set("abcdef"), "x2": set("abcdxy"), "x3": set("abcxyz"), "x4": set("abcdef")}
    casts = CASTS | extra
    closed, new = set(), {frozenset(c) for c in casts.values()}
    while new:
        closed |= new
        new = {a & frozenset(c) for a in new for c in casts.values()} - closed
    expected = {}
    for team in closed:
        baskets = [t for t, cast in sorted(casts.items()) if team <= cast]
        if len(team) >= least_items and len(baskets) >= least_baskets:
            expected[tuple(sorted(team))] = baskets
    rows = spark.createDataFrame([(t, p) for t, cast in extra.items() for p in cast] + [(None, "a"), ("x9", None)], "t string, p string")
    found = shared_teams(members.union(rows), "t", "p", least_items, least_baskets)
    assert {tuple(r.team): r.baskets for r in found.collect()} == expected
