"""Joins of tables that grow with the catalogue must not send one of them to every executor."""

from __future__ import annotations

import itertools
import re

import pytest

from starmart.operators import communities as community_steps
from starmart.operators import graph
from starmart.operators.communities import communities
from starmart.operators.graph import connected_components
from starmart.plans.collaboration import collaborations_by_genre, title_pairs
from starmart.plans.participation import most_active, participations_with_genres
from starmart.plans.warehouse import Warehouse

#: Keys of small tables: genres, professions and the partitions of a numbering.
SMALL = {"genre_nm", "sk_genre", "profession_nm", "category", "_part"}


def sent_to_all(df) -> set[str]:
    """Keys of the joins for which one side goes to every executor."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    return set(re.findall(r"BroadcastHashJoin \[(?:coalesce\()?(\w+)#", plan))


@pytest.fixture
def steps(monkeypatch) -> list[set[str]]:
    """What ``sent_to_all`` finds in each table that a loop writes."""
    seen = []
    for module in (community_steps, graph):
        def watched(df, *name, write=module.stored):
            seen.append(sent_to_all(df))
            return write(df, *name)
        monkeypatch.setattr(module, "stored", watched)
    return seen


def test_communities_deal_out_their_joins(spark, steps):
    pairs = [(a, b, 2) for team in ("abcd", "efgh") for a, b in itertools.combinations(team, 2)] + [("d", "e", 1)]
    found = communities(spark.createDataFrame(pairs, "a string, b string, weight long"))
    assert not sent_to_all(found)
    assert {r.node: r.community for r in found.collect()} == {**dict.fromkeys("abcd", "a"), **dict.fromkeys("efgh", "e")}
    assert len(steps) > 10 and not set().union(*steps)


def test_components_deal_out_their_joins(spark, steps):
    members = spark.createDataFrame([("a", "1"), ("b", "1"), ("b", "2"), ("c", "2"), ("d", "3")], "p string, t string")
    found = connected_components(members, "p", "t")
    assert not sent_to_all(found)
    assert sorted(tuple(r) for r in found.collect()) == [("a", "a", 3), ("b", "a", 3), ("c", "a", 3), ("d", "d", 1)]
    assert steps and not set().union(*steps)


def test_participations_deal_out_their_joins(spark, tiny):
    wh = Warehouse.from_root(spark, tiny)
    assert sent_to_all(most_active(wh.fact_participations, wh.dim_person)) <= SMALL


def test_pairs_deal_out_their_joins(spark, tiny):
    wh = Warehouse.from_root(spark, tiny)
    enriched = participations_with_genres(wh.fact_participations, wh.bridge_genres, wh.dim_genres)
    assert sent_to_all(collaborations_by_genre(title_pairs(wh.fact_participations), enriched)) <= SMALL
