"""Graph algorithms against brute force on a made-up membership graph and on the odd tables."""

from __future__ import annotations

import collections
import itertools

import numpy as np
import pytest

from starmart.operators.graph import bfs_hops, connected_components, membership_pagerank
from starmart.plans import network

# Made-up groups: a chain a-b-c-d, a triangle, a pair sharing two groups and a loner.
MEMBERS = [("g1", "a"), ("g1", "b"), ("g2", "b"), ("g2", "c"), ("g3", "c"), ("g3", "d"),
           ("g4", "x"), ("g4", "y"), ("g4", "z"), ("g5", "p"), ("g5", "q"), ("g6", "p"), ("g6", "q"),
           ("g7", "solo"), ("g1", "a")]


def brute(members):
    by_group = collections.defaultdict(set)
    for g, n in members:
        by_group[g].add(n)
    adj = collections.defaultdict(set)
    weight = collections.Counter()
    for people in by_group.values():
        for u, v in itertools.permutations(sorted(people), 2):
            adj[u].add(v)
            weight[(u, v)] += 1
    nodes = sorted({n for _, n in members})
    return nodes, adj, weight


def test_components_and_hops(spark):
    df = spark.createDataFrame(MEMBERS, "g string, n string")
    nodes, adj, _ = brute(MEMBERS)
    comp = {r.n: (r.component_id, r.component_size) for r in connected_components(df, "n", "g").collect()}
    assert comp["d"] == ("a", 4) and comp["z"] == ("x", 3) and comp["q"] == ("p", 2) and comp["solo"] == ("solo", 1)
    assert set(comp) == set(nodes)
    source = spark.createDataFrame([("a",)], "n string")
    hops = {r.n: r.hops for r in bfs_hops(df, "n", "g", source).collect()}
    assert hops == {"a": 0, "b": 1, "c": 2, "d": 3}


def test_a_long_chain_is_one_component_and_a_forced_limit_raises(spark):
    chain = spark.createDataFrame([(f"g{i:02}", n) for i in range(40) for n in (f"p{i:02}", f"p{i + 1:02}")],
                                  "g string, n string")
    rows = connected_components(chain, "n", "g").collect()
    assert {(r.component_id, r.component_size) for r in rows} == {("p00", 41)} and len(rows) == 41
    with pytest.raises(RuntimeError):
        connected_components(chain, "n", "g", max_rounds=2)
    with pytest.raises(RuntimeError):
        membership_pagerank(chain, "n", "g", max_steps=2)


def pagerank_power(nodes, weight, d=0.85, steps=2000):
    linked = sorted({u for u, _ in weight})
    idx = {v: i for i, v in enumerate(linked)}
    m = np.zeros((len(linked), len(linked)))
    for (u, v), w in weight.items():
        m[idx[v], idx[u]] = w
    m /= m.sum(axis=0)
    r = np.full(len(linked), 1.0 / len(linked))
    for _ in range(steps):
        r = (1 - d) / len(linked) + d * m @ r
    return {v: r[idx[v]] for v in linked}


def test_pagerank_matches_power_iteration(spark):
    df = spark.createDataFrame(MEMBERS, "g string, n string")
    nodes, _, weight = brute(MEMBERS)
    expected = pagerank_power(nodes, weight)
    got = {r.n: r.pagerank for r in membership_pagerank(df, "n", "g").collect()}
    assert set(got) == set(expected)
    assert abs(sum(got.values()) - 1.0) < 1e-9
    for v, r in expected.items():
        assert abs(got[v] - r) / r < 1e-4


def test_pagerank_splits_hot_nodes_and_groups(spark):
    # Made-up hub: one group holds most members and one node belongs to most groups.
    hub = [("big", f"m{i}") for i in range(12)] + [(f"h{i}", "m0") for i in range(6)] + \
          [(f"h{i}", f"o{i}") for i in range(6)] + MEMBERS
    df = spark.createDataFrame(hub, "g string, n string")
    nodes, _, weight = brute(hub)
    expected = pagerank_power(nodes, weight)
    got = {r.n: r.pagerank for r in membership_pagerank(df, "n", "g", rows_per_partition=3).collect()}
    assert set(got) == set(expected)
    assert abs(sum(got.values()) - 1.0) < 1e-9
    for v, r in expected.items():
        assert abs(got[v] - r) / r < 1e-4


@pytest.fixture(scope="module")
def odd_members(spark, odd):
    from starmart.plans.warehouse import Warehouse
    fact = Warehouse.shared(spark, odd).fact_participations
    return [tuple(r) for r in fact.select("sk_title", "sk_person").distinct().collect()]


def test_network_queries_on_odd_tables(spark, odd, odd_members):
    nodes, adj, weight = brute(odd_members)
    hops = {r.sk_person: r.hops for r in network.separation_degrees(spark, odd).collect()}
    source = [k for k, v in hops.items() if v == 0]
    assert len(source) == 1
    dist = {source[0]: 0}
    queue = collections.deque(source)
    while queue:
        u = queue.popleft()
        for v in adj[u]:
            if v not in dist:
                dist[v] = dist[u] + 1
                queue.append(v)
    assert hops == dist
    ranks = {r.sk_person: (r.pagerank, r.degree) for r in network.collaboration_pagerank(spark, odd).collect()}
    expected = pagerank_power(nodes, weight)
    assert set(ranks) == set(expected)
    for v, r in expected.items():
        assert abs(ranks[v][0] - r) / r < 1e-4
        assert ranks[v][1] == len(adj[v])
