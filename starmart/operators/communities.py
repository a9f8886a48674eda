"""Communities of a weighted graph by modularity, found in parallel.

Every node starts as a community of its own. In each round, half of the nodes (another half each time, chosen by a
hash) move to the neighbouring community that raises modularity most. If all moved at once, neighbours would
keep swapping places. When rounds no longer help, communities become the nodes of a smaller graph and the
rounds go on there. In the end, a community whose members are not all linked inside it is split.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.operators.graph import connected_components
from starmart.session import shuffled, stored


def modularity(pairs: DataFrame, communities: DataFrame) -> float:
    """Modularity of ``communities`` (node, community) on ``pairs`` (a, b, weight), each pair once."""
    sides = [communities.select(F.col("node").alias(end), F.col("community").alias(f"c{end}")) for end in "ab"]
    placed = pairs.join(shuffled(sides[0]), "a").join(shuffled(sides[1]), "b")
    inside = F.when(F.col("ca") == F.col("cb"), F.col("weight")).otherwise(0)
    ends = F.explode(F.array(F.struct(F.col("ca").alias("c"), inside.alias("i")), F.struct(F.col("cb").alias("c"), F.lit(0).cast("long").alias("i"))))
    sums = placed.select("weight", ends.alias("end")).groupBy("end.c").agg(F.sum("end.i").alias("i"), F.sum("weight").alias("d"))
    total = pairs.agg(F.sum("weight")).first()[0]
    return sums.agg(F.sum(F.col("i") / F.lit(total) - F.pow(F.col("d") / F.lit(2.0 * total), 2))).first()[0] if total else 0.0


def _settle(edges: DataFrame, nodes: DataFrame, twice_total: float, start: float, least_gain: float,
            check_every: int = 3) -> tuple[DataFrame, float]:
    """(node, community) after the best of the checked rounds, and its modularity; each node by itself has ``start``.

    ``edges`` holds each pair in both directions with the node's degree, ``nodes`` each node's degree and own inner
    weight (counted twice).
    """
    inner = nodes.agg(F.sum("inner")).first()[0]
    now = nodes.select("node", "degree", F.col("node").alias("community"))
    best, highest, helped, turn = now.select("node", "community"), start, True, 0
    while helped:
        near = (edges.join(shuffled(now.select(F.col("node").alias("other"), "community")), "other")
                .select("node", "degree", "community", "weight", F.lit(False).alias("home")))
        own = now.select("node", "degree", "community", F.lit(0).cast("long").alias("weight"), F.lit(True).alias("home"))
        options = (near.unionByName(own).groupBy("node", "degree", "community")
                   .agg(F.sum("weight").alias("links"), F.max("home").alias("home"))
                   .join(shuffled(now.groupBy("community").agg(F.sum("degree").alias("total"))), "community"))
        others = F.col("total") - F.when(F.col("home"), F.col("degree")).otherwise(0)
        gain = F.col("links") - F.col("degree") * (others / F.lit(twice_total))
        # Of equal gains, home comes first, then a hash decides.
        moved = (options.groupBy("node", "degree")
                 .agg(F.max_by("community", F.struct(gain, "home", F.xxhash64("community"))).alias("chosen"),
                      F.max(F.when(F.col("home"), F.struct("community", "links"))).alias("home")).transform(stored))
        if turn and turn % check_every == 0:
            sums = moved.groupBy("home.community").agg(F.sum("home.links").alias("links"), F.sum("degree").alias("total"))
            value = inner / twice_total + sums.agg(
                F.sum(F.col("links") / F.lit(twice_total) - F.pow(F.col("total") / F.lit(twice_total), 2))).first()[0]
            helped = value > highest + least_gain
            if value > highest:
                best, highest = moved.select("node", "home.community"), value
        turns = F.pmod(F.xxhash64("node", F.lit(turn)), F.lit(2)) == 0
        now = moved.select("node", "degree", F.when(turns, F.col("chosen")).otherwise(F.col("home.community")).alias("community"))
        turn += 1
    return best, highest


def communities(pairs: DataFrame, least_gain: float = 5e-3) -> DataFrame:
    """(node, community, size) for every node of ``pairs`` (a, b, weight), which holds each pair of different nodes once.

    ``community`` is its smallest member. Weights are whole numbers, so sums are exact and a rerun finds the same
    communities. Rounds (checked three at a time) and steps to a smaller graph go on while they add ``least_gain`` to
    the modularity.
    """
    edges = (pairs.select(F.col("a").alias("node"), F.col("b").alias("other"), F.col("weight").cast("long").alias("weight"))
             .unionByName(pairs.select(F.col("b").alias("node"), F.col("a").alias("other"), F.col("weight").cast("long").alias("weight"))).transform(stored))
    nodes = edges.groupBy("node").agg(F.sum("weight").alias("degree")).withColumn("inner", F.lit(0).cast("long")).transform(stored)
    placed, before = nodes.select("node", F.col("node").alias("community")), -1.0
    twice_total = float(nodes.agg(F.sum("degree")).first()[0] or 0)
    while twice_total:
        found, reached = _settle(edges.join(shuffled(nodes.select("node", "degree")), "node").transform(stored), nodes, twice_total, before, least_gain)
        placed = (placed.join(shuffled(found.select(F.col("node").alias("community"), F.col("community").alias("next"))), "community")
                  .select("node", F.col("next").alias("community")).transform(stored))
        if reached <= before + least_gain:
            break
        before = reached
        to = found.select(F.col("node").alias("other"), F.col("community").alias("to"))
        merged = (edges.join(shuffled(found), "node").join(shuffled(to), "other")
                  .groupBy(F.col("community").alias("node"), F.col("to").alias("other")).agg(F.sum("weight").alias("weight")).transform(stored))
        inner = (nodes.join(shuffled(found), "node").groupBy(F.col("community").alias("node"))
                 .agg(F.sum("degree").alias("degree"), F.sum("inner").alias("kept")))
        loops = merged.where("node = other").select("node", F.col("weight").alias("joined"))
        nodes = (inner.join(shuffled(loops), "node", "left")
                 .select("node", "degree", (F.col("kept") + F.coalesce("joined", F.lit(0))).alias("inner")).transform(stored))
        edges = merged.where("node != other")
    return _linked_inside(pairs, placed)


def _linked_inside(pairs: DataFrame, placed: DataFrame) -> DataFrame:
    """Communities as connected groups: parts without a link between them become communities of their own."""
    sides = [placed.select(F.col("node").alias(end), F.col("community").alias(f"c{end}")) for end in "ab"]
    inside = pairs.join(shuffled(sides[0]), "a").join(shuffled(sides[1]), "b").where("ca = cb")
    members = (inside.select(F.col("a").alias("node"), F.col("b").alias("hub"))
               .unionByName(placed.select("node", F.col("node").alias("hub"))))
    return connected_components(members, "node", "hub").select("node", F.col("component_id").alias("community"), F.col("component_size").alias("size"))
