"""Iterative graph algorithms over a membership (bipartite) graph.

The co-credit graph links two people when they share a title. Its edges are
quadratic in cast size, so these algorithms never list them: they work on the
(title, person) membership rows and move values person -> title -> person with
two grouped aggregations per step. Each step is a distributed join and
aggregate; the Python loop only decides when to stop, from one aggregated
number per step. Iterates are checkpointed to reliable storage, which cuts the
lineage and lets a lost executor recompute from the last checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.session import ensure_checkpoint_dir, shuffled, stored


def connected_components(members: DataFrame, node: str, group: str, max_rounds: int | None = None) -> DataFrame:
    """(node, component_id, component_size): component_id is the smallest node of the component.

    Min-label propagation through groups, with a shortcut step that replaces a
    label by its own label, which collapses long chains quickly. Rounds go on
    until no label changes; with ``max_rounds`` set, reaching it first raises,
    so a returned result is always the complete one.
    """
    m = (members.select(F.col(node).alias("n"), F.col(group).alias("g")).where(F.col("g").isNotNull()).distinct().transform(stored))
    labels = members.select(F.col(node).alias("n")).distinct().withColumn("label", F.col("n")).transform(stored)
    rounds, changed = 0, True
    while changed:
        if max_rounds is not None and rounds == max_rounds:
            raise RuntimeError(f"components still changed after {max_rounds} rounds")
        rounds += 1
        group_min = m.join(shuffled(labels), "n").groupBy("g").agg(F.min("label").alias("gl")).transform(stored)
        via_groups = m.join(shuffled(group_min), "g").groupBy("n").agg(F.min("gl").alias("nl"))
        step = (labels.join(shuffled(via_groups), "n", "left")
                .select("n", F.col("label").alias("old"), F.least("label", F.coalesce("nl", "label")).alias("label")))
        hop = labels.select(F.col("n").alias("label"), F.col("label").alias("hop_label"))
        new_labels = (step.join(shuffled(hop), "label")
                      .select("n", "old", F.least("label", "hop_label").alias("label")).transform(stored))
        changed = new_labels.where(F.col("label") != F.col("old")).limit(1).count() > 0
        labels = new_labels.select("n", "label")
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("component_size"))
    return labels.join(shuffled(sizes), "label").select(F.col("n").alias(node), F.col("label").alias("component_id"),
                                              "component_size")


def bfs_hops(members: DataFrame, node: str, group: str, source: DataFrame, max_hops: int | None = None) -> DataFrame:
    """(node, hops) for every node reachable from the one-row ``source`` (column ``node``).

    Breadth-first over groups: each round expands only groups not expanded
    before and keeps only nodes not reached before.
    """
    ensure_checkpoint_dir(members.sparkSession)
    m = (members.select(F.col(node).alias("n"), F.col(group).alias("g")).where(F.col("g").isNotNull()).distinct()
         .checkpoint(eager=True))
    frontier = source.select(F.col(node).alias("n")).checkpoint(eager=True)
    reached = frontier.select("n", F.lit(0).alias("hops")).checkpoint(eager=True)
    used_groups = m.limit(0).select("g")
    hop = 0
    while max_hops is None or hop < max_hops:
        hop += 1
        groups = m.join(frontier, "n").select("g").distinct().join(used_groups, "g", "left_anti").checkpoint(eager=True)
        nxt = (m.join(groups, "g").select("n").distinct()
               .join(reached.select("n"), "n", "left_anti")).checkpoint(eager=True)
        if nxt.limit(1).count() == 0:
            break
        used_groups = used_groups.unionByName(groups).checkpoint(eager=True)
        reached = reached.unionByName(nxt.select("n", F.lit(hop).alias("hops"))).checkpoint(eager=True)
        frontier = nxt
    return reached.select(F.col("n").alias(node), F.col("hops").cast("int").alias("hops"))


def membership_pagerank(members: DataFrame, node: str, group: str, damping: float = 0.85,
                        rel_tol: float = 5e-5, max_steps: int | None = None, check_every: int = 3,
                        rows_per_partition: int = 1_000_000) -> DataFrame:
    """Weighted PageRank of the co-membership graph, without listing its edges.

    The edge weight w(u, v) is the number of groups u and v share. With
    x(u) = r(u) / W(u), W(u) = sum over u's groups of (group size - 1) and
    S(g) = sum of x over g's members, the update is
    r'(v) = (1 - d) / N + d * sum over v's groups of (S(g) - x(v)).
    Only nodes with at least one partner take part, so no node is dangling.
    A step contracts the largest difference in x by d, so iteration stops when
    d / (1 - d) times the largest change of x is at most ``rel_tol`` times the
    smallest x: then no node's relative error exceeds ``rel_tol``. With
    ``max_steps`` set, reaching it before that raises.

    The membership rows are kept in two copies, hash-partitioned by node and by
    group, so each step shuffles only the two partial aggregates. A node or
    group with more than ``rows_per_partition`` rows is split over several
    partitions by a salt taken from the other end of its rows, and its value is
    sent once to each of its salts, so a very large group or a very busy node
    never lands in one task. A step reads its input twice, so a lazy chain of
    steps would double its plan with each one; every iterate is checkpointed.
    """
    spark = members.sparkSession
    ensure_checkpoint_dir(spark)
    m = members.select(F.col(node).alias("n"), F.col(group).alias("g")).where(F.col("g").isNotNull()).distinct()
    sizes = (m.groupBy("g").agg(F.count(F.lit(1)).alias("size")).where(F.col("size") >= 2)
             .checkpoint(eager=True))
    m = m.join(sizes, "g")
    weights = m.groupBy("n").agg(F.sum(F.col("size") - 1).alias("w"), F.count(F.lit(1)).alias("k")).checkpoint(
        eager=True)
    stats = weights.agg(F.count(F.lit(1)), F.sum("k"), F.max("k")).first()
    n_nodes, n_members, max_k = stats[0], stats[1] or 0, stats[2] or 0
    max_size = sizes.agg(F.max("size")).first()[0] or 0
    parts = max(1, -(-n_members // rows_per_partition))

    # Salts: ceil(rows / rows_per_partition) per node and per group, 1 unless the key is hot.
    hot_nodes, hot_groups = max_k > rows_per_partition, max_size > rows_per_partition
    node_keys, group_keys = (["n", "ns"] if hot_nodes else ["n"]), (["g", "gs"] if hot_groups else ["g"])
    node_copies = group_copies = None
    if hot_nodes or hot_groups:
        node_salts = weights.select("n", F.ceil(F.col("k") / rows_per_partition).cast("int").alias("ns"))
        group_salts = sizes.select("g", F.ceil(F.col("size") / rows_per_partition).cast("int").alias("gs"))
        m = (m.join(node_salts, "n").join(group_salts, "g")
             .select("n", "g", F.pmod(F.xxhash64("g"), F.col("ns")).cast("int").alias("ns"),
                     F.pmod(F.xxhash64("n"), F.col("gs")).cast("int").alias("gs"))
             .checkpoint(eager=True))
        if hot_nodes:
            node_copies = (node_salts.select("n", F.explode(F.sequence(F.lit(0), F.col("ns") - 1)).alias("ns"))
                           .repartition(parts, "n").checkpoint(eager=True))
        if hot_groups:
            group_copies = (group_salts.select("g", F.explode(F.sequence(F.lit(0), F.col("gs") - 1)).alias("gs"))
                            .repartition(parts, "g").checkpoint(eager=True))

    weights = weights.repartition(parts, "n").checkpoint(eager=True)
    by_node = m.select(*node_keys, "g").repartition(parts, *node_keys).checkpoint(eager=True)
    by_group = m.select(*group_keys, "n").repartition(parts, *group_keys).checkpoint(eager=True)
    base = (1.0 - damping) / max(n_nodes, 1)
    rank = weights.select("n", "w", "k", F.lit(1.0 / max(n_nodes, 1)).alias("r")).checkpoint(eager=True)

    def step(r: DataFrame) -> DataFrame:
        x = r.select("n", (F.col("r") / F.col("w")).alias("x"))
        if node_copies is not None:
            x = x.join(node_copies, "n")
        group_sum = by_node.join(x, node_keys).groupBy("g").agg(F.sum("x").alias("s"))
        if group_copies is not None:
            group_sum = group_sum.join(group_copies, "g")
        incoming = by_group.join(group_sum, group_keys).groupBy("n").agg(F.sum("s").alias("si"))
        return (r.join(incoming, "n")
                .select("n", "w", "k", (F.lit(base) + F.lit(damping) * (F.col("si") - F.col("k") * F.col("r") / F.col("w")))
                        .alias("r")))

    done, settled = 0, n_nodes == 0
    while not settled:
        if max_steps is not None and done == max_steps:
            raise RuntimeError(f"PageRank had not settled after {max_steps} steps")
        done += 1
        previous, rank = rank, step(rank).checkpoint(eager=True)
        if done % check_every == 0 or done == max_steps:
            change, least = (rank.join(previous.select("n", F.col("r").alias("r0")), "n")
                             .agg(F.max(F.abs(F.col("r") - F.col("r0")) / F.col("w")), F.min(F.col("r") / F.col("w")))
                             .first())
            settled = change * damping / (1.0 - damping) <= rel_tol * least
    return rank.select(F.col("n").alias(node), F.col("r").alias("pagerank"))
