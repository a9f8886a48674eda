"""Exact measures of an undirected graph given as pairs of nodes, for graphs with very busy nodes.

``pairs`` always holds each pair of different nodes once, as columns ``a`` and ``b``. No step lists all pairs of a busy
node's partners: work is bounded by the number of pairs times the partners of less busy nodes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.operators.ranking import top_n_per_group
from starmart.session import shuffled, stored


def both_ends(pairs: DataFrame) -> DataFrame:
    """(node, partner), each pair in both directions."""
    return (pairs.select(F.col("a").alias("node"), F.col("b").alias("partner"))
            .unionByName(pairs.select(F.col("b").alias("node"), F.col("a").alias("partner"))))


def partner_counts(pairs: DataFrame) -> DataFrame:
    """(node, partners) for every node of a pair."""
    return both_ends(pairs).groupBy("node").agg(F.count(F.lit(1)).alias("partners"))


def triangle_counts(pairs: DataFrame) -> DataFrame:
    """(node, triangles) for every node that is in a triangle.

    Each pair points from the end with fewer partners to the one with more. A node then has few pairs that leave it,
    whatever its number of partners, and every triangle is found once, from the node that two of its pairs leave.
    """
    counts = partner_counts(pairs)
    a, b = F.struct(F.col("na").alias("n"), F.col("a").alias("id")), F.struct(F.col("nb").alias("n"), F.col("b").alias("id"))
    arrows = (pairs.join(shuffled(counts.select(F.col("node").alias("a"), F.col("partners").alias("na"))), "a")
              .join(shuffled(counts.select(F.col("node").alias("b"), F.col("partners").alias("nb"))), "b")
              .select(F.least(a, b)["id"].alias("start"), F.greatest(a, b)["id"].alias("end")).transform(stored))
    first, second = arrows.withColumnRenamed("end", "a"), arrows.withColumnRenamed("end", "b")
    corners = first.join(shuffled(second), "start").where("a < b").join(shuffled(pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))), ["a", "b"])
    return (corners.select(F.explode(F.array("start", "a", "b")).alias("node"))
            .groupBy("node").agg(F.count(F.lit(1)).alias("triangles")))


def core_numbers(pairs: DataFrame) -> DataFrame:
    """(node, core) for every node of a pair: the largest k for which it is in a group whose members each have k partners in it.

    A node's number starts as its partners' count and falls to the largest k for which k partners still have k or
    more. Numbers never rise and end at the core numbers, so the first round that changes nothing is the last.
    """
    ends = both_ends(pairs).transform(stored)
    cores = ends.groupBy("node").agg(F.count(F.lit(1)).cast("int").alias("core")).transform(stored)
    total, before = cores.agg(F.sum("core")).first()[0], None
    while total != before:
        levels = (ends.join(shuffled(cores.select(F.col("node").alias("partner"), "core")), "partner")
                  .groupBy("node", "core").agg(F.count(F.lit(1)).alias("n")))
        reaching = F.sum("n").over(Window.partitionBy("node").orderBy(F.desc("core")))
        cores = (levels.withColumn("reaching", reaching).groupBy("node")
                 .agg(F.max(F.least("core", "reaching")).cast("int").alias("core")).transform(stored))
        before, total = total, cores.agg(F.sum("core")).first()[0]
    return cores


#: Shares of a partner's influence, summed exactly in any order.
SHARE = "decimal(38,18)"


def likely_partners(pairs: DataFrame, n: int = 5, busy: int = 1000) -> DataFrame:
    """(node, rank, partner, score): the ``n`` nodes that are no partners of ``node`` yet and share the most with it.

    The score adds 1 / (number of partners) of every common partner, rounded half up to 9 decimals; ties go to the
    smaller id. Common partners with up to ``busy`` partners are found by listing their pairs of partners. A busier one
    adds its share to the pairs found this way. Nodes linked by busy partners alone all get the same few
    scores, so they are taken from ranked lists, one for each set of busy partners, only as far as a node needs them.
    The result does not depend on ``busy``, only the work: busy partners should be few.
    """
    share = (F.lit(1).cast("decimal(19,0)") / F.col("partners").cast("decimal(19,0)")).cast(SHARE)
    ends = both_ends(pairs).join(partner_counts(pairs).select(F.col("node").alias("partner"), "partners"), "partner").transform(stored)
    quiet = ends.where(F.col("partners") <= busy).select("node", F.col("partner").alias("via"), share.alias("share"))
    known = ends.select("node", "partner")
    found = (quiet.join(quiet.select(F.col("node").alias("partner"), "via"), "via").where("node != partner")
             .groupBy("node", "partner").agg(F.sum("share").cast(SHARE).alias("score"))
             .join(known, ["node", "partner"], "left_anti"))
    hubs = (ends.where(F.col("partners") > busy)
            .groupBy("node").agg(F.array_sort(F.collect_list(F.struct(F.col("partner").alias("id"), share.alias("share")))).alias("hubs"))
            .transform(stored))

    none = F.array().cast(hubs.schema["hubs"].dataType)

    def common(left: str, right: str) -> Column:
        """Sum of the shares of the busy partners in both lists."""
        both = F.array_intersect(F.coalesce(left, none), F.coalesce(right, none))
        return F.aggregate(both, F.lit(0).cast(SHARE), lambda total, hub: (total + hub["share"]).cast(SHARE))

    found = (found.join(hubs, "node", "left").join(hubs.select(F.col("node").alias("partner"), F.col("hubs").alias("others")), "partner", "left")
             .select("node", "partner", F.round(F.col("score") + common("hubs", "others"), 9).alias("score")).transform(stored))
    order = [F.desc("score"), F.asc("partner")]
    best = top_n_per_group(found, ["node"], order, n).drop("rank")
    if hubs.isEmpty():
        return _ranked(best, order, n)

    # Nodes with the same busy partners form a class; the lists of candidates are those of classes that share one.
    classes = hubs.withColumn("class", F.xxhash64("hubs"))
    kinds = classes.groupBy("class").agg(F.first("hubs").alias("hubs"))
    by_hub = kinds.select("class", "hubs", F.explode("hubs.id").alias("hub"))
    meeting = (by_hub.join(by_hub.select(F.col("class").alias("other"), F.col("hubs").alias("others"), "hub"), "hub")
               .groupBy("class", "other").agg(F.first("hubs").alias("hubs"), F.first("others").alias("others"))
               .select("class", "other", F.round(common("hubs", "others"), 9).alias("score")).transform(stored))
    # A node skips itself, its partners and those already found, so it needs that many candidates more.
    skipped = (known.unionByName(found.select("node", "partner")).unionByName(classes.select("node", F.col("node").alias("partner")))
               .join(classes.select("node", "class"), "node")
               .join(classes.select(F.col("node").alias("partner"), F.col("class").alias("other")), "partner")
               .join(meeting.select("class", "other"), ["class", "other"], "left_semi")
               .select("node", "class", "partner").transform(stored))
    needs = skipped.groupBy("node", "class").agg((F.count(F.lit(1)) + n).alias("needed")).transform(stored)
    most = needs.groupBy("class").agg(F.max("needed").alias("needed"))
    deepest = most.agg(F.max("needed")).first()[0]
    firsts = top_n_per_group(classes.select(F.col("class").alias("other"), F.col("node").alias("partner")), ["other"], [F.asc("partner")], deepest)
    lists = (meeting.join(most, "class").join(firsts.withColumnRenamed("rank", "place"), "other").where("place <= needed")
             .select("class", "partner", "score", F.row_number().over(Window.partitionBy("class").orderBy(*order)).alias("place"), "needed")
             .where("place <= needed").drop("needed"))
    by_hubs = (needs.join(lists, "class").where("place <= needed")
               .join(skipped.select("node", "partner"), ["node", "partner"], "left_anti").select("node", "partner", "score"))
    return _ranked(best.unionByName(by_hubs), order, n)


def _ranked(candidates: DataFrame, order: list, n: int) -> DataFrame:
    return (top_n_per_group(candidates, ["node"], order, n)
            .select("node", F.col("rank").cast("int").alias("rank"), "partner", F.col("score").cast("double").alias("score")))
