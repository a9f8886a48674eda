"""Largest groups of items that several baskets have in common.

The items that a set of baskets shares are a team. All teams of ``least_items`` or more follow from the baskets by
intersection: first of every two baskets, then of each new team with further baskets, until nothing new comes up.

Two sets that share ``least_items`` items share one even without the last ``least_items`` - 1 of each, in any
common order. With rare items first, sets therefore meet through their rarer items alone, and an item of very many
baskets brings together only sets that have enough other busy items too.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.session import stored


def _meeting_items(members: DataFrame, owner: str, least_items: int) -> DataFrame:
    """Each owner's items but for the last ``least_items`` - 1, rare ones first."""
    place = F.row_number().over(Window.partitionBy(owner).orderBy(F.desc("baskets"), F.desc("item")))
    return members.withColumn("place", place).where(F.col("place") >= least_items).select(owner, "item")


def _common_items(pairs: DataFrame, left: DataFrame, right: DataFrame, least_items: int) -> DataFrame:
    """Distinct sorted arrays of the items that the two sets of each pair (left, right) share."""
    return (pairs.join(left, "left").join(right, ["right", "item"]).groupBy("left", "right")
            .agg(F.array_sort(F.collect_set("item")).alias("team")).where(F.size("team") >= least_items).select("team").distinct())


def shared_teams(members: DataFrame, basket: str, item: str, least_items: int = 3, least_baskets: int = 2) -> DataFrame:
    """(team, baskets) for every largest set of ``least_items`` items that ``least_baskets`` (2 or more) baskets contain.

    ``team`` is a sorted array and ``baskets`` an array of the baskets that contain it. No item can be added to a team
    without losing one of its baskets. Repeated rows change nothing; NULL items and baskets are left out.
    """
    if least_baskets < 2:
        raise ValueError("a team needs at least two baskets")
    rows = members.select(F.col(basket).alias("basket"), F.col(item).alias("item")).dropna().distinct()
    counts = rows.groupBy("item").agg(F.count(F.lit(1)).alias("baskets")).where(F.col("baskets") >= least_baskets)
    rows = rows.join(counts, "item").transform(stored)
    counts = rows.select("item", "baskets").distinct()
    items = rows.select("basket", "item")
    meeting = _meeting_items(rows, "basket", least_items).transform(stored)
    right_items, right_meeting = (df.withColumnRenamed("basket", "right") for df in (items, meeting))
    pairs = (meeting.withColumnRenamed("basket", "left").join(right_meeting, "item").where(F.col("left") < F.col("right"))
             .select("left", "right").distinct())
    new = _common_items(pairs, items.withColumnRenamed("basket", "left"), right_items, least_items).transform(stored)
    teams = new
    while not new.isEmpty():
        own = new.select(F.col("team").alias("left"), F.explode("team").alias("item"))
        pairs = _meeting_items(own.join(counts, "item"), "left", least_items).join(right_meeting, "item").select("left", "right").distinct()
        new = _common_items(pairs, own, right_items, least_items).join(teams, "team", "left_anti").transform(stored)
        teams = teams.unionByName(new).transform(stored)
    # A basket contains a team if it has all its items; only baskets of the rarest one are looked at.
    own = teams.select("team", F.explode("team").alias("item"))
    rarest = own.join(counts, "item").groupBy("team").agg(F.min_by("item", F.struct("baskets", "item")).alias("item"))
    return (rarest.join(items, "item").select("team", "basket").join(own, "team").join(items, ["basket", "item"])
            .groupBy("team", "basket").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") == F.size("team"))
            .groupBy("team").agg(F.array_sort(F.collect_list("basket")).alias("baskets")).where(F.size("baskets") >= least_baskets))
