"""Approximate queries stay within their stated error of the exact answers."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from starmart.plans import collaboration, feed
from starmart.plans.participation import dated_participations
from starmart.plans.warehouse import Warehouse
from starmart.sources.catalog import RawTables


def test_feed_distinct_titles_within_five_percent(spark, small):
    raw = RawTables(spark, small)
    approx = {r.month_start: r for r in feed.approx_feed_distinct_titles(raw.rating_feed).collect()}
    exact = (raw.rating_feed.groupBy(F.date_trunc("month", "dump_ts").alias("m"))
             .agg(F.countDistinct("tconst").alias("d"), F.count(F.lit(1)).alias("n")).collect())
    assert len(approx) == len(exact)
    for r in exact:
        assert approx[r.m].observations == r.n
        assert abs(approx[r.m].approx_titles - r.d) <= 0.05 * r.d


def test_decade_participants_within_five_percent(spark, small):
    dated = dated_participations(Warehouse.shared(spark, small))
    approx = {r.decade: r for r in feed.approx_decade_participants(dated).collect()}
    for r in dated.groupBy("decade").agg(F.countDistinct("sk_person").alias("d"), F.count(F.lit(1)).alias("n")).collect():
        assert approx[r.decade].total_participations == r.n
        assert abs(approx[r.decade].approx_participants - r.d) <= 0.05 * r.d


def test_collaboration_quartiles_within_rank_error(spark, small):
    edges = collaboration.edges_of(Warehouse.shared(spark, small))
    values = {}
    for r in edges.select("genre", "shared_titles_count").collect():
        values.setdefault(r.genre, []).append(r.shared_titles_count)
    for r in feed.approx_collaboration_quantiles(edges).collect():
        v = np.sort(values[r.genre])
        n = len(v)
        assert r.pairs == n
        for p, got in ((0.25, r.q1), (0.5, r.q2), (0.75, r.q3)):
            lo = min(max(int(np.floor((p - 0.01) * n)), 1), n)
            hi = min(max(int(np.ceil((p + 0.01) * n)), 1), n)
            assert v[lo - 1] <= got <= v[hi - 1]
