"""Streaming feed jobs: a stop and restart from the checkpoint gives the uninterrupted result."""

from __future__ import annotations

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from helpers import assert_same, duck
from starmart.plans import reference_sql
from starmart.plans.warehouse import Warehouse
from starmart.streaming import feed_stream as fs


def stage_feed(spark, root, landing, parts=6):
    """Copy the feed into ``parts`` files in arrival order, to play it as a stream."""
    feed = spark.read.parquet(f"{root}/rating_feed.parquet")
    bounds = feed.select(F.percentile_approx(F.unix_seconds("ingested_at"), [i / parts for i in range(1, parts)])).first()[0]
    edges = [None, *bounds, None]
    files = []
    for i in range(parts):
        cond = F.lit(True)
        if edges[i] is not None:
            cond = cond & (F.unix_seconds("ingested_at") > edges[i])
        if edges[i + 1] is not None:
            cond = cond & (F.unix_seconds("ingested_at") <= edges[i + 1])
        path = f"{landing}/part-{i:03d}"
        feed.where(cond).coalesce(1).write.parquet(path)
        files.append(path)
    return files


def move_into(spark, staged, inbox):
    for path in staged:
        spark.read.parquet(path).coalesce(1).write.mode("append").parquet(inbox)


def test_latest_and_growth_survive_restart(spark, tiny, tmp_path):
    staged = stage_feed(spark, tiny, str(tmp_path / "staged"))
    con = duck(tiny)
    expected_latest = con.execute(reference_sql.statement("rating_feed_latest_stream")).df()
    expected_growth = con.execute(reference_sql.statement("monthly_vote_growth")).df()

    whole = str(tmp_path / "whole")
    move_into(spark, staged, whole)
    latest = fs.run_latest_ratings(spark, whole, str(tmp_path / "t1"), str(tmp_path / "c1"), max_files_per_trigger=1)
    assert_same(latest.toPandas(), expected_latest)

    inbox = str(tmp_path / "inbox")
    move_into(spark, staged[:2], inbox)
    first = fs.run_latest_ratings(spark, inbox, str(tmp_path / "t2"), str(tmp_path / "c2"), max_files_per_trigger=1)
    assert first.count() < expected_latest.shape[0] or len(staged) <= 2
    fs.compact_upsert_table(spark, str(tmp_path / "t2"), ["tconst"], fs.LATEST_SCHEMA)
    move_into(spark, staged[2:], inbox)
    resumed = fs.run_latest_ratings(spark, inbox, str(tmp_path / "t2"), str(tmp_path / "c2"), max_files_per_trigger=1)
    assert_same(resumed.toPandas(), expected_latest)
    fs.compact_upsert_table(spark, str(tmp_path / "t2"), ["tconst"], fs.LATEST_SCHEMA)
    compacted = fs.read_upsert_table(spark, str(tmp_path / "t2"), ["tconst"], fs.LATEST_SCHEMA)
    assert_same(compacted.toPandas(), expected_latest)
    assert "PartitionFilters: [isnotnull(batch_id" in compacted._jdf.queryExecution().executedPlan().toString()
    with pytest.raises(StreamingQueryException, match="needs a new target"):
        fs.run_latest_ratings(spark, inbox, str(tmp_path / "t2"), str(tmp_path / "lost"), max_files_per_trigger=1)

    growth_inbox = str(tmp_path / "growth_inbox")
    move_into(spark, staged[:3], growth_inbox)
    fs.run_monthly_growth(spark, growth_inbox, str(tmp_path / "t3"), str(tmp_path / "c3"), max_files_per_trigger=2)
    move_into(spark, staged[3:], growth_inbox)
    growth = fs.run_monthly_growth(spark, growth_inbox, str(tmp_path / "t3"), str(tmp_path / "c3"),
                                   max_files_per_trigger=2)
    assert_same(growth.toPandas(), expected_growth)


def test_a_feed_folder_gives_utc_months_in_any_session(spark, tiny, tmp_path):
    spark.read.parquet(f"{tiny}/rating_feed.parquet").repartition(3).write.parquet(str(tmp_path / "rating_feed.parquet"))
    expected = duck(tiny).execute(reference_sql.statement("monthly_vote_growth")).df()
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        growth = fs.monthly_vote_growth(spark, str(tmp_path)).withColumn("month_start", F.unix_seconds("month_start")).toPandas()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    expected["month_start"] = [int(m.timestamp()) for m in expected["month_start"]]
    assert_same(growth, expected)


def test_season_figures_survive_restart_and_compaction(spark, tiny, tmp_path):
    staged = stage_feed(spark, tiny, str(tmp_path / "staged"))
    expected = duck(tiny).execute(reference_sql.statement("season_ratings_stream")).df()
    episodes = Warehouse.shared(spark, tiny).dim_episode
    inbox, target = str(tmp_path / "inbox"), str(tmp_path / "table")

    def run():
        return fs.run_season_ratings(spark, inbox, episodes, target, str(tmp_path / "checkpoint"), max_files_per_trigger=1, compact_every=2)

    move_into(spark, staged[3:], inbox)  # newer observations arrive first
    assert 0 < run().count() <= len(expected)
    move_into(spark, [*staged[:3], staged[1]], inbox)
    assert_same(run().toPandas(), expected)
