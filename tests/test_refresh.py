"""Refreshing and auditing the warehouse, versioned tables, rating history, damaged dump lines."""

from __future__ import annotations

from datetime import datetime

import pytest

from starmart.plans import feed, jobs, refresh, title_dump
from starmart.plans.warehouse import WAREHOUSE_TABLES, Warehouse, _root_signature
from starmart.schemas import RAW_SCHEMAS
from starmart.sources.catalog import RawTables
from starmart.sources.versions import current_version, replace_table

DAYS = [datetime(2024, 1, d) for d in range(1, 6)]


@pytest.fixture(scope="module")
def catalogue(spark, tmp_path_factory):
    """Made-up catalogue: series s1 (episode e1), s2 (e2, merged into s1) and s3 (e3, withdrawn)."""
    root = str(tmp_path_factory.mktemp("refresh"))
    series = [(f"s{i}", "tvSeries", f"S{i}", f"S{i}", 0, 2005, None, 30, "Drama") for i in (1, 2, 3)]
    episodes = [(f"e{i}", "tvEpisode", f"E{i}", f"E{i}", 0, 2005, None, 30, None) for i in (1, 2, 3)]
    rows = {
        "title_basics": series + episodes,
        "title_episode": [("e1", "s1", 1, 1), ("e2", "s2", 1, 2), ("e3", "s3", 1, 1)],
        "title_principals": [(f"s{i}", 1, "p1", "actor", None, None) for i in (1, 2, 3)],
        "name_basics": [("p1", "Ann", None, None, "actor", "s2,s1,s3"), ("p2", "Bo", None, None, None, "s3"),
                        ("p3", "Cy", None, None, None, None)],
        "title_ratings": [("e1", 8.0, 10), ("e2", 6.0, 10), ("e3", 5.0, 5)],
        "rating_feed": [("e1", 9.0, 20, DAYS[1], DAYS[1]), ("e1", 7.0, 15, DAYS[0], DAYS[2]), ("s2", 1.0, 1, DAYS[0], DAYS[0])],
        "title_redirects": [("s2", "s1", DAYS[0]), ("s3", "s1", DAYS[0]), ("s3", None, DAYS[1])],
    }
    for table, schema in RAW_SCHEMAS.items():
        spark.createDataFrame(rows.get(table, []), schema).write.parquet(f"{root}/{table}.parquet")
    return root


def test_refresh_reports_changed_and_removed_seasons(spark, catalogue):
    rows = {r.sk_season_id: tuple(r)[1:] for r in refresh.refresh_warehouse(spark, catalogue).collect()}
    assert rows == {"s1_s1": ("changed", 1, 2, 10, 30, 8.0, 7.5), "s2_s1": ("removed", 1, None, 10, None, 6.0, None),
                    "s3_s1": ("removed", 1, None, 5, None, 5.0, None)}


def test_redirected_lists_keep_their_order(spark, catalogue):
    names = refresh.updated_tables(RawTables(spark, catalogue))["name_basics"]
    assert {r.nconst: r.knownForTitles for r in names.collect()} == {"p1": "s1,s1", "p2": None, "p3": None}


def test_failed_refresh_keeps_the_old_version(spark, catalogue, tmp_path, monkeypatch):
    root = str(tmp_path / "current")
    old = replace_table(root, spark.range(3))
    folder = current_version(spark, root)
    monkeypatch.setattr(Warehouse, "fact_series_performance", property(lambda self: 1 / 0))
    with pytest.raises(ZeroDivisionError):
        refresh.refresh(spark, RawTables(spark, catalogue), root, old, str(tmp_path / "work"))
    assert current_version(spark, root) == folder and spark.read.parquet(folder).count() == 3


def test_replaced_table_may_be_computed_from_itself(spark, tmp_path):
    root = str(tmp_path / "table")
    assert current_version(spark, root) is None
    table = replace_table(root, spark.range(3))
    assert replace_table(root, table.union(table)).count() == 6
    with pytest.raises(Exception):
        replace_table(root, spark.range(3).selectExpr("raise_error('no')"))
    assert spark.read.parquet(current_version(spark, root)).count() == 6


def test_audit_counts_lost_added_and_altered_rows(spark, catalogue):
    sound = jobs.published_warehouse_audit(spark, catalogue).collect()
    assert {r.table_name for r in sound} == set(WAREHOUSE_TABLES)
    assert all(r.rows_built == r.rows_published and r.rows_missing == r.rows_extra == 0 for r in sound)
    built = spark.createDataFrame([("a", 1), ("a", 1), (None, 2), ("b ", 3)], "name string, n int")
    published = spark.createDataFrame([("a", 1), ("", 2), ("b", 3), ("c", 4), ("c", 4)], "name string, n int")
    assert tuple(jobs.published_differences(built, published, "T").first()) == ("t", 4, 5, 3, 4)
    assert tuple(jobs.published_differences(built.limit(0), built.limit(0), "T").first()) == ("t", 0, 0, 0, 0)


def test_rating_that_returns_starts_a_new_version(spark):
    ratings = [7.0, 7.0, 8.0, 7.0]
    rows = [("t", r, 10 + i, DAYS[i], DAYS[i]) for i, r in enumerate(ratings)]
    late = [("t", 1.0, 99, DAYS[2], DAYS[1]), rows[0]]  # ingested before the row that counts, and a repeat
    history = feed.rating_history(spark.createDataFrame(late + rows[::-1], RAW_SCHEMAS["rating_feed"]))
    assert [tuple(r) for r in history.orderBy("version").collect()] == [
        ("t", 1, 7.0, DAYS[0], DAYS[2], 11, 2), ("t", 2, 8.0, DAYS[2], DAYS[3], 12, 1), ("t", 3, 7.0, DAYS[3], None, 13, 1)]


def test_damaged_lines_are_kept_with_their_reason(spark, tmp_path):
    # Made-up lines, most of them damaged on purpose.
    lines = ["header", 't1\tmovie\t "A" \\\t\t0\t1999\t\\N\t90\t\\N', "t2\tmovie", "t3\tmovie\tA\tA\t\\N\tx\t\\N\t1\tg",
             "t4\tmovie\tA\tA\t0\t 1999\t\\N\t1\tg", "t5\tmovie\tA\tA\t0\t99999999999\t\\N\t1\tg", "t6\tmovie\tA\tA\t2\t1\t1\t1\tg",
             "t7\tmovie\tA\tA\t1\t1\t1\t0\tg", ""]
    df = spark.createDataFrame([("f", i, line) for i, line in enumerate(lines, 1)], "file string, line_no bigint, line string")
    out = str(tmp_path / "titles")
    rows = title_dump.load_title_lines(df, out).orderBy("line_no").collect()
    assert [r.reason for r in rows] == [None, "fields", "required", "type", "type", "check", "check", "fields"]
    assert tuple(rows[0])[4:13] == ("t1", "movie", ' "A" \\', "", 0, 1999, None, 90, None)
    assert [r.line for r in rows[1:]] == lines[2:] and all(r.tconst is None for r in rows[1:])
    assert title_dump.load_title_lines(df.limit(0), out).count() == 0


def test_changed_input_is_noticed_on_any_storage(spark, tmp_path):
    root = f"file://{tmp_path}"
    spark.range(3).write.parquet(f"{root}/a.parquet")
    remote = root.replace("file://", "FILE://")  # a form that only Spark's readers open
    before = _root_signature(spark, remote)
    assert before == _root_signature(spark, remote)
    spark.range(4).write.mode("append").parquet(f"{root}/a.parquet")
    assert before != _root_signature(spark, remote)
