"""Jobs: publish modes, dump round trip, quarantine, sorted reports, merge and redirects."""

from __future__ import annotations

import glob

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from starmart.plans import feed, jobs
from starmart.schemas import RAW_SCHEMAS
from starmart.session import ensure_checkpoint_dir, work_root
from starmart.sources.catalog import RawTables
from starmart.sources.sinks import CSV_FORMAT, CatalogSink, export_csv, path_exists
from starmart.sources.tsv import dump_path, write_tsv
from starmart.sources.versions import current_version, replace_table


def test_publish_modes(spark, tmp_path):
    src = str(tmp_path / "src")
    spark.range(5).write.parquet(f"{src}/dim_a")
    spark.range(3).write.parquet(f"{src}/Fact_B")
    manifest = [("dim_a", f"{src}/dim_a"), ("Fact_B", f"{src}/Fact_B"), ("dim_missing", f"{src}/nope")]
    sink = CatalogSink(spark, "publish_test_db", str(tmp_path / "db"))
    report = {r.table_name: (r.status, r.rows_written) for r in jobs.publish(spark, manifest, sink, "overwrite").collect()}
    assert report == {"dim_a": ("loaded", 5), "Fact_B": ("loaded", 3), "dim_missing": ("missing", 0)}
    assert sink.read("fact_b").count() == 3
    jobs.publish(spark, manifest, sink, "append")
    assert sink.read("dim_a").count() == 10
    jobs.publish(spark, manifest, sink, "overwrite")
    counts = {r.table_name: r.row_count for r in jobs.stored_row_counts(sink, ["dim_a", "Fact_B", "dim_x"]).collect()}
    assert counts == {"dim_a": 5, "fact_b": 3}
    with pytest.raises(Exception):
        jobs.publish(spark, manifest, sink, "errorifexists")
    with pytest.raises(ValueError):
        jobs.publish(spark, manifest, sink, "upsert")


def test_published_tables_can_be_limited_and_sampled(spark, tmp_path):
    src = str(tmp_path / "src")
    spark.range(50).write.parquet(f"{src}/dim_a")
    spark.range(3).write.parquet(f"{src}/Fact_B")
    manifest = [("dim_a", f"{src}/dim_a"), ("Fact_B", f"{src}/Fact_B")]
    sink = CatalogSink(spark, "publish_limit_db", str(tmp_path / "db"))
    report = jobs.publish(spark, manifest, sink, "overwrite", limit=20).collect()
    assert {r.table_name: r.rows_written for r in report} == {"dim_a": 20, "Fact_B": 3}
    assert (sink.read("dim_a").count(), sink.read("fact_b").count()) == (20, 3)
    assert {r.id for r in sink.read("dim_a").collect()} <= set(range(50))
    samples = jobs.stored_samples(sink, ["dim_a", "Fact_B", "dim_x"], n=4)
    assert {t: df.count() for t, df in samples.items()} == {"dim_a": 4, "fact_b": 3}
    jobs.publish(spark, manifest, sink, "append", limit=0)
    assert sink.read("dim_a").count() == 20


def test_job_folders_keep_the_scheme_of_the_checkpoint_folder(spark):
    base = ensure_checkpoint_dir(spark)
    assert base.startswith("file:")
    assert work_root(spark, "job").startswith(f"{base}/work/job-")
    assert work_root(spark, "job") != work_root(spark, "job")


def test_dump_round_trip_keeps_odd_values(spark, tmp_path):
    # Made-up credits with quotes, backslashes, edge spaces, Unicode and NULLs.
    rows = [("tt1", 1, "nm1", "actor", None, '["Kuwyn \\"Orfen\\" Torká"]'),
            ("tt1", 2, "nm2", "self", " job ", "Self"), ("tt2", 1, "nm3", "actress", "a\\b", '["A",]'),
            ("tt3", 1, "nm4", "writer", "中文", None), ("tt3", 1, "nm4", "writer", "中文", None)]
    df = spark.createDataFrame(rows, RAW_SCHEMAS["title_principals"])
    report = jobs.dump_round_trip(spark, {"title_principals": df}, str(tmp_path)).first()
    assert (report.rows_written, report.rows_read, report.rows_differing) == (5, 5, 0)
    text = "".join(open(p, encoding="utf-8").read() for p in sorted(glob.glob(f"{tmp_path}/title_principals/part-*")))
    assert '\\"Orfen\\"' in text and "\\N" in text and " job " in text


def test_ingest_quarantines_rule_breakers_and_reruns_identically(spark, tmp_path):
    # Made-up ratings: negative votes, an out-of-range rating and a NULL id break rules.
    rows = [("tt1", 7.0, 10), ("tt2", 10.5, 5), ("tt3", 5.0, -1), (None, 6.0, 3), ("tt1", 7.0, 10)]
    schema = T.StructType([T.StructField(f.name, f.dataType, True) for f in RAW_SCHEMAS["title_ratings"].fields])
    frames = {"title_ratings": spark.createDataFrame(rows, schema)}
    first = jobs.ingest_tables(spark, frames, str(tmp_path)).first()
    second = jobs.ingest_tables(spark, frames, str(tmp_path)).first()
    assert (first.rows_read, first.rows_loaded, first.rows_quarantined) == (5, 2, 3) == tuple(second[1:])
    held = {r.broken_rule for r in spark.read.parquet(f"{tmp_path}/title_ratings/outcome=quarantined").collect()}
    assert held == {"check:title_ratings.averageRating", "check:title_ratings.numVotes", "not_null:title_ratings.tconst"}


def test_dump_files_load_and_damaged_lines_are_set_aside(spark, tiny, tmp_path):
    ratings = spark.read.parquet(f"{tiny}/title_ratings.parquet")
    dump = dump_path(str(tmp_path / "dumps"), "title_ratings")
    write_tsv(ratings, dump)
    # Made-up damage: text instead of a number, a field too many and one too few.
    lines = ["tt9000001\tgood\t12", "tt9000002\t7.5\t12\tmore", "tt9000003\t7.5"]
    with open(f"{dump}/part-damaged.csv", "w", encoding="utf-8") as f:
        f.write("\n".join(["tconst\taverageRating\tnumVotes", *lines, ""]))
    out = str(tmp_path / "bronze")
    report = jobs.ingest_tsv_dumps(spark, str(tmp_path / "dumps"), out, ["title_ratings"]).first()
    known = jobs.ingest_tables(spark, {"title_ratings": ratings}, str(tmp_path / "known")).first()
    assert (report.rows_read, report.rows_loaded) == (known.rows_read + 3, known.rows_loaded)
    held = spark.read.parquet(f"{out}/title_ratings/outcome=quarantined").where("broken_rule = 'format:title_ratings'")
    assert sorted(r.damaged_line for r in held.collect()) == lines


def test_reports_are_sorted_with_header(spark, tmp_path):
    edges = spark.createDataFrame(
        [("Drama", "a", "b", 3, "A", "B"), ("Drama", "a", "c", 5, "A", None), ("Comedy", "b", "c", 1, "B", None),
         ("Comedy", "a", "b", 1, "A", "B")],
        "genre string, person1_id string, person2_id string, shared_titles_count bigint, person1_name string, "
        "person2_name string")
    report = {r.report_name: r.rows_written for r in jobs.export_reports(spark, edges, str(tmp_path)).collect()}
    assert report == {"collaborations_by_genre": 4, "genre_collaboration_stats": 2,
                      "person_collaboration_summary": 3, "cross_genre_pairs": 3}
    lines = []
    for p in sorted(glob.glob(f"{tmp_path}/collaborations_by_genre/part-*.csv")):
        lines += open(p, encoding="utf-8").read().splitlines()[1:]
    assert [ln.split(",")[:4] for ln in lines] == [["Comedy", "a", "b", "1"], ["Comedy", "b", "c", "1"],
                                                    ["Drama", "a", "c", "5"], ["Drama", "a", "b", "3"]]


def test_merge_is_idempotent_and_redirects_leave_no_old_ids(spark, tiny, tmp_path):
    raw = RawTables(spark, tiny)
    table = str(tmp_path / "ratings")
    replace_table(table, raw.title_ratings)
    once = feed.merge_ratings_in_place(spark, table, raw.rating_feed).orderBy("tconst").collect()
    twice = feed.merge_ratings_in_place(spark, table, raw.rating_feed).orderBy("tconst").collect()
    assert once == twice
    assert {r.tconst for r in once} == {r.tconst for r in raw.title_ratings.union(raw.rating_feed.select(
        "tconst", "averageRating", "numVotes")).select("tconst").distinct().collect()}
    written = feed.cascade_redirects(raw, str(tmp_path / "redirected"))
    old = raw.title_redirects.select(F.col("old_tconst").alias("tconst")).distinct()
    for table_name, cols in feed.REDIRECTED_COLUMNS.items():
        rewritten = spark.read.parquet(written[table_name])
        for col in cols:
            assert rewritten.join(old.withColumnRenamed("tconst", col), col, "left_semi").count() == 0


def test_csv_reports_keep_text_as_it_is(spark, tmp_path):
    # Made-up names with edge spaces, quotes, a backslash and a line end.
    rows = [(" Ann ", 1), ('The "Kid"', 2), ("a\\b, c", 3), ("two\nlines", 4)]
    path = str(tmp_path / "report")
    export_csv(spark.createDataFrame(rows, "name string, n int"), path, [F.asc("n")])
    assert sorted((r.name, int(r.n)) for r in spark.read.options(**CSV_FORMAT).csv(path).collect()) == sorted(rows)


def test_only_an_absent_folder_is_missing(spark, tmp_path):
    assert not path_exists(spark, str(tmp_path / "absent"))
    (tmp_path / "unreadable").mkdir()
    with pytest.raises(AnalysisException):
        path_exists(spark, str(tmp_path / "unreadable"))
