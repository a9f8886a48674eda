"""Versions of the series dimension over several loads of made-up titles."""

from __future__ import annotations

from starmart.plans.title_dump import load_title_lines
from starmart.plans.title_history import record_titles, with_title_dump
from starmart.schemas import RAW_SCHEMAS


def series(tconst, title="A", year=2001, genres="Drama", adult=0, end=None, runtime=None):
    return (tconst, "tvSeries", title, title, adult, year, end, runtime, genres)


def versions(history):
    return {(r.sk_title, r.version): (r.primaryTitle, r.genres, r.is_current) for r in history.collect()}


def test_versions_over_several_loads(spark, tmp_path):
    def titles(*rows):
        return spark.createDataFrame(rows, RAW_SCHEMAS["title_basics"])

    table = str(tmp_path / "history")
    first = titles(series("same", genres=None), series("renamed"), series("leaves"), series("old", year=1990))
    assert versions(record_titles(table, first)) == {
        ("same", 1): ("A", None, True), ("renamed", 1): ("A", "Drama", True), ("leaves", 1): ("A", "Drama", True)}

    second = titles(series("same", genres=None), series("renamed", title="a"), series("leaves", adult=1), series("new"))
    expected = {("same", 1): ("A", None, True), ("renamed", 1): ("A", "Drama", False), ("renamed", 2): ("a", "Drama", True),
                ("leaves", 1): ("A", "Drama", False), ("new", 1): ("A", "Drama", True)}
    assert versions(record_titles(table, second)) == expected
    assert versions(record_titles(table, second)) == expected  # the same state adds nothing

    back = versions(record_titles(table, first))
    assert back["leaves", 2] == ("A", "Drama", True) and back["renamed", 3] == ("A", "Drama", True)
    assert back["new", 1] == ("A", "Drama", False) and len(back) == 7


def test_the_last_loaded_line_counts_and_damaged_ones_do_not(spark, tmp_path):
    def line(tconst, title, runtime="30"):
        return "\t".join([tconst, "tvSeries", title, title, "0", "2001", r"\N", runtime, r"\N"])

    # Made-up dump lines; the last one is damaged on purpose.
    lines = [("f1", 1, "header"), ("f1", 2, line("t1", "first")), ("f1", 3, line("t2", "added")), ("f2", 1, "header"),
             ("f2", 2, line("t1", "second")), ("f2", 3, line("t1", "third")), ("f2", 4, line("t3", "damaged", "long"))]
    loaded = load_title_lines(spark.createDataFrame(lines, "file string, line_no bigint, line string"), str(tmp_path / "loaded"))
    titles = spark.createDataFrame([series("t1"), series("t3"), series("t4")], RAW_SCHEMAS["title_basics"])
    after = {r.tconst: (r.primaryTitle, r.runtimeMinutes) for r in with_title_dump(titles, loaded).collect()}
    assert after == {"t1": ("third", 30), "t2": ("added", 30), "t3": ("A", None), "t4": ("A", None)}
