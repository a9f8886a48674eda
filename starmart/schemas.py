"""Declared schemas of the raw catalogue tables and their declared rules.

Types follow the raw-layer DDL: ids and text are strings, years and small
counters are ints, vote counts are longs and ratings doubles. The rule lists
are the NOT NULL, length and CHECK constraints the raw layer declares; the
audits and the ingest job evaluate them as set-based checks.
"""

from __future__ import annotations

from pyspark.sql import types as T

S, I, L, D, TS = T.StringType(), T.IntegerType(), T.LongType(), T.DoubleType(), T.TimestampType()


def _schema(*fields: tuple[str, T.DataType, bool]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, nullable) for name, dtype, nullable in fields])


RAW_SCHEMAS: dict[str, T.StructType] = {
    "name_basics": _schema(
        ("nconst", S, False), ("primaryName", S, False), ("birthYear", I, True), ("deathYear", I, True),
        ("primaryProfession", S, True), ("knownForTitles", S, True)),
    "title_basics": _schema(
        ("tconst", S, False), ("titleType", S, False), ("primaryTitle", S, False), ("originalTitle", S, False),
        ("isAdult", I, False), ("startYear", I, True), ("endYear", I, True), ("runtimeMinutes", I, True),
        ("genres", S, True)),
    "title_akas": _schema(
        ("titleId", S, False), ("ordering", I, False), ("title", S, False), ("region", S, True),
        ("language", S, True), ("types", S, True), ("attributes", S, True), ("isOriginalTitle", I, True)),
    "title_crew": _schema(("tconst", S, False), ("directors", S, True), ("writers", S, True)),
    "title_episode": _schema(
        ("tconst", S, False), ("parentTconst", S, False), ("seasonNumber", I, True), ("episodeNumber", I, True)),
    "title_principals": _schema(
        ("tconst", S, False), ("ordering", I, False), ("nconst", S, False), ("category", S, False),
        ("job", S, True), ("characters", S, True)),
    "title_ratings": _schema(("tconst", S, False), ("averageRating", D, False), ("numVotes", L, False)),
    "rating_feed": _schema(
        ("tconst", S, False), ("averageRating", D, False), ("numVotes", L, False), ("dump_ts", TS, False),
        ("ingested_at", TS, False)),
    "title_redirects": _schema(("old_tconst", S, False), ("new_tconst", S, True), ("changed_at", TS, False)),
}

# The seven catalogue tables of the public dump, in the order the raw DDL declares them.
CATALOGUE_TABLES = ["name_basics", "title_basics", "title_akas", "title_crew", "title_episode",
                    "title_principals", "title_ratings"]

# Every raw input, catalogue tables first, then the rating feed and the id redirect log.
RAW_TABLES = CATALOGUE_TABLES + ["rating_feed", "title_redirects"]

# Primary keys of the catalogue tables.
PRIMARY_KEYS: dict[str, list[str]] = {
    "name_basics": ["nconst"],
    "title_basics": ["tconst"],
    "title_akas": ["titleId", "ordering"],
    "title_crew": ["tconst"],
    "title_episode": ["tconst"],
    "title_principals": ["tconst", "ordering"],
    "title_ratings": ["tconst"],
}

# Foreign keys of the catalogue tables: (child table, child column, parent table, parent column).
FOREIGN_KEYS: list[tuple[str, str, str, str]] = [
    ("title_akas", "titleId", "title_basics", "tconst"),
    ("title_crew", "tconst", "title_basics", "tconst"),
    ("title_episode", "tconst", "title_basics", "tconst"),
    ("title_episode", "parentTconst", "title_basics", "tconst"),
    ("title_principals", "tconst", "title_basics", "tconst"),
    ("title_ratings", "tconst", "title_basics", "tconst"),
    ("title_principals", "nconst", "name_basics", "nconst"),
]


def not_null_columns(table: str) -> list[str]:
    """Columns declared NOT NULL for a raw table."""
    return [f.name for f in RAW_SCHEMAS[table].fields if not f.nullable]


# Length limits of the raw DDL, in characters: ids are VARCHAR(12), names 255, titles and characters 512.
LENGTH_RULES: list[tuple[str, str, int]] = [
    ("name_basics", "nconst", 12),
    ("name_basics", "primaryName", 255),
    ("title_basics", "tconst", 12),
    ("title_basics", "primaryTitle", 512),
    ("title_basics", "originalTitle", 512),
    ("title_akas", "titleId", 12),
    ("title_akas", "title", 512),
    ("title_crew", "tconst", 12),
    ("title_episode", "tconst", 12),
    ("title_episode", "parentTconst", 12),
    ("title_principals", "tconst", 12),
    ("title_principals", "nconst", 12),
    ("title_principals", "characters", 512),
    ("title_ratings", "tconst", 12),
]

# CHECK rules of the raw DDL as SQL predicates; a NULL value passes a CHECK.
CHECK_RULES: list[tuple[str, str, str]] = [
    ("title_basics", "runtimeMinutes", "runtimeMinutes > 0"),
    ("title_episode", "seasonNumber", "seasonNumber > 0"),
    ("title_episode", "episodeNumber", "episodeNumber > 0"),
    ("title_ratings", "averageRating", "averageRating BETWEEN 0 AND 10"),
    ("title_ratings", "numVotes", "numVotes >= 0"),
]

# The feed carries the same rating and vote checks as the ratings table.
INGEST_CHECK_RULES: list[tuple[str, str, str]] = CHECK_RULES + [
    ("rating_feed", "averageRating", "averageRating BETWEEN 0 AND 10"),
    ("rating_feed", "numVotes", "numVotes >= 0"),
]
