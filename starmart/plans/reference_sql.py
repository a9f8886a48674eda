"""Reference SQL statements of the queries, for cross-checking in DuckDB.

Each query has a file ``sql/<name>.sql`` holding one SELECT over the raw
catalogue tables and the names of earlier queries. ``statement(name)`` turns
it into a self-contained statement by prefixing every earlier query as a
common table expression, so a test can run it over the raw tables alone and
compare the result with the Spark plan of the same name.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")

# Dependency order: each statement may refer to any name listed before it.
ORDER = [
    "series",
    "dim_filter", "dim_episode", "dim_profession", "bridge_profession_group", "dim_genres", "bridge_genres",
    "dim_person", "dim_roles", "dim_title", "bridge_kwn_titles", "fact_participations", "fact_ratings",
    "dim_time", "dim_season", "fact_series_performance",
    "fact_dated", "participations_with_genres", "title_pairs", "collaborations_by_genre",
    "season_performance", "rated_episodes",
    "participations_by_type", "most_active_participants", "most_active_known_for", "top_runtime_people",
    "longest_title_per_person", "most_known_titles", "known_vs_actual_fit", "genre_diversity", "decade_activity",
    "new_entrants_by_decade", "career_peak", "career_distributions", "career_summary", "genre_specialization",
    "specialists_generalists", "role_genre_distribution", "top_roles", "dominant_role_share",
    "participation_intensity", "genre_herfindahl", "titles_per_active_year", "participants_vs_series",
    "strongest_collaborations", "genres_by_pair_count", "top_collaborations_by_genre", "genre_collaboration_stats",
    "collaboration_histogram", "person_collaboration_summary", "cross_genre_pairs", "collaboration_box_stats",
    "collaboration_network", "collaboration_totals", "person_profile",
    "rating_measures_by_year", "rating_by_season", "most_voted_series", "top_series_trajectory",
    "genre_rating_matrix", "top_genre_trend", "consistency_by_longevity", "engagement_trend", "genre_ratings",
    "genre_vote_share", "top_actors", "top_directors", "length_rating_correlation", "jump_the_shark",
    "season_length_impact", "genre_weighted_votes", "engagement_by_era", "genres_and_engagement_by_decade", "profession_weighted_votes",
    "null_key_audit", "duplicate_key_audit", "foreign_key_orphans", "constraint_violations", "validation_summary", "warehouse_key_orphans",
    "ratings_merge_upsert", "cascade_title_redirects", "feed_latest", "rating_feed_latest_stream",
    "monthly_vote_growth", "approx_feed_distinct_titles", "approx_decade_participants",
    "ingest_raw_dumps", "build_warehouse", "publish_warehouse", "warehouse_row_counts",
    "export_collaboration_reports", "tsv_dump_roundtrip", "collaboration_components",
    "published_warehouse_audit", "series_profile", "title_rating_history", "load_title_dump",
    "dim_title_history", "season_ratings_stream",
]


def available() -> list[str]:
    """Names that have a reference statement."""
    return [name for name in ORDER if (SQL_DIR / f"{name}.sql").exists()]


def _body(name: str) -> str:
    lines = [line for line in (SQL_DIR / f"{name}.sql").read_text().splitlines()
             if not line.lstrip().startswith("--")]
    return "\n".join(lines).strip().rstrip(";")


def statement(name: str) -> str:
    """A self-contained DuckDB statement for ``name`` over the raw tables."""
    if name not in ORDER:
        raise KeyError(name)
    earlier = [n for n in ORDER[:ORDER.index(name)] if (SQL_DIR / f"{n}.sql").exists()]
    ctes = ",\n".join(f"{n} AS (\n{_body(n)}\n)" for n in earlier)
    body = f"SELECT * FROM (\n{_body(name)}\n)"
    return f"WITH {ctes}\n{body}" if ctes else body
