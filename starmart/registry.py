"""Every query of the library by name, each a function of (spark, folder of raw tables).

The command line (``python -m starmart``) and the tests look queries up here.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from starmart.plans import collaboration as c
from starmart.plans import feed as f
from starmart.plans import forecast as o
from starmart.plans import jobs as j
from starmart.plans import network as n
from starmart.plans import participation as p
from starmart.plans import phases as h
from starmart.plans import quality as q
from starmart.plans import ratings as r
from starmart.plans import reach as e
from starmart.plans import refresh as u
from starmart.plans import title_dump as t
from starmart.plans import title_history as i
from starmart.plans import warehouse as w
from starmart.streaming import feed_stream as s

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    "dim_filter": w.dim_filter,
    "dim_episode": w.dim_episode,
    "dim_profession": w.dim_profession,
    "bridge_profession_group": w.bridge_profession_group,
    "dim_genres": w.dim_genres,
    "bridge_genres": w.bridge_genres,
    "dim_person": w.dim_person,
    "dim_roles": w.dim_roles,
    "dim_title": w.dim_title,
    "bridge_kwn_titles": w.bridge_kwn_titles,
    "fact_participations": w.fact_participations,
    "fact_ratings": w.fact_ratings,
    "dim_time": w.dim_time,
    "dim_season": w.dim_season,
    "fact_series_performance": w.fact_series_performance,
    "participations_with_genres": p.participations_with_genres_query,
    "participations_by_type": p.participations_by_type_query,
    "most_active_participants": p.most_active_participants,
    "most_active_known_for": p.most_active_known_for_query,
    "top_runtime_people": p.top_runtime_people,
    "longest_title_per_person": p.longest_title_per_person,
    "most_known_titles": p.most_known_titles_query,
    "known_vs_actual_fit": p.known_vs_actual_fit,
    "genre_diversity": p.genre_diversity_query,
    "decade_activity": p.decade_activity_query,
    "new_entrants_by_decade": p.new_entrants_by_decade,
    "career_peak": p.career_peak_query,
    "career_distributions": p.career_distributions_query,
    "career_summary": p.career_summary_query,
    "genre_specialization": p.genre_specialization_query,
    "specialists_generalists": p.specialists_generalists_query,
    "role_genre_distribution": p.role_genre_distribution_query,
    "top_roles": p.top_roles_query,
    "dominant_role_share": p.dominant_role_share_query,
    "participation_intensity": p.participation_intensity_query,
    "genre_herfindahl": p.genre_herfindahl_query,
    "titles_per_active_year": p.titles_per_active_year_query,
    "participants_vs_series": p.participants_vs_series_query,
    "strongest_collaborations": c.strongest_collaborations_query,
    "collaborations_by_genre": c.collaborations_by_genre_query,
    "top_collaborations_by_genre": c.top_collaborations_by_genre_query,
    "genres_by_pair_count": c.genres_by_pair_count_query,
    "genre_collaboration_stats": c.genre_collaboration_stats_query,
    "collaboration_histogram": c.collaboration_histogram_query,
    "person_collaboration_summary": c.person_collaboration_summary_query,
    "cross_genre_pairs": c.cross_genre_pairs_query,
    "collaboration_box_stats": c.collaboration_box_stats_query,
    "collaboration_network": c.collaboration_network_query,
    "collaboration_totals": c.collaboration_totals_query,
    "person_profile": c.person_profile_query,
    "collaboration_components": n.collaboration_components,
    "separation_degrees": n.separation_degrees,
    "collaboration_pagerank": n.collaboration_pagerank,
    "rating_measures_by_year": r.rating_measures_by_year_query,
    "rating_by_season": r.rating_by_season_query,
    "most_voted_series": r.most_voted_series_query,
    "top_series_trajectory": r.top_series_trajectory_query,
    "genre_rating_matrix": r.genre_rating_matrix_query,
    "top_genre_trend": r.top_genre_trend_query,
    "consistency_by_longevity": r.consistency_by_longevity_query,
    "engagement_trend": r.engagement_trend_query,
    "engagement_by_era": r.engagement_by_era_query,
    "genres_and_engagement_by_decade": r.genres_and_engagement_by_decade_query,
    "profession_weighted_votes": r.profession_weighted_votes_query,
    "genre_ratings": r.genre_ratings_query,
    "genre_vote_share": r.genre_vote_share_query,
    "top_actors": r.top_actors,
    "top_directors": r.top_directors,
    "length_rating_correlation": r.length_rating_correlation_query,
    "jump_the_shark": r.jump_the_shark_query,
    "season_length_impact": r.season_length_impact_query,
    "genre_weighted_votes": r.genre_weighted_votes_query,
    "null_key_audit": q.null_key_audit,
    "duplicate_key_audit": q.duplicate_key_audit,
    "foreign_key_orphans": q.foreign_key_audit,
    "constraint_violations": q.constraint_violations,
    "validation_summary": q.validation_summary_query,
    "warehouse_key_orphans": q.warehouse_key_orphans,
    "ratings_merge_upsert": f.ratings_merge_upsert,
    "cascade_title_redirects": f.cascade_title_redirects,
    "approx_feed_distinct_titles": f.approx_feed_distinct_titles_query,
    "approx_decade_participants": f.approx_decade_participants_query,
    "approx_collaboration_quantiles": f.approx_collaboration_quantiles_query,
    "rating_feed_latest_stream": s.rating_feed_latest_stream,
    "monthly_vote_growth": s.monthly_vote_growth,
    "series_profile": r.series_profile_query,
    "series_rating_estimate": r.series_rating_estimate_query,
    "season_rating_pivot": r.season_rating_pivot_query,
    "title_rating_history": f.title_rating_history,
    "load_title_dump": t.load_title_dump,
    "refresh_warehouse": u.refresh_warehouse,
    "published_warehouse_audit": j.published_warehouse_audit,
    "collaboration_communities": n.collaboration_communities,
    "partner_triangles": n.partner_triangles,
    "recurring_teams": n.recurring_teams_query,
    "likely_partners": n.likely_partners_query,
    "collaboration_cores": n.collaboration_cores,
    "career_survival": p.career_survival_query,
    "series_rating_phases": h.series_rating_phases,
    "participant_reach": e.participant_reach,
    "next_season_rating": o.next_season_rating,
    "dim_title_history": i.dim_title_history,
    "season_ratings_stream": s.season_ratings_stream,
    "ingest_raw_dumps": j.ingest_raw_dumps,
    "build_warehouse": j.build_warehouse,
    "publish_warehouse": j.publish_warehouse,
    "warehouse_row_counts": j.warehouse_row_counts,
    "export_collaboration_reports": j.export_collaboration_reports,
    "tsv_dump_roundtrip": j.tsv_dump_roundtrip,
}
