SELECT count(*) AS edges, count(DISTINCT genre) AS genres,
       (SELECT count(DISTINCT sk_person) FROM fact_participations) AS participants,
       CAST(coalesce(sum(shared_titles_count), 0) AS BIGINT) AS pair_instances
FROM collaborations_by_genre
