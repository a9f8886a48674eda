WITH c AS (SELECT decade, count(DISTINCT sk_person) AS u, count(*) AS t FROM fact_dated GROUP BY decade)
SELECT decade, u AS unique_participants, t AS total_participations,
       CAST(CASE WHEN 2 * ((t * 100) % u) > u THEN (t * 100) // u + 1
                 WHEN 2 * ((t * 100) % u) = u AND ((t * 100) // u) % 2 = 1 THEN (t * 100) // u + 1
                 ELSE (t * 100) // u END AS DOUBLE) / CAST(100 AS DOUBLE) AS avg_participations_per_person
FROM c
