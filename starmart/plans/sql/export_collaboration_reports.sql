SELECT 'collaborations_by_genre' AS report_name, count(*) AS rows_written FROM collaborations_by_genre
UNION ALL
SELECT 'genre_collaboration_stats' AS report_name, count(DISTINCT genre) AS rows_written FROM collaborations_by_genre
UNION ALL
SELECT 'person_collaboration_summary' AS report_name, count(*) AS rows_written
FROM (SELECT person1_id AS p FROM collaborations_by_genre UNION SELECT person2_id AS p FROM collaborations_by_genre)
UNION ALL
SELECT 'cross_genre_pairs' AS report_name, count(*) AS rows_written
FROM (SELECT DISTINCT person1_id, person2_id FROM collaborations_by_genre)
