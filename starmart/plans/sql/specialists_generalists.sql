WITH u AS (SELECT 'specialist' AS person_group, * FROM genre_specialization WHERE num_genres <= 2
           UNION ALL
           SELECT 'generalist' AS person_group, * FROM genre_specialization WHERE num_genres > 10),
r AS (SELECT *, row_number() OVER (PARTITION BY person_group ORDER BY participation_count DESC, sk_person) AS rk FROM u)
SELECT person_group, CAST(rk AS INTEGER) AS "rank", sk_person, primaryName, num_genres, participation_count, intensity
FROM r WHERE rk <= 10
