WITH g AS (SELECT sk_person, genre_nm, count(*) AS n FROM participations_with_genres GROUP BY ALL)
SELECT sk_person, count(*) AS num_genres, CAST(sum(n * n) AS DOUBLE) / CAST(sum(n) * sum(n) AS DOUBLE) AS hhi
FROM g GROUP BY sk_person
