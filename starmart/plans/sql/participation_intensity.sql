WITH c AS (SELECT sk_person, max(primaryName) AS primaryName, count(DISTINCT sk_title) AS total_titles,
                  count(DISTINCT genre_nm) AS unique_genres
           FROM participations_with_genres GROUP BY sk_person),
d AS (SELECT *, CAST(total_titles AS DOUBLE) / unique_genres AS avg_titles_per_genre FROM c),
a AS (SELECT 'by_titles' AS ranking, row_number() OVER (ORDER BY total_titles DESC, sk_person) AS rk, * FROM d),
b AS (SELECT 'by_ratio' AS ranking, row_number() OVER (ORDER BY avg_titles_per_genre DESC, sk_person) AS rk, * FROM d)
SELECT ranking, CAST(rk AS INTEGER) AS "rank", sk_person, primaryName, total_titles, unique_genres, avg_titles_per_genre
FROM a WHERE rk <= 15
UNION ALL
SELECT ranking, CAST(rk AS INTEGER) AS "rank", sk_person, primaryName, total_titles, unique_genres, avg_titles_per_genre
FROM b WHERE rk <= 15
