SELECT f.category, g.genre_nm, count(*) AS role_count
FROM fact_participations f
JOIN bridge_genres b ON b.sk_title = f.sk_title
JOIN dim_genres g ON g.sk_genre = b.sk_genre
WHERE f.category IS NOT NULL
GROUP BY f.category, g.genre_nm
