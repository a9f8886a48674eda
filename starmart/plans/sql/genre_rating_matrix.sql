SELECT g.genre_nm, t.year, CASE WHEN count(avg_rating) > 0 THEN CAST(sum(CAST(round(avg_rating * 10) AS BIGINT)) AS DOUBLE) / (CAST(count(avg_rating) AS DOUBLE) * 10) END AS mean_rating, count(DISTINCT p.sk_title) AS series_count, count(*) AS seasons
FROM fact_series_performance p
JOIN dim_genres g ON g.sk_genre = p.sk_genre
JOIN dim_time t ON t.sk_time = p.sk_time
GROUP BY g.genre_nm, t.year
