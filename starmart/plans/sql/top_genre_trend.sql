WITH r AS (SELECT g.genre_nm, t.year, p.sk_title, p.avg_rating
           FROM fact_series_performance p
           JOIN dim_genres g ON g.sk_genre = p.sk_genre
           JOIN dim_time t ON t.sk_time = p.sk_time),
top AS (SELECT genre_nm, row_number() OVER (ORDER BY count(DISTINCT sk_title) DESC, genre_nm) AS genre_rank
        FROM r GROUP BY genre_nm)
SELECT CAST(top.genre_rank AS INTEGER) AS genre_rank, r.genre_nm, r.year, CASE WHEN count(avg_rating) > 0 THEN CAST(sum(CAST(round(avg_rating * 10) AS BIGINT)) AS DOUBLE) / (CAST(count(avg_rating) AS DOUBLE) * 10) END AS mean_rating, count(*) AS seasons
FROM r JOIN top ON top.genre_nm = r.genre_nm
WHERE top.genre_rank <= 5
GROUP BY top.genre_rank, r.genre_nm, r.year
