WITH s AS (SELECT sk_title, count(DISTINCT sk_episode) AS x, CAST(sum(CAST(round(average_rating * 10) AS BIGINT)) AS DOUBLE) / (CAST(count(average_rating) AS DOUBLE) * 10) AS y FROM rated_episodes GROUP BY sk_title),
g AS (SELECT DISTINCT b.sk_title, d.genre_nm FROM bridge_genres b JOIN dim_genres d ON d.sk_genre = b.sk_genre),
sc AS (SELECT 'ALL' AS scope, x, y FROM s
       UNION ALL SELECT g.genre_nm AS scope, s.x, s.y FROM s JOIN g ON g.sk_title = s.sk_title)
SELECT scope, count(*) AS series,
       CASE WHEN count(*) >= 2 AND stddev_samp(x) > 0 AND stddev_samp(y) > 0
            THEN covar_samp(x, y) / (stddev_samp(x) * stddev_samp(y)) END AS pearson_r,
       CASE WHEN count(*) >= 2 AND var_samp(x) > 0 THEN covar_samp(x, y) / var_samp(x) END AS slope
FROM sc GROUP BY scope
