WITH k AS (SELECT * FROM season_performance WHERE avg_rating IS NOT NULL AND sk_season <= 20),
p AS (SELECT sk_season, count(*) AS seasons, CASE WHEN count(avg_rating) > 0 THEN CAST(sum(CAST(round(avg_rating * 10) AS BIGINT)) AS DOUBLE) / (CAST(count(avg_rating) AS DOUBLE) * 10) END AS mean_rating FROM k GROUP BY sk_season),
t AS (SELECT CASE WHEN count(*) >= 2 AND var_samp(sk_season) > 0
                  THEN covar_samp(sk_season, mean_rating) / var_samp(sk_season) END AS slope,
             avg(mean_rating) AS my, avg(sk_season) AS mx FROM p)
SELECT p.sk_season, p.seasons, p.mean_rating, t.slope AS trend_slope, t.my - t.slope * t.mx AS trend_intercept
FROM p, t
