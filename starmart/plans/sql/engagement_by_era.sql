WITH s AS (SELECT p.*, t.tv_era, t.period FROM season_performance p JOIN dim_time t ON t.sk_time = p.sk_time)
SELECT 'tv_era' AS grouping, tv_era AS label, CAST(sum(total_votes) AS BIGINT) AS total_votes, CASE WHEN count(avg_rating) > 0 THEN CAST(sum(CAST(round(avg_rating * 10) AS BIGINT)) AS DOUBLE) / (CAST(count(avg_rating) AS DOUBLE) * 10) END AS mean_rating,
       count(*) AS seasons, count(DISTINCT sk_title) AS series
FROM s GROUP BY tv_era
UNION ALL
SELECT 'period' AS grouping, period AS label, CAST(sum(total_votes) AS BIGINT) AS total_votes, CASE WHEN count(avg_rating) > 0 THEN CAST(sum(CAST(round(avg_rating * 10) AS BIGINT)) AS DOUBLE) / (CAST(count(avg_rating) AS DOUBLE) * 10) END AS mean_rating,
       count(*) AS seasons, count(DISTINCT sk_title) AS series
FROM s GROUP BY period
