SELECT t.year, t.decade, t.tv_era, CAST(sum(s.total_votes) AS BIGINT) AS total_votes, CASE WHEN count(avg_rating) > 0 THEN CAST(sum(CAST(round(avg_rating * 10) AS BIGINT)) AS DOUBLE) / (CAST(count(avg_rating) AS DOUBLE) * 10) END AS mean_rating,
       count(*) AS seasons, count(DISTINCT s.sk_title) AS series
FROM season_performance s JOIN dim_time t ON t.sk_time = s.sk_time
GROUP BY t.year, t.decade, t.tv_era
