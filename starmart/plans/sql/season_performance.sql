-- Season measures once per season, without their repetition per genre.
SELECT p.*, s.sk_season
FROM (SELECT DISTINCT sk_title, sk_season_id, sk_time, num_episodes, total_runtime_min, total_votes, avg_rating,
                      rating_max, rating_min, stddev_rating FROM fact_series_performance) p
JOIN dim_season s ON s.sk_season_id = p.sk_season_id
