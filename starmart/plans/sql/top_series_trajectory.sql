SELECT m."rank" AS series_rank, m.sk_title, m.primaryTitle, s.sk_season, s.avg_rating, s.total_votes, s.num_episodes
FROM most_voted_series m JOIN season_performance s ON s.sk_title = m.sk_title
