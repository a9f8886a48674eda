SELECT e.sk_season_id, count(*) AS rated_episodes, CAST(sum(f.numVotes) AS BIGINT) AS total_votes,
       sum(round(f.averageRating * 10)) / (count(f.averageRating) * 10) AS avg_rating, max(f.dump_ts) AS latest_dump
FROM (SELECT DISTINCT sk_episode, sk_title || '_s' || CAST(sk_season AS VARCHAR) AS sk_season_id
      FROM dim_episode WHERE sk_season IS NOT NULL) e
JOIN rating_feed_latest_stream f ON f.tconst = e.sk_episode
GROUP BY e.sk_season_id
