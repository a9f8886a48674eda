WITH r AS (
  SELECT e.sk_title, e.sk_season, t.averageRating, t.numVotes, b.runtimeMinutes,
         CAST(round(t.averageRating * 10) AS BIGINT) AS tn
  FROM dim_episode e
  LEFT JOIN title_ratings t ON t.tconst = e.sk_episode
  LEFT JOIN title_basics b ON b.tconst = e.sk_episode
  WHERE e.sk_season IS NOT NULL),
a AS (
  SELECT sk_title, sk_season, count(*) AS num_episodes,
         CAST(coalesce(sum(runtimeMinutes), 0) AS BIGINT) AS total_runtime_min,
         CAST(coalesce(sum(numVotes), 0) AS BIGINT) AS total_votes,
         count(tn) AS n, CAST(sum(tn) AS BIGINT) AS s1, CAST(sum(tn * tn) AS BIGINT) AS s2,
         max(averageRating) AS mx, min(averageRating) AS mn
  FROM r GROUP BY sk_title, sk_season),
m AS (
  SELECT sk_title, sk_season, num_episodes, total_runtime_min, total_votes,
         CASE WHEN n > 0 THEN CAST(CASE WHEN 2 * (s1 % n) > n THEN s1 // n + 1
                                        WHEN 2 * (s1 % n) = n AND (s1 // n) % 2 = 1 THEN s1 // n + 1
                                        ELSE s1 // n END AS DOUBLE) / CAST(10 AS DOUBLE) END AS avg_rating,
         round_even(mx * 10, 0) / 10 AS rating_max,
         round_even(mn * 10, 0) / 10 AS rating_min,
         CASE WHEN n >= 2 THEN round_even(sqrt(CAST(n * s2 - s1 * s1 AS DOUBLE) / CAST(n * (n - 1) AS DOUBLE))
                                          * 10, 0) / 100 END AS stddev_rating
  FROM a)
SELECT m.sk_title, s.sk_season_id, tm.sk_time, g.sk_genre, m.num_episodes, m.total_runtime_min, m.total_votes,
       m.avg_rating, m.rating_max, m.rating_min, m.stddev_rating
FROM m
JOIN dim_season s ON s.sk_title = m.sk_title AND s.sk_season = m.sk_season
JOIN dim_title dt ON dt.sk_title = m.sk_title
JOIN dim_time tm ON tm.year = dt.startYear AND tm.year BETWEEN 1900 AND 2030
JOIN (SELECT DISTINCT sk_title, sk_genre FROM bridge_genres) g ON g.sk_title = m.sk_title
