WITH f AS (
  SELECT p.*, t.decade, g.genre_nm
  FROM fact_series_performance p JOIN dim_time t ON t.sk_time = p.sk_time JOIN dim_genres g ON g.sk_genre = p.sk_genre),
g AS (
  SELECT decade, genre_nm, count(DISTINCT sk_title) AS series, count(DISTINCT sk_season_id) AS seasons,
         CAST(sum(total_votes) AS BIGINT) AS total_votes,
         CASE WHEN count(avg_rating) > 0 THEN CAST(sum(CAST(round(avg_rating * 10) AS BIGINT)) AS DOUBLE) / (CAST(count(avg_rating) AS DOUBLE) * 10) END AS mean_rating
  FROM f GROUP BY decade, genre_nm),
s AS (SELECT DISTINCT decade, sk_title, sk_season_id, total_votes, avg_rating FROM f)
SELECT decade, genre_nm, CAST(row_number() OVER (PARTITION BY decade ORDER BY series DESC, genre_nm) AS INTEGER) AS genre_rank,
       series, seasons, total_votes, mean_rating
FROM g
UNION ALL
SELECT decade, NULL, NULL, count(DISTINCT sk_title), count(*), CAST(sum(total_votes) AS BIGINT),
       CASE WHEN count(avg_rating) > 0 THEN CAST(sum(CAST(round(avg_rating * 10) AS BIGINT)) AS DOUBLE) / (CAST(count(avg_rating) AS DOUBLE) * 10) END AS mean_rating
FROM s GROUP BY decade
