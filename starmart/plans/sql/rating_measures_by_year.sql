WITH d AS (SELECT * FROM rated_episodes WHERE year IS NOT NULL),
v AS (SELECT year, sum(mv) AS corrected_votes
      FROM (SELECT year, sk_episode, max(num_votes) AS mv FROM d GROUP BY ALL) GROUP BY year)
SELECT d.year, CAST(sum(CAST(round(average_rating * 10) AS BIGINT)) AS DOUBLE) / (CAST(count(average_rating) AS DOUBLE) * 10) AS avg_rating,
       CAST(v.corrected_votes AS BIGINT) AS corrected_votes, count(DISTINCT d.sk_episode) AS unique_episodes,
       count(*) AS fact_rows
FROM d JOIN v ON v.year = d.year GROUP BY d.year, v.corrected_votes
