WITH r AS (SELECT f.year, f.sk_episode, f.num_votes, g.genre_nm FROM rated_episodes f
           JOIN bridge_genres b ON b.sk_genre_group = f.sk_genre_group
           JOIN dim_genres g ON g.sk_genre = b.sk_genre
           WHERE f.year IS NOT NULL),
v AS (SELECT year, genre_nm, sum(mv) AS votes
      FROM (SELECT year, genre_nm, sk_episode, max(num_votes) AS mv FROM r GROUP BY ALL) GROUP BY year, genre_nm)
SELECT year, genre_nm, CAST(votes AS BIGINT) AS votes,
       CASE WHEN sum(votes) OVER (PARTITION BY year) <> 0
            THEN CAST(votes AS DOUBLE) / sum(votes) OVER (PARTITION BY year) * 100 END AS share_pct
FROM v
