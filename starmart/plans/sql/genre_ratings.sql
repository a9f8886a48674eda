WITH r AS (SELECT f.*, g.genre_nm FROM fact_ratings f
           JOIN bridge_genres b ON b.sk_genre_group = f.sk_genre_group
           JOIN dim_genres g ON g.sk_genre = b.sk_genre),
v AS (SELECT genre_nm, sum(mv) AS cv
      FROM (SELECT genre_nm, sk_episode, max(num_votes) AS mv FROM r GROUP BY ALL) GROUP BY genre_nm)
SELECT r.genre_nm, CAST(sum(CAST(round(average_rating * 10) AS BIGINT)) AS DOUBLE) / (CAST(count(average_rating) AS DOUBLE) * 10) AS avg_rating, count(DISTINCT r.sk_episode) AS unique_episodes,
       CAST(v.cv AS BIGINT) AS corrected_votes
FROM r JOIN v ON v.genre_nm = r.genre_nm GROUP BY r.genre_nm, v.cv
