WITH r AS (SELECT f.* FROM fact_ratings f JOIN dim_profession d ON d.sk_profession = f.sk_profession
           WHERE d.profession_nm IN ('actor', 'actress')),
v AS (SELECT sk_person, sum(mv) AS total_votes
      FROM (SELECT sk_person, sk_episode, max(num_votes) AS mv FROM r GROUP BY ALL) GROUP BY sk_person),
a AS (SELECT r.sk_person, CAST(sum(CAST(round(average_rating * 10) AS BIGINT)) AS DOUBLE) / (CAST(count(average_rating) AS DOUBLE) * 10) AS avg_rating, count(DISTINCT r.sk_episode) AS episodes,
             CAST(v.total_votes AS BIGINT) AS total_votes
      FROM r JOIN v ON v.sk_person = r.sk_person GROUP BY r.sk_person, v.total_votes),
k AS (SELECT *, row_number() OVER (ORDER BY avg_rating DESC, total_votes DESC, sk_person) AS rk
      FROM a WHERE total_votes >= 100000)
SELECT CAST(k.rk AS INTEGER) AS "rank", k.sk_person, p.primaryName, k.avg_rating, k.total_votes, k.episodes
FROM k LEFT JOIN dim_person p ON p.sk_person = k.sk_person
WHERE k.rk <= 10
