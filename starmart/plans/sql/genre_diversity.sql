WITH r AS (SELECT f.sk_person, b.sk_genre FROM fact_participations f JOIN bridge_genres b ON b.sk_title = f.sk_title),
c AS (SELECT sk_person, count(DISTINCT sk_genre) AS distinct_genres_count, count(*) AS participation_count
      FROM r GROUP BY sk_person),
k AS (SELECT *, row_number() OVER (ORDER BY distinct_genres_count DESC, participation_count DESC, sk_person) AS rk FROM c)
SELECT CAST(k.rk AS INTEGER) AS "rank", k.sk_person, p.primaryName, k.distinct_genres_count, k.participation_count
FROM k LEFT JOIN dim_person p ON p.sk_person = k.sk_person
WHERE k.rk <= 20
