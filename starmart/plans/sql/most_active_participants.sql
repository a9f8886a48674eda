WITH c AS (SELECT titleType, sk_person, count(*) AS total_participations FROM fact_participations GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY titleType ORDER BY total_participations DESC, sk_person) AS rk FROM c)
SELECT r.titleType, CAST(r.rk AS INTEGER) AS "rank", r.sk_person, p.primaryName, p.birthYear, p.deathYear,
       r.total_participations
FROM r LEFT JOIN dim_person p ON p.sk_person = r.sk_person
WHERE r.rk <= 10
