WITH c AS (SELECT sk_person, CAST(coalesce(sum(runtimeMinutes), 0) AS BIGINT) AS total_runtime_minutes,
                  count(*) AS participation_count
           FROM fact_participations GROUP BY sk_person),
r AS (SELECT *, row_number() OVER (ORDER BY total_runtime_minutes DESC, participation_count DESC, sk_person) AS rk FROM c)
SELECT CAST(r.rk AS INTEGER) AS "rank", r.sk_person, p.primaryName, r.total_runtime_minutes, r.participation_count
FROM r LEFT JOIN dim_person p ON p.sk_person = r.sk_person
WHERE r.rk <= 20
