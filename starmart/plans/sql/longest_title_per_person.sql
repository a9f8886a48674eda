WITH t AS (SELECT DISTINCT sk_person, sk_title, primaryTitle, runtimeMinutes FROM fact_participations
           WHERE sk_person IN (SELECT sk_person FROM top_runtime_people)),
b AS (SELECT *, row_number() OVER (PARTITION BY sk_person ORDER BY runtimeMinutes DESC NULLS LAST, sk_title) AS rn FROM t)
SELECT p.sk_person, p.primaryName, p.total_runtime_minutes, p.participation_count, b.sk_title, b.primaryTitle,
       b.runtimeMinutes
FROM top_runtime_people p JOIN b ON b.sk_person = p.sk_person AND b.rn = 1
