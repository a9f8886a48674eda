WITH c AS (SELECT category, count(*) AS role_count FROM fact_participations WHERE category IS NOT NULL GROUP BY category),
r AS (SELECT *, row_number() OVER (ORDER BY role_count DESC, category) AS rk FROM c)
SELECT CAST(rk AS INTEGER) AS "rank", category, role_count FROM r WHERE rk <= 10
