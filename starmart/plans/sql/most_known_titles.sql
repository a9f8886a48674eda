WITH c AS (SELECT sk_person, count(*) AS known_title_count FROM bridge_kwn_titles GROUP BY sk_person),
r AS (SELECT *, row_number() OVER (ORDER BY known_title_count DESC, sk_person) AS rk FROM c)
SELECT CAST(r.rk AS INTEGER) AS "rank", r.sk_person, p.primaryName, r.known_title_count
FROM r LEFT JOIN dim_person p ON p.sk_person = r.sk_person
WHERE r.rk <= 20
