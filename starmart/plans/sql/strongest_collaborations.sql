WITH c AS (SELECT person1_id, person2_id, count(*) AS shared_titles_count FROM title_pairs GROUP BY ALL),
r AS (SELECT *, row_number() OVER (ORDER BY shared_titles_count DESC, person1_id, person2_id) AS rk FROM c)
SELECT CAST(r.rk AS INTEGER) AS "rank", r.person1_id, r.person2_id, r.shared_titles_count,
       p1.primaryName AS person1_name, p2.primaryName AS person2_name
FROM r LEFT JOIN dim_person p1 ON p1.sk_person = r.person1_id LEFT JOIN dim_person p2 ON p2.sk_person = r.person2_id
WHERE r.rk <= 30
