-- Every two different people credited on the same title.
WITH m AS (SELECT DISTINCT sk_title, sk_person FROM fact_participations)
SELECT a.sk_title, a.sk_person AS person1_id, b.sk_person AS person2_id
FROM m a JOIN m b ON a.sk_title = b.sk_title AND a.sk_person < b.sk_person
