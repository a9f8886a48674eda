WITH RECURSIVE m AS (SELECT DISTINCT sk_title, sk_person FROM fact_participations),
e AS (SELECT DISTINCT a.sk_person AS s, b.sk_person AS t FROM m a JOIN m b ON a.sk_title = b.sk_title),
reach(s, t) AS (SELECT s, t FROM e UNION SELECT r.s, e.t FROM reach r JOIN e ON e.s = r.t)
SELECT s AS sk_person, min(t) AS component_id, count(*) AS component_size FROM reach GROUP BY s
