WITH c AS (SELECT sk_title, sum(total_votes) AS total_votes, count(*) AS seasons FROM season_performance GROUP BY sk_title),
r AS (SELECT *, row_number() OVER (ORDER BY total_votes DESC, sk_title) AS rk FROM c)
SELECT CAST(r.rk AS INTEGER) AS "rank", r.sk_title, t.primaryTitle, CAST(r.total_votes AS BIGINT) AS total_votes, r.seasons
FROM r LEFT JOIN dim_title t ON t.sk_title = r.sk_title
WHERE r.rk <= 10
