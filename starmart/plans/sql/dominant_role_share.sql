WITH t AS (SELECT genre_nm, sum(role_count) AS total_roles FROM role_genre_distribution GROUP BY genre_nm),
d AS (SELECT genre_nm, category, role_count,
             row_number() OVER (PARTITION BY genre_nm ORDER BY role_count DESC, category) AS rn
      FROM role_genre_distribution),
s AS (SELECT d.genre_nm, d.category AS dominant_category, CAST(d.role_count AS DOUBLE) / t.total_roles * 100 AS share_pct,
             CAST(t.total_roles AS BIGINT) AS total_roles
      FROM d JOIN t ON t.genre_nm = d.genre_nm WHERE d.rn = 1),
r AS (SELECT *, row_number() OVER (ORDER BY share_pct DESC, genre_nm) AS rk FROM s)
SELECT CAST(rk AS INTEGER) AS "rank", genre_nm, dominant_category, share_pct, total_roles FROM r WHERE rk <= 10
