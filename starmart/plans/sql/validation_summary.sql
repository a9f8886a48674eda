SELECT *, null_key_values = 0 AND duplicate_key_rows = 0 AS passed FROM (
SELECT 'dim_person' AS table_name, CAST(coalesce(sum(c), 0) AS BIGINT) AS row_count, 5 AS column_count,
       CAST(coalesce(sum((CAST(sk_person IS NULL AS BIGINT)) * c), 0) AS BIGINT) AS null_key_values,
       CAST(coalesce(sum(c) FILTER (WHERE c > 1), 0) AS BIGINT) AS duplicate_key_rows
FROM (SELECT sk_person, count(*) AS c FROM dim_person GROUP BY ALL)
UNION ALL
SELECT 'dim_profession' AS table_name, CAST(coalesce(sum(c), 0) AS BIGINT) AS row_count, 2 AS column_count,
       CAST(coalesce(sum((CAST(sk_profession IS NULL AS BIGINT)) * c), 0) AS BIGINT) AS null_key_values,
       CAST(coalesce(sum(c) FILTER (WHERE c > 1), 0) AS BIGINT) AS duplicate_key_rows
FROM (SELECT sk_profession, count(*) AS c FROM dim_profession GROUP BY ALL)
UNION ALL
SELECT 'dim_genres' AS table_name, CAST(coalesce(sum(c), 0) AS BIGINT) AS row_count, 2 AS column_count,
       CAST(coalesce(sum((CAST(sk_genre IS NULL AS BIGINT)) * c), 0) AS BIGINT) AS null_key_values,
       CAST(coalesce(sum(c) FILTER (WHERE c > 1), 0) AS BIGINT) AS duplicate_key_rows
FROM (SELECT sk_genre, count(*) AS c FROM dim_genres GROUP BY ALL)
UNION ALL
SELECT 'dim_title' AS table_name, CAST(coalesce(sum(c), 0) AS BIGINT) AS row_count, 8 AS column_count,
       CAST(coalesce(sum((CAST(sk_title IS NULL AS BIGINT)) * c), 0) AS BIGINT) AS null_key_values,
       CAST(coalesce(sum(c) FILTER (WHERE c > 1), 0) AS BIGINT) AS duplicate_key_rows
FROM (SELECT sk_title, count(*) AS c FROM dim_title GROUP BY ALL)
UNION ALL
SELECT 'dim_roles' AS table_name, CAST(coalesce(sum(c), 0) AS BIGINT) AS row_count, 8 AS column_count,
       CAST(coalesce(sum((CAST(sk_role IS NULL AS BIGINT)) * c), 0) AS BIGINT) AS null_key_values,
       CAST(coalesce(sum(c) FILTER (WHERE c > 1), 0) AS BIGINT) AS duplicate_key_rows
FROM (SELECT sk_role, count(*) AS c FROM dim_roles GROUP BY ALL)
UNION ALL
SELECT 'bridge_profession_group' AS table_name, CAST(coalesce(sum(c), 0) AS BIGINT) AS row_count, 4 AS column_count,
       CAST(coalesce(sum((CAST(sk_person IS NULL AS BIGINT) + CAST(sk_profession IS NULL AS BIGINT)) * c), 0) AS BIGINT) AS null_key_values,
       CAST(coalesce(sum(c) FILTER (WHERE c > 1), 0) AS BIGINT) AS duplicate_key_rows
FROM (SELECT sk_person, sk_profession, count(*) AS c FROM bridge_profession_group GROUP BY ALL)
UNION ALL
SELECT 'bridge_genres' AS table_name, CAST(coalesce(sum(c), 0) AS BIGINT) AS row_count, 4 AS column_count,
       CAST(coalesce(sum((CAST(sk_title IS NULL AS BIGINT) + CAST(sk_genre IS NULL AS BIGINT)) * c), 0) AS BIGINT) AS null_key_values,
       CAST(coalesce(sum(c) FILTER (WHERE c > 1), 0) AS BIGINT) AS duplicate_key_rows
FROM (SELECT sk_title, sk_genre, count(*) AS c FROM bridge_genres GROUP BY ALL)
UNION ALL
SELECT 'bridge_kwn_titles' AS table_name, CAST(coalesce(sum(c), 0) AS BIGINT) AS row_count, 4 AS column_count,
       CAST(coalesce(sum((CAST(sk_title IS NULL AS BIGINT) + CAST(sk_person IS NULL AS BIGINT)) * c), 0) AS BIGINT) AS null_key_values,
       CAST(coalesce(sum(c) FILTER (WHERE c > 1), 0) AS BIGINT) AS duplicate_key_rows
FROM (SELECT sk_title, sk_person, count(*) AS c FROM bridge_kwn_titles GROUP BY ALL)
UNION ALL
SELECT 'fact_participations' AS table_name, CAST(coalesce(sum(c), 0) AS BIGINT) AS row_count, 14 AS column_count,
       CAST(coalesce(sum((CAST(sk_person IS NULL AS BIGINT) + CAST(sk_title IS NULL AS BIGINT) + CAST(sk_role IS NULL AS BIGINT)) * c), 0) AS BIGINT) AS null_key_values,
       CAST(coalesce(sum(c) FILTER (WHERE c > 1), 0) AS BIGINT) AS duplicate_key_rows
FROM (SELECT sk_person, sk_title, sk_role, count(*) AS c FROM fact_participations GROUP BY ALL)
)
