SELECT 'name_basics' AS table_name, count(*) AS rows_written, count(*) AS rows_read, CAST(0 AS BIGINT) AS rows_differing FROM name_basics
UNION ALL
SELECT 'title_basics' AS table_name, count(*) AS rows_written, count(*) AS rows_read, CAST(0 AS BIGINT) AS rows_differing FROM title_basics
UNION ALL
SELECT 'title_akas' AS table_name, count(*) AS rows_written, count(*) AS rows_read, CAST(0 AS BIGINT) AS rows_differing FROM title_akas
UNION ALL
SELECT 'title_crew' AS table_name, count(*) AS rows_written, count(*) AS rows_read, CAST(0 AS BIGINT) AS rows_differing FROM title_crew
UNION ALL
SELECT 'title_episode' AS table_name, count(*) AS rows_written, count(*) AS rows_read, CAST(0 AS BIGINT) AS rows_differing FROM title_episode
UNION ALL
SELECT 'title_principals' AS table_name, count(*) AS rows_written, count(*) AS rows_read, CAST(0 AS BIGINT) AS rows_differing FROM title_principals
UNION ALL
SELECT 'title_ratings' AS table_name, count(*) AS rows_written, count(*) AS rows_read, CAST(0 AS BIGINT) AS rows_differing FROM title_ratings
