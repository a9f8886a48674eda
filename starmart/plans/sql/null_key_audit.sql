SELECT 'name_basics' AS table_name, 'nconst' AS key_column, count(*) FILTER (WHERE nconst IS NULL) AS null_count FROM name_basics
UNION ALL
SELECT 'title_basics' AS table_name, 'tconst' AS key_column, count(*) FILTER (WHERE tconst IS NULL) AS null_count FROM title_basics
UNION ALL
SELECT 'title_akas' AS table_name, 'titleId' AS key_column, count(*) FILTER (WHERE titleId IS NULL) AS null_count FROM title_akas
UNION ALL
SELECT 'title_akas' AS table_name, 'ordering' AS key_column, count(*) FILTER (WHERE ordering IS NULL) AS null_count FROM title_akas
UNION ALL
SELECT 'title_crew' AS table_name, 'tconst' AS key_column, count(*) FILTER (WHERE tconst IS NULL) AS null_count FROM title_crew
UNION ALL
SELECT 'title_episode' AS table_name, 'tconst' AS key_column, count(*) FILTER (WHERE tconst IS NULL) AS null_count FROM title_episode
UNION ALL
SELECT 'title_principals' AS table_name, 'tconst' AS key_column, count(*) FILTER (WHERE tconst IS NULL) AS null_count FROM title_principals
UNION ALL
SELECT 'title_principals' AS table_name, 'ordering' AS key_column, count(*) FILTER (WHERE ordering IS NULL) AS null_count FROM title_principals
UNION ALL
SELECT 'title_ratings' AS table_name, 'tconst' AS key_column, count(*) FILTER (WHERE tconst IS NULL) AS null_count FROM title_ratings
