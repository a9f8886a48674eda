SELECT 'name_basics' AS table_name, coalesce(CAST(nconst AS VARCHAR), '\N') AS key_value, count(*) AS occurrences FROM name_basics
GROUP BY nconst HAVING count(*) > 1
UNION ALL
SELECT 'title_basics' AS table_name, coalesce(CAST(tconst AS VARCHAR), '\N') AS key_value, count(*) AS occurrences FROM title_basics
GROUP BY tconst HAVING count(*) > 1
UNION ALL
SELECT 'title_akas' AS table_name, coalesce(CAST(titleId AS VARCHAR), '\N') || '|' || coalesce(CAST(ordering AS VARCHAR), '\N') AS key_value, count(*) AS occurrences FROM title_akas
GROUP BY titleId, ordering HAVING count(*) > 1
UNION ALL
SELECT 'title_crew' AS table_name, coalesce(CAST(tconst AS VARCHAR), '\N') AS key_value, count(*) AS occurrences FROM title_crew
GROUP BY tconst HAVING count(*) > 1
UNION ALL
SELECT 'title_episode' AS table_name, coalesce(CAST(tconst AS VARCHAR), '\N') AS key_value, count(*) AS occurrences FROM title_episode
GROUP BY tconst HAVING count(*) > 1
UNION ALL
SELECT 'title_principals' AS table_name, coalesce(CAST(tconst AS VARCHAR), '\N') || '|' || coalesce(CAST(ordering AS VARCHAR), '\N') AS key_value, count(*) AS occurrences FROM title_principals
GROUP BY tconst, ordering HAVING count(*) > 1
UNION ALL
SELECT 'title_ratings' AS table_name, coalesce(CAST(tconst AS VARCHAR), '\N') AS key_value, count(*) AS occurrences FROM title_ratings
GROUP BY tconst HAVING count(*) > 1
