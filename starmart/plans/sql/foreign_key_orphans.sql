SELECT 'title_akas.titleId' AS child_column, 'title_basics.tconst' AS parent_column, count(*) AS orphan_rows,
       count(DISTINCT x.titleId) AS orphan_values
FROM title_akas x WHERE x.titleId IS NOT NULL AND NOT EXISTS (SELECT 1 FROM title_basics y WHERE y.tconst = x.titleId)
UNION ALL
SELECT 'title_crew.tconst' AS child_column, 'title_basics.tconst' AS parent_column, count(*) AS orphan_rows,
       count(DISTINCT x.tconst) AS orphan_values
FROM title_crew x WHERE x.tconst IS NOT NULL AND NOT EXISTS (SELECT 1 FROM title_basics y WHERE y.tconst = x.tconst)
UNION ALL
SELECT 'title_episode.tconst' AS child_column, 'title_basics.tconst' AS parent_column, count(*) AS orphan_rows,
       count(DISTINCT x.tconst) AS orphan_values
FROM title_episode x WHERE x.tconst IS NOT NULL AND NOT EXISTS (SELECT 1 FROM title_basics y WHERE y.tconst = x.tconst)
UNION ALL
SELECT 'title_episode.parentTconst' AS child_column, 'title_basics.tconst' AS parent_column, count(*) AS orphan_rows,
       count(DISTINCT x.parentTconst) AS orphan_values
FROM title_episode x WHERE x.parentTconst IS NOT NULL AND NOT EXISTS (SELECT 1 FROM title_basics y WHERE y.tconst = x.parentTconst)
UNION ALL
SELECT 'title_principals.tconst' AS child_column, 'title_basics.tconst' AS parent_column, count(*) AS orphan_rows,
       count(DISTINCT x.tconst) AS orphan_values
FROM title_principals x WHERE x.tconst IS NOT NULL AND NOT EXISTS (SELECT 1 FROM title_basics y WHERE y.tconst = x.tconst)
UNION ALL
SELECT 'title_ratings.tconst' AS child_column, 'title_basics.tconst' AS parent_column, count(*) AS orphan_rows,
       count(DISTINCT x.tconst) AS orphan_values
FROM title_ratings x WHERE x.tconst IS NOT NULL AND NOT EXISTS (SELECT 1 FROM title_basics y WHERE y.tconst = x.tconst)
UNION ALL
SELECT 'title_principals.nconst' AS child_column, 'name_basics.nconst' AS parent_column, count(*) AS orphan_rows,
       count(DISTINCT x.nconst) AS orphan_values
FROM title_principals x WHERE x.nconst IS NOT NULL AND NOT EXISTS (SELECT 1 FROM name_basics y WHERE y.nconst = x.nconst)
