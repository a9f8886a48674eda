WITH d AS (SELECT DISTINCT * FROM title_redirects),
m AS (SELECT old_tconst, new_tconst
      FROM (SELECT *, row_number() OVER (PARTITION BY old_tconst ORDER BY changed_at DESC, new_tconst DESC NULLS LAST) AS rn
            FROM d)
      WHERE rn = 1)
SELECT coalesce(m.new_tconst, p.tconst) AS tconst, p.ordering, p.nconst, p.category, p.job, p.characters
FROM title_principals p LEFT JOIN m ON m.old_tconst = p.tconst
WHERE m.old_tconst IS NULL OR m.new_tconst IS NOT NULL
