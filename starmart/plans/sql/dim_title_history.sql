WITH loaded AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY tconst ORDER BY file DESC, line_no DESC) AS rn
                 FROM load_title_dump WHERE reason IS NULL)
  WHERE rn = 1),
later AS (
  SELECT tconst, titleType, primaryTitle, originalTitle, isAdult, startYear, endYear, runtimeMinutes, genres
  FROM title_basics WHERE tconst NOT IN (SELECT tconst FROM loaded)
  UNION ALL
  SELECT tconst, titleType, primaryTitle, originalTitle, isAdult, startYear, endYear, runtimeMinutes, genres FROM loaded),
states AS (
  SELECT tconst, is_later, ROW(primaryTitle, originalTitle, startYear, endYear, runtimeMinutes, genres) AS state,
         primaryTitle, originalTitle, startYear, endYear, runtimeMinutes, genres
  FROM (SELECT *, false AS is_later FROM title_basics UNION ALL BY NAME SELECT *, true AS is_later FROM later)
  WHERE titleType = 'tvSeries' AND isAdult = 0 AND startYear >= 2000),
compared AS (
  SELECT s.*, o.tconst IS NOT NULL AS has_other, s.state IS NOT DISTINCT FROM o.state AS same
  FROM states s LEFT JOIN states o ON o.tconst = s.tconst AND o.is_later <> s.is_later)
SELECT tconst AS sk_title, CASE WHEN is_later AND has_other THEN 2 ELSE 1 END AS version,
       primaryTitle, originalTitle, startYear, endYear, runtimeMinutes, genres, is_later OR (has_other AND same) AS is_current
FROM compared
WHERE NOT (is_later AND has_other AND same)
