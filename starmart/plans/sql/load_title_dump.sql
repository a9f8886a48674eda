WITH p AS (SELECT file, line_no, string_split(line, chr(9)) AS f FROM title_dump_lines WHERE line_no > 1),
n AS (SELECT *, list_transform(f, lambda x: CASE WHEN x <> '\N' THEN x END) AS v FROM p),
t AS (SELECT *, list_transform([v[5], v[6], v[7], v[8]],
             lambda x: CASE WHEN regexp_full_match(x, '-?[0-9]+') THEN TRY_CAST(x AS INTEGER) END) AS i FROM n),
r AS (SELECT *, CASE WHEN len(f) <> 9 THEN 'fields'
                     WHEN v[1] IS NULL OR v[2] IS NULL OR v[3] IS NULL OR v[4] IS NULL OR v[5] IS NULL THEN 'required'
                     WHEN i[1] IS NULL OR (v[6] IS NOT NULL AND i[2] IS NULL) OR (v[7] IS NOT NULL AND i[3] IS NULL)
                          OR (v[8] IS NOT NULL AND i[4] IS NULL) THEN 'type'
                     WHEN i[1] NOT IN (0, 1) OR i[4] <= 0 THEN 'check' END AS reason FROM t)
SELECT file, line_no, reason, CASE WHEN reason IS NULL THEN v[1] END AS tconst, CASE WHEN reason IS NULL THEN v[2] END AS titleType,
       CASE WHEN reason IS NULL THEN v[3] END AS primaryTitle, CASE WHEN reason IS NULL THEN v[4] END AS originalTitle,
       CASE WHEN reason IS NULL THEN i[1] END AS isAdult, CASE WHEN reason IS NULL THEN i[2] END AS startYear,
       CASE WHEN reason IS NULL THEN i[3] END AS endYear, CASE WHEN reason IS NULL THEN i[4] END AS runtimeMinutes,
       CASE WHEN reason IS NULL THEN v[9] END AS genres
FROM r
