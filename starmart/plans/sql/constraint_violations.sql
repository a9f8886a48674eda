SELECT 'not_null:name_basics.nconst' AS rule, count(*) FILTER (WHERE nconst IS NULL) AS violations FROM name_basics
UNION ALL
SELECT 'not_null:name_basics.primaryName' AS rule, count(*) FILTER (WHERE primaryName IS NULL) AS violations FROM name_basics
UNION ALL
SELECT 'length:name_basics.nconst' AS rule, count(*) FILTER (WHERE length(nconst) > 12) AS violations FROM name_basics
UNION ALL
SELECT 'length:name_basics.primaryName' AS rule, count(*) FILTER (WHERE length(primaryName) > 255) AS violations FROM name_basics
UNION ALL
SELECT 'not_null:title_basics.tconst' AS rule, count(*) FILTER (WHERE tconst IS NULL) AS violations FROM title_basics
UNION ALL
SELECT 'not_null:title_basics.titleType' AS rule, count(*) FILTER (WHERE titleType IS NULL) AS violations FROM title_basics
UNION ALL
SELECT 'not_null:title_basics.primaryTitle' AS rule, count(*) FILTER (WHERE primaryTitle IS NULL) AS violations FROM title_basics
UNION ALL
SELECT 'not_null:title_basics.originalTitle' AS rule, count(*) FILTER (WHERE originalTitle IS NULL) AS violations FROM title_basics
UNION ALL
SELECT 'not_null:title_basics.isAdult' AS rule, count(*) FILTER (WHERE isAdult IS NULL) AS violations FROM title_basics
UNION ALL
SELECT 'length:title_basics.tconst' AS rule, count(*) FILTER (WHERE length(tconst) > 12) AS violations FROM title_basics
UNION ALL
SELECT 'length:title_basics.primaryTitle' AS rule, count(*) FILTER (WHERE length(primaryTitle) > 512) AS violations FROM title_basics
UNION ALL
SELECT 'length:title_basics.originalTitle' AS rule, count(*) FILTER (WHERE length(originalTitle) > 512) AS violations FROM title_basics
UNION ALL
SELECT 'check:title_basics.runtimeMinutes' AS rule, count(*) FILTER (WHERE NOT (runtimeMinutes > 0)) AS violations FROM title_basics
UNION ALL
SELECT 'not_null:title_akas.titleId' AS rule, count(*) FILTER (WHERE titleId IS NULL) AS violations FROM title_akas
UNION ALL
SELECT 'not_null:title_akas.ordering' AS rule, count(*) FILTER (WHERE ordering IS NULL) AS violations FROM title_akas
UNION ALL
SELECT 'not_null:title_akas.title' AS rule, count(*) FILTER (WHERE title IS NULL) AS violations FROM title_akas
UNION ALL
SELECT 'length:title_akas.titleId' AS rule, count(*) FILTER (WHERE length(titleId) > 12) AS violations FROM title_akas
UNION ALL
SELECT 'length:title_akas.title' AS rule, count(*) FILTER (WHERE length(title) > 512) AS violations FROM title_akas
UNION ALL
SELECT 'not_null:title_crew.tconst' AS rule, count(*) FILTER (WHERE tconst IS NULL) AS violations FROM title_crew
UNION ALL
SELECT 'length:title_crew.tconst' AS rule, count(*) FILTER (WHERE length(tconst) > 12) AS violations FROM title_crew
UNION ALL
SELECT 'not_null:title_episode.tconst' AS rule, count(*) FILTER (WHERE tconst IS NULL) AS violations FROM title_episode
UNION ALL
SELECT 'not_null:title_episode.parentTconst' AS rule, count(*) FILTER (WHERE parentTconst IS NULL) AS violations FROM title_episode
UNION ALL
SELECT 'length:title_episode.tconst' AS rule, count(*) FILTER (WHERE length(tconst) > 12) AS violations FROM title_episode
UNION ALL
SELECT 'length:title_episode.parentTconst' AS rule, count(*) FILTER (WHERE length(parentTconst) > 12) AS violations FROM title_episode
UNION ALL
SELECT 'check:title_episode.seasonNumber' AS rule, count(*) FILTER (WHERE NOT (seasonNumber > 0)) AS violations FROM title_episode
UNION ALL
SELECT 'check:title_episode.episodeNumber' AS rule, count(*) FILTER (WHERE NOT (episodeNumber > 0)) AS violations FROM title_episode
UNION ALL
SELECT 'not_null:title_principals.tconst' AS rule, count(*) FILTER (WHERE tconst IS NULL) AS violations FROM title_principals
UNION ALL
SELECT 'not_null:title_principals.ordering' AS rule, count(*) FILTER (WHERE ordering IS NULL) AS violations FROM title_principals
UNION ALL
SELECT 'not_null:title_principals.nconst' AS rule, count(*) FILTER (WHERE nconst IS NULL) AS violations FROM title_principals
UNION ALL
SELECT 'not_null:title_principals.category' AS rule, count(*) FILTER (WHERE category IS NULL) AS violations FROM title_principals
UNION ALL
SELECT 'length:title_principals.tconst' AS rule, count(*) FILTER (WHERE length(tconst) > 12) AS violations FROM title_principals
UNION ALL
SELECT 'length:title_principals.nconst' AS rule, count(*) FILTER (WHERE length(nconst) > 12) AS violations FROM title_principals
UNION ALL
SELECT 'length:title_principals.characters' AS rule, count(*) FILTER (WHERE length(characters) > 512) AS violations FROM title_principals
UNION ALL
SELECT 'not_null:title_ratings.tconst' AS rule, count(*) FILTER (WHERE tconst IS NULL) AS violations FROM title_ratings
UNION ALL
SELECT 'not_null:title_ratings.averageRating' AS rule, count(*) FILTER (WHERE averageRating IS NULL) AS violations FROM title_ratings
UNION ALL
SELECT 'not_null:title_ratings.numVotes' AS rule, count(*) FILTER (WHERE numVotes IS NULL) AS violations FROM title_ratings
UNION ALL
SELECT 'length:title_ratings.tconst' AS rule, count(*) FILTER (WHERE length(tconst) > 12) AS violations FROM title_ratings
UNION ALL
SELECT 'check:title_ratings.averageRating' AS rule, count(*) FILTER (WHERE NOT (averageRating BETWEEN 0 AND 10)) AS violations FROM title_ratings
UNION ALL
SELECT 'check:title_ratings.numVotes' AS rule, count(*) FILTER (WHERE NOT (numVotes >= 0)) AS violations FROM title_ratings
