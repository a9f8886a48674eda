SELECT 'name_basics' AS table_name, count(*) AS rows_read, count(*) FILTER (WHERE NOT (nconst IS NULL OR primaryName IS NULL)) AS rows_loaded,
       count(*) FILTER (WHERE nconst IS NULL OR primaryName IS NULL) AS rows_quarantined FROM name_basics
UNION ALL
SELECT 'title_basics' AS table_name, count(*) AS rows_read, count(*) FILTER (WHERE NOT (tconst IS NULL OR titleType IS NULL OR primaryTitle IS NULL OR originalTitle IS NULL OR isAdult IS NULL OR NOT coalesce(runtimeMinutes > 0, true))) AS rows_loaded,
       count(*) FILTER (WHERE tconst IS NULL OR titleType IS NULL OR primaryTitle IS NULL OR originalTitle IS NULL OR isAdult IS NULL OR NOT coalesce(runtimeMinutes > 0, true)) AS rows_quarantined FROM title_basics
UNION ALL
SELECT 'title_akas' AS table_name, count(*) AS rows_read, count(*) FILTER (WHERE NOT (titleId IS NULL OR ordering IS NULL OR title IS NULL)) AS rows_loaded,
       count(*) FILTER (WHERE titleId IS NULL OR ordering IS NULL OR title IS NULL) AS rows_quarantined FROM title_akas
UNION ALL
SELECT 'title_crew' AS table_name, count(*) AS rows_read, count(*) FILTER (WHERE NOT (tconst IS NULL)) AS rows_loaded,
       count(*) FILTER (WHERE tconst IS NULL) AS rows_quarantined FROM title_crew
UNION ALL
SELECT 'title_episode' AS table_name, count(*) AS rows_read, count(*) FILTER (WHERE NOT (tconst IS NULL OR parentTconst IS NULL OR NOT coalesce(seasonNumber > 0, true) OR NOT coalesce(episodeNumber > 0, true))) AS rows_loaded,
       count(*) FILTER (WHERE tconst IS NULL OR parentTconst IS NULL OR NOT coalesce(seasonNumber > 0, true) OR NOT coalesce(episodeNumber > 0, true)) AS rows_quarantined FROM title_episode
UNION ALL
SELECT 'title_principals' AS table_name, count(*) AS rows_read, count(*) FILTER (WHERE NOT (tconst IS NULL OR ordering IS NULL OR nconst IS NULL OR category IS NULL)) AS rows_loaded,
       count(*) FILTER (WHERE tconst IS NULL OR ordering IS NULL OR nconst IS NULL OR category IS NULL) AS rows_quarantined FROM title_principals
UNION ALL
SELECT 'title_ratings' AS table_name, count(*) AS rows_read, count(*) FILTER (WHERE NOT (tconst IS NULL OR averageRating IS NULL OR numVotes IS NULL OR NOT coalesce(averageRating BETWEEN 0 AND 10, true) OR NOT coalesce(numVotes >= 0, true))) AS rows_loaded,
       count(*) FILTER (WHERE tconst IS NULL OR averageRating IS NULL OR numVotes IS NULL OR NOT coalesce(averageRating BETWEEN 0 AND 10, true) OR NOT coalesce(numVotes >= 0, true)) AS rows_quarantined FROM title_ratings
UNION ALL
SELECT 'rating_feed' AS table_name, count(*) AS rows_read, count(*) FILTER (WHERE NOT (tconst IS NULL OR averageRating IS NULL OR numVotes IS NULL OR dump_ts IS NULL OR ingested_at IS NULL OR NOT coalesce(averageRating BETWEEN 0 AND 10, true) OR NOT coalesce(numVotes >= 0, true))) AS rows_loaded,
       count(*) FILTER (WHERE tconst IS NULL OR averageRating IS NULL OR numVotes IS NULL OR dump_ts IS NULL OR ingested_at IS NULL OR NOT coalesce(averageRating BETWEEN 0 AND 10, true) OR NOT coalesce(numVotes >= 0, true)) AS rows_quarantined FROM rating_feed
UNION ALL
SELECT 'title_redirects' AS table_name, count(*) AS rows_read, count(*) FILTER (WHERE NOT (old_tconst IS NULL OR changed_at IS NULL)) AS rows_loaded,
       count(*) FILTER (WHERE old_tconst IS NULL OR changed_at IS NULL) AS rows_quarantined FROM title_redirects
