SELECT tconst, averageRating, numVotes, timezone('UTC', dump_ts) AS dump_ts, observations
FROM (SELECT *, row_number() OVER (PARTITION BY tconst ORDER BY dump_ts DESC, ingested_at DESC, numVotes DESC,
                                   averageRating DESC) AS rn,
             count(*) OVER (PARTITION BY tconst) AS observations
      FROM rating_feed)
WHERE rn = 1
