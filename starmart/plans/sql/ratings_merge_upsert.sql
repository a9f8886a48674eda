WITH c AS (SELECT tconst, averageRating, numVotes,
                  row_number() OVER (PARTITION BY tconst ORDER BY numVotes DESC, averageRating DESC) AS rn
           FROM title_ratings),
f AS (SELECT tconst, averageRating, numVotes,
             row_number() OVER (PARTITION BY tconst ORDER BY dump_ts DESC, ingested_at DESC, numVotes DESC,
                                averageRating DESC) AS rn
      FROM rating_feed)
SELECT coalesce(f.tconst, c.tconst) AS tconst,
       CASE WHEN f.tconst IS NOT NULL THEN f.averageRating ELSE c.averageRating END AS averageRating,
       CASE WHEN f.tconst IS NOT NULL THEN f.numVotes ELSE c.numVotes END AS numVotes,
       CASE WHEN f.tconst IS NOT NULL THEN 'feed' ELSE 'current' END AS source
FROM (SELECT * FROM c WHERE rn = 1) c FULL OUTER JOIN (SELECT * FROM f WHERE rn = 1) f ON f.tconst = c.tconst
