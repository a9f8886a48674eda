WITH f AS (SELECT tconst, date_trunc('month', timezone('UTC', dump_ts)) AS month_start, dump_ts AS ts, numVotes,
                  averageRating FROM rating_feed),
g AS (SELECT tconst, month_start, min(averageRating) AS min_rating, max(averageRating) AS max_rating,
             count(*) AS observations FROM f GROUP BY tconst, month_start),
a AS (SELECT tconst, month_start, numVotes AS first_votes
      FROM (SELECT *, row_number() OVER (PARTITION BY tconst, month_start ORDER BY ts, numVotes) AS rn FROM f)
      WHERE rn = 1),
b AS (SELECT tconst, month_start, numVotes AS last_votes
      FROM (SELECT *, row_number() OVER (PARTITION BY tconst, month_start ORDER BY ts DESC, numVotes DESC) AS rn FROM f)
      WHERE rn = 1)
SELECT g.tconst, g.month_start, a.first_votes, b.last_votes, b.last_votes - a.first_votes AS votes_gained,
       g.min_rating, g.max_rating, g.observations
FROM g JOIN a ON a.tconst = g.tconst AND a.month_start = g.month_start
JOIN b ON b.tconst = g.tconst AND b.month_start = g.month_start
