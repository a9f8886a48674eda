WITH o AS (SELECT * FROM rating_feed QUALIFY row_number() OVER (
             PARTITION BY tconst, dump_ts ORDER BY ingested_at DESC, numVotes DESC, averageRating DESC) = 1),
c AS (SELECT *, lag(averageRating) OVER (PARTITION BY tconst ORDER BY dump_ts) IS DISTINCT FROM averageRating AS starts FROM o),
v AS (SELECT *, sum(CAST(starts AS INTEGER)) OVER (PARTITION BY tconst ORDER BY dump_ts) AS version FROM c),
g AS (SELECT tconst, version, min(averageRating) AS averageRating, min(dump_ts) AS valid_from,
             arg_max(numVotes, dump_ts) AS numVotes, count(*) AS observations FROM v GROUP BY tconst, version)
SELECT tconst, version, averageRating, valid_from, lead(valid_from) OVER (PARTITION BY tconst ORDER BY version) AS valid_to,
       numVotes, observations
FROM g
