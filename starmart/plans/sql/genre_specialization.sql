WITH c AS (SELECT sk_person, max(primaryName) AS primaryName, count(DISTINCT genre_nm) AS num_genres,
                  count(*) AS participation_count
           FROM participations_with_genres GROUP BY sk_person)
SELECT sk_person, primaryName, num_genres, participation_count,
       CAST(participation_count AS DOUBLE) / num_genres AS intensity, avg(num_genres) OVER () AS mean_num_genres
FROM c
