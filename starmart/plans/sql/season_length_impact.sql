WITH l AS (SELECT *, CASE WHEN num_episodes BETWEEN 1 AND 5 THEN 'Very Short' WHEN num_episodes BETWEEN 6 AND 10 THEN 'Short'
                          WHEN num_episodes BETWEEN 11 AND 19 THEN 'Medium' WHEN num_episodes >= 20 THEN 'Long' END
                    AS length_group
           FROM season_performance)
SELECT length_group, count(*) AS seasons, CASE WHEN count(avg_rating) > 0 THEN CAST(sum(CAST(round(avg_rating * 10) AS BIGINT)) AS DOUBLE) / (CAST(count(avg_rating) AS DOUBLE) * 10) END AS avg_rating, CASE WHEN count(stddev_rating) > 0 THEN CAST(sum(CAST(round(stddev_rating * 100) AS BIGINT)) AS DOUBLE) / (CAST(count(stddev_rating) AS DOUBLE) * 100) END AS avg_stddev
FROM l WHERE length_group IS NOT NULL GROUP BY length_group
