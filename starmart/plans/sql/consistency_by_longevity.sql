WITH c AS (SELECT sk_title, count(*) AS season_count FROM season_performance GROUP BY sk_title),
l AS (SELECT s.*, CASE WHEN c.season_count <= 1 THEN 'Mini' WHEN c.season_count <= 3 THEN 'Short'
                       WHEN c.season_count <= 6 THEN 'Medium' ELSE 'Long' END AS longevity
      FROM season_performance s JOIN c ON c.sk_title = s.sk_title)
SELECT longevity, count(DISTINCT sk_title) AS series, CASE WHEN count(stddev_rating) > 0 THEN CAST(sum(CAST(round(stddev_rating * 100) AS BIGINT)) AS DOUBLE) / (CAST(count(stddev_rating) AS DOUBLE) * 100) END AS avg_stddev, CASE WHEN count(avg_rating) > 0 THEN CAST(sum(CAST(round(avg_rating * 10) AS BIGINT)) AS DOUBLE) / (CAST(count(avg_rating) AS DOUBLE) * 10) END AS avg_rating
FROM l GROUP BY longevity
