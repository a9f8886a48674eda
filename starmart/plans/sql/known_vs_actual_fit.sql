WITH xy AS (SELECT k.sk_person, k.known_title_count AS y, count(*) AS x
            FROM most_known_titles k JOIN fact_participations f ON f.sk_person = k.sk_person
            GROUP BY k.sk_person, k.known_title_count),
s AS (SELECT count(*) AS n, sum(x) AS sx, sum(y) AS sy, sum(x * x) AS sxx, sum(y * y) AS syy, sum(x * y) AS sxy FROM xy),
d AS (SELECT n, sx, sy, CAST(n * sxy - sx * sy AS DOUBLE) AS num, CAST(n * sxx - sx * sx AS DOUBLE) AS dx,
             CAST(n * syy - sy * sy AS DOUBLE) AS dy FROM s)
SELECT CAST(n AS BIGINT) AS n,
       CASE WHEN n >= 2 AND dx > 0 AND dy > 0 THEN num / (sqrt(dx) * sqrt(dy)) END AS pearson_r,
       CASE WHEN n >= 2 AND dx > 0 THEN num / dx END AS slope,
       CASE WHEN n >= 2 AND dx > 0 THEN (CAST(sy AS DOUBLE) - num / dx * CAST(sx AS DOUBLE)) / CAST(n AS DOUBLE) END
         AS intercept
FROM d
