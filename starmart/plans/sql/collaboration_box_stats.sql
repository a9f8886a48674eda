WITH g AS (SELECT genre FROM (SELECT genre, row_number() OVER (ORDER BY count(*) DESC, genre) AS rk
                              FROM collaborations_by_genre GROUP BY genre) WHERE rk <= 8),
v AS (SELECT genre, shared_titles_count AS v FROM collaborations_by_genre WHERE genre IN (SELECT genre FROM g)),
q AS (SELECT genre, count(*) AS pairs, CAST(quantile_cont(v, 0.25) AS DOUBLE) AS q1,
             CAST(quantile_cont(v, 0.5) AS DOUBLE) AS median, CAST(quantile_cont(v, 0.75) AS DOUBLE) AS q3
      FROM v GROUP BY genre),
w AS (SELECT q.*,
             (SELECT min(v.v) FROM v WHERE v.genre = q.genre AND v.v >= q.q1 - 1.5 * (q.q3 - q.q1)) AS lower_whisker,
             (SELECT max(v.v) FROM v WHERE v.genre = q.genre AND v.v <= q.q3 + 1.5 * (q.q3 - q.q1)) AS upper_whisker
      FROM q)
SELECT genre, pairs, q1, median, q3, lower_whisker, upper_whisker,
       (SELECT count(*) FROM v WHERE v.genre = w.genre AND (v.v < w.lower_whisker OR v.v > w.upper_whisker)) AS outliers
FROM w
