WITH a AS (SELECT genre, count(*) AS n, CAST(sum(shared_titles_count) AS BIGINT) * 100 AS x,
                  quantile_cont(shared_titles_count, 0.5) AS med, max(shared_titles_count) AS mx
           FROM collaborations_by_genre GROUP BY genre)
SELECT genre, n AS pairs_count,
       CAST(CASE WHEN 2 * (x % n) > n THEN x // n + 1
                 WHEN 2 * (x % n) = n AND (x // n) % 2 = 1 THEN x // n + 1
                 ELSE x // n END AS DOUBLE) / CAST(100 AS DOUBLE) AS mean_shared,
       round_even(CAST(med AS DOUBLE) * 100, 0) / 100 AS median_shared, mx AS max_shared
FROM a
