WITH g AS (SELECT genre, count(*) AS pair_count, avg(shared_titles_count) AS mean_strength
           FROM collaborations_by_genre GROUP BY genre),
r AS (SELECT *, row_number() OVER (ORDER BY pair_count DESC, genre) AS rk FROM g)
SELECT CAST(rk AS INTEGER) AS "rank", genre, pair_count, mean_strength FROM r WHERE rk <= 10
