WITH tagged AS (SELECT tconst, genres FROM series WHERE genres IS NOT NULL),
grp AS (SELECT DISTINCT tconst, dense_rank() OVER (ORDER BY tconst) AS g FROM tagged),
tok AS (SELECT tconst, unnest(string_split(genres, ',')) AS genre_nm FROM tagged
        WHERE tconst IN (SELECT sk_title FROM dim_filter)),
b AS (SELECT t.tconst AS sk_title, d.sk_genre, 'g_grp_' || CAST(g.g AS VARCHAR) AS sk_genre_group
      FROM tok t JOIN dim_genres d ON d.genre_nm = t.genre_nm JOIN grp g ON g.tconst = t.tconst)
SELECT sk_title, sk_genre, sk_genre_group,
       CAST(1 AS DOUBLE) / count(*) OVER (PARTITION BY sk_title) AS weight_factor_gen
FROM b
