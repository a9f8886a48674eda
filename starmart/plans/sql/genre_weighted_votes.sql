WITH j AS (SELECT b.sk_genre, b.sk_title, b.weight_factor_gen, r.numVotes
           FROM bridge_genres b JOIN title_ratings r ON r.tconst = b.sk_title)
SELECT g.genre_nm, j.sk_genre, sum(j.numVotes * j.weight_factor_gen) AS allocated_votes,
       count(DISTINCT j.sk_title) AS rated_series
FROM j JOIN dim_genres g ON g.sk_genre = j.sk_genre
GROUP BY g.genre_nm, j.sk_genre
