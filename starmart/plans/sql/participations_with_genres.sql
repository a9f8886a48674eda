SELECT DISTINCT f.sk_person, f.primaryName, f.sk_title, g.genre_nm
FROM fact_participations f
JOIN bridge_genres b ON b.sk_title = f.sk_title
JOIN dim_genres g ON g.sk_genre = b.sk_genre
