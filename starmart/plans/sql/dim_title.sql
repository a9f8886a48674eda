SELECT s.tconst AS sk_title, s.titleType, s.primaryTitle, s.originalTitle, s.startYear, s.endYear, s.runtimeMinutes,
       g.sk_genre_group
FROM series s
LEFT JOIN (SELECT DISTINCT sk_title, sk_genre_group FROM bridge_genres) g ON s.tconst = g.sk_title
