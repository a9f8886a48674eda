SELECT genre_nm, 'gen_' || CAST(row_number() OVER (ORDER BY genre_nm) AS VARCHAR) AS sk_genre
FROM (SELECT DISTINCT unnest(string_split(genres, ',')) AS genre_nm FROM series WHERE genres IS NOT NULL)
