SELECT r.tconst AS sk_episode, p.nconst AS sk_person, d.sk_profession, t.sk_genre_group,
       r.averageRating AS average_rating, r.numVotes AS num_votes
FROM title_ratings r
JOIN dim_episode e ON e.sk_episode = r.tconst
JOIN title_principals p ON p.tconst = r.tconst
JOIN dim_profession d ON d.profession_nm = p.category
LEFT JOIN dim_title t ON t.sk_title = e.sk_title
