WITH best AS (SELECT tconst, max(numVotes) AS votes FROM title_ratings GROUP BY tconst),
own AS (SELECT t.tconst, max(t.averageRating) AS rating, b.votes FROM title_ratings t
        JOIN best b ON b.tconst = t.tconst AND b.votes = t.numVotes GROUP BY t.tconst, b.votes)
SELECT d.sk_title, d.primaryTitle, d.originalTitle, d.startYear, d.endYear, d.runtimeMinutes, d.sk_genre_group,
       (SELECT count(DISTINCT sk_person) FROM dim_filter f WHERE f.sk_title = d.sk_title) AS participants,
       (SELECT count(DISTINCT sk_season) FROM dim_episode e WHERE e.sk_title = d.sk_title) AS seasons,
       (SELECT count(*) FROM dim_episode e WHERE e.sk_title = d.sk_title) AS episodes,
       (SELECT count(*) FROM dim_episode e JOIN own o ON o.tconst = e.sk_episode WHERE e.sk_title = d.sk_title) AS rated_episodes,
       o.rating AS average_rating, o.votes AS num_votes,
       coalesce((SELECT sum(o2.votes) FROM dim_episode e JOIN own o2 ON o2.tconst = e.sk_episode
                 WHERE e.sk_title = d.sk_title), 0) AS episode_votes,
       (SELECT count(DISTINCT region) FROM title_akas a WHERE a.titleId = d.sk_title) AS regions
FROM dim_title d LEFT JOIN own o ON o.tconst = d.sk_title
WHERE d.sk_title IN (SELECT sk_title FROM dim_filter)
