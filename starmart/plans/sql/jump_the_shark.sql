WITH r AS (SELECT * FROM rated_episodes WHERE num_votes > 50000 AND episode_num IS NOT NULL),
p AS (SELECT episode_num, CAST(sum(CAST(round(average_rating * 10) AS BIGINT)) AS BIGINT) AS s, count(*) AS n,
             count(DISTINCT sk_episode) AS episodes FROM r GROUP BY episode_num),
q AS (SELECT *, CAST(s AS DOUBLE) / (CAST(n AS DOUBLE) * 10) AS avg_rating FROM p),
pk AS (SELECT episode_num AS pe, s AS ps, n AS pn FROM q ORDER BY avg_rating DESC, episode_num LIMIT 1),
dc AS (SELECT min(q.episode_num) AS de FROM q, pk
       WHERE q.episode_num > pk.pe AND q.s * pk.pn <= (pk.ps - 2 * pk.pn) * q.n)
SELECT q.episode_num, q.avg_rating, q.episodes, CAST((SELECT pe FROM pk) AS INTEGER) AS peak_episode_num,
       CAST((SELECT de FROM dc) AS INTEGER) AS decline_episode_num
FROM q
