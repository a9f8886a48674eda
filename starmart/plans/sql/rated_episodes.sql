-- Episode credits with their parent series, its premiere year and the episode number.
SELECT f.*, e.sk_title, e.episode_num, t.startYear AS year
FROM fact_ratings f JOIN dim_episode e ON e.sk_episode = f.sk_episode
LEFT JOIN dim_title t ON t.sk_title = e.sk_title
