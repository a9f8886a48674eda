SELECT e.tconst AS sk_episode, e.parentTconst AS sk_title, e.seasonNumber AS sk_season, e.episodeNumber AS episode_num
FROM title_episode e
WHERE e.parentTconst IN (SELECT sk_title FROM dim_filter)
