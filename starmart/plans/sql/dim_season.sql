SELECT DISTINCT sk_title || '_s' || CAST(sk_season AS VARCHAR) AS sk_season_id, sk_title, sk_season
FROM dim_episode WHERE sk_season IS NOT NULL
