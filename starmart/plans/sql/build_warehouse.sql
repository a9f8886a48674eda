SELECT 'dim_filter' AS table_name, count(*) AS row_count FROM dim_filter
UNION ALL
SELECT 'dim_episode' AS table_name, count(*) AS row_count FROM dim_episode
UNION ALL
SELECT 'dim_profession' AS table_name, count(*) AS row_count FROM dim_profession
UNION ALL
SELECT 'bridge_profession_group' AS table_name, count(*) AS row_count FROM bridge_profession_group
UNION ALL
SELECT 'dim_genres' AS table_name, count(*) AS row_count FROM dim_genres
UNION ALL
SELECT 'bridge_genres' AS table_name, count(*) AS row_count FROM bridge_genres
UNION ALL
SELECT 'dim_person' AS table_name, count(*) AS row_count FROM dim_person
UNION ALL
SELECT 'dim_roles' AS table_name, count(*) AS row_count FROM dim_roles
UNION ALL
SELECT 'dim_title' AS table_name, count(*) AS row_count FROM dim_title
UNION ALL
SELECT 'bridge_kwn_titles' AS table_name, count(*) AS row_count FROM bridge_kwn_titles
UNION ALL
SELECT 'fact_participations' AS table_name, count(*) AS row_count FROM fact_participations
UNION ALL
SELECT 'fact_ratings' AS table_name, count(*) AS row_count FROM fact_ratings
UNION ALL
SELECT 'dim_time' AS table_name, count(*) AS row_count FROM dim_time
UNION ALL
SELECT 'dim_season' AS table_name, count(*) AS row_count FROM dim_season
UNION ALL
SELECT 'fact_series_performance' AS table_name, count(*) AS row_count FROM fact_series_performance
