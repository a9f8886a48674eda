SELECT 'fact_participations.sk_person' AS child_column, 'dim_person.sk_person' AS parent_column, count(*) AS orphan_rows,
       count(DISTINCT x.sk_person) AS orphan_values
FROM fact_participations x WHERE x.sk_person IS NOT NULL AND NOT EXISTS (SELECT 1 FROM dim_person y WHERE y.sk_person = x.sk_person)
UNION ALL
SELECT 'fact_participations.sk_title' AS child_column, 'dim_title.sk_title' AS parent_column, count(*) AS orphan_rows,
       count(DISTINCT x.sk_title) AS orphan_values
FROM fact_participations x WHERE x.sk_title IS NOT NULL AND NOT EXISTS (SELECT 1 FROM dim_title y WHERE y.sk_title = x.sk_title)
UNION ALL
SELECT 'fact_participations.sk_role' AS child_column, 'dim_roles.sk_role' AS parent_column, count(*) AS orphan_rows,
       count(DISTINCT x.sk_role) AS orphan_values
FROM fact_participations x WHERE x.sk_role IS NOT NULL AND NOT EXISTS (SELECT 1 FROM dim_roles y WHERE y.sk_role = x.sk_role)
UNION ALL
SELECT 'fact_participations.sk_genre_group' AS child_column, 'bridge_genres.sk_genre_group' AS parent_column, count(*) AS orphan_rows,
       count(DISTINCT x.sk_genre_group) AS orphan_values
FROM fact_participations x WHERE x.sk_genre_group IS NOT NULL AND NOT EXISTS (SELECT 1 FROM bridge_genres y WHERE y.sk_genre_group = x.sk_genre_group)
UNION ALL
SELECT 'fact_participations.sk_profession_group' AS child_column, 'bridge_profession_group.sk_profession_group' AS parent_column, count(*) AS orphan_rows,
       count(DISTINCT x.sk_profession_group) AS orphan_values
FROM fact_participations x WHERE x.sk_profession_group IS NOT NULL AND NOT EXISTS (SELECT 1 FROM bridge_profession_group y WHERE y.sk_profession_group = x.sk_profession_group)
UNION ALL
SELECT 'fact_participations.sk_kwn_title_group' AS child_column, 'bridge_kwn_titles.sk_kwn_title_group' AS parent_column, count(*) AS orphan_rows,
       count(DISTINCT x.sk_kwn_title_group) AS orphan_values
FROM fact_participations x WHERE x.sk_kwn_title_group IS NOT NULL AND NOT EXISTS (SELECT 1 FROM bridge_kwn_titles y WHERE y.sk_kwn_title_group = x.sk_kwn_title_group)
UNION ALL
SELECT 'dim_roles.sk_person' AS child_column, 'dim_person.sk_person' AS parent_column, count(*) AS orphan_rows,
       count(DISTINCT x.sk_person) AS orphan_values
FROM dim_roles x WHERE x.sk_person IS NOT NULL AND NOT EXISTS (SELECT 1 FROM dim_person y WHERE y.sk_person = x.sk_person)
UNION ALL
SELECT 'dim_roles.sk_title' AS child_column, 'dim_title.sk_title' AS parent_column, count(*) AS orphan_rows,
       count(DISTINCT x.sk_title) AS orphan_values
FROM dim_roles x WHERE x.sk_title IS NOT NULL AND NOT EXISTS (SELECT 1 FROM dim_title y WHERE y.sk_title = x.sk_title)
UNION ALL
SELECT 'dim_person.sk_profession_group' AS child_column, 'bridge_profession_group.sk_profession_group' AS parent_column, count(*) AS orphan_rows,
       count(DISTINCT x.sk_profession_group) AS orphan_values
FROM dim_person x WHERE x.sk_profession_group IS NOT NULL AND NOT EXISTS (SELECT 1 FROM bridge_profession_group y WHERE y.sk_profession_group = x.sk_profession_group)
UNION ALL
SELECT 'dim_title.sk_genre_group' AS child_column, 'bridge_genres.sk_genre_group' AS parent_column, count(*) AS orphan_rows,
       count(DISTINCT x.sk_genre_group) AS orphan_values
FROM dim_title x WHERE x.sk_genre_group IS NOT NULL AND NOT EXISTS (SELECT 1 FROM bridge_genres y WHERE y.sk_genre_group = x.sk_genre_group)
UNION ALL
SELECT 'bridge_profession_group.sk_profession' AS child_column, 'dim_profession.sk_profession' AS parent_column, count(*) AS orphan_rows,
       count(DISTINCT x.sk_profession) AS orphan_values
FROM bridge_profession_group x WHERE x.sk_profession IS NOT NULL AND NOT EXISTS (SELECT 1 FROM dim_profession y WHERE y.sk_profession = x.sk_profession)
UNION ALL
SELECT 'bridge_genres.sk_genre' AS child_column, 'dim_genres.sk_genre' AS parent_column, count(*) AS orphan_rows,
       count(DISTINCT x.sk_genre) AS orphan_values
FROM bridge_genres x WHERE x.sk_genre IS NOT NULL AND NOT EXISTS (SELECT 1 FROM dim_genres y WHERE y.sk_genre = x.sk_genre)
UNION ALL
SELECT 'bridge_genres.sk_title' AS child_column, 'dim_title.sk_title' AS parent_column, count(*) AS orphan_rows,
       count(DISTINCT x.sk_title) AS orphan_values
FROM bridge_genres x WHERE x.sk_title IS NOT NULL AND NOT EXISTS (SELECT 1 FROM dim_title y WHERE y.sk_title = x.sk_title)
UNION ALL
SELECT 'bridge_kwn_titles.sk_title' AS child_column, 'dim_title.sk_title' AS parent_column, count(*) AS orphan_rows,
       count(DISTINCT x.sk_title) AS orphan_values
FROM bridge_kwn_titles x WHERE x.sk_title IS NOT NULL AND NOT EXISTS (SELECT 1 FROM dim_title y WHERE y.sk_title = x.sk_title)
UNION ALL
SELECT 'bridge_kwn_titles.sk_person' AS child_column, 'dim_person.sk_person' AS parent_column, count(*) AS orphan_rows,
       count(DISTINCT x.sk_person) AS orphan_values
FROM bridge_kwn_titles x WHERE x.sk_person IS NOT NULL AND NOT EXISTS (SELECT 1 FROM dim_person y WHERE y.sk_person = x.sk_person)
UNION ALL
SELECT 'dim_episode.sk_title' AS child_column, 'dim_title.sk_title' AS parent_column, count(*) AS orphan_rows,
       count(DISTINCT x.sk_title) AS orphan_values
FROM dim_episode x WHERE x.sk_title IS NOT NULL AND NOT EXISTS (SELECT 1 FROM dim_title y WHERE y.sk_title = x.sk_title)
UNION ALL
SELECT 'dim_season.sk_title' AS child_column, 'dim_title.sk_title' AS parent_column, count(*) AS orphan_rows,
       count(DISTINCT x.sk_title) AS orphan_values
FROM dim_season x WHERE x.sk_title IS NOT NULL AND NOT EXISTS (SELECT 1 FROM dim_title y WHERE y.sk_title = x.sk_title)
UNION ALL
SELECT 'fact_ratings.sk_episode' AS child_column, 'dim_episode.sk_episode' AS parent_column, count(*) AS orphan_rows,
       count(DISTINCT x.sk_episode) AS orphan_values
FROM fact_ratings x WHERE x.sk_episode IS NOT NULL AND NOT EXISTS (SELECT 1 FROM dim_episode y WHERE y.sk_episode = x.sk_episode)
UNION ALL
SELECT 'fact_ratings.sk_person' AS child_column, 'dim_person.sk_person' AS parent_column, count(*) AS orphan_rows,
       count(DISTINCT x.sk_person) AS orphan_values
FROM fact_ratings x WHERE x.sk_person IS NOT NULL AND NOT EXISTS (SELECT 1 FROM dim_person y WHERE y.sk_person = x.sk_person)
UNION ALL
SELECT 'fact_ratings.sk_profession' AS child_column, 'dim_profession.sk_profession' AS parent_column, count(*) AS orphan_rows,
       count(DISTINCT x.sk_profession) AS orphan_values
FROM fact_ratings x WHERE x.sk_profession IS NOT NULL AND NOT EXISTS (SELECT 1 FROM dim_profession y WHERE y.sk_profession = x.sk_profession)
UNION ALL
SELECT 'fact_ratings.sk_genre_group' AS child_column, 'bridge_genres.sk_genre_group' AS parent_column, count(*) AS orphan_rows,
       count(DISTINCT x.sk_genre_group) AS orphan_values
FROM fact_ratings x WHERE x.sk_genre_group IS NOT NULL AND NOT EXISTS (SELECT 1 FROM bridge_genres y WHERE y.sk_genre_group = x.sk_genre_group)
UNION ALL
SELECT 'fact_series_performance.sk_title' AS child_column, 'dim_title.sk_title' AS parent_column, count(*) AS orphan_rows,
       count(DISTINCT x.sk_title) AS orphan_values
FROM fact_series_performance x WHERE x.sk_title IS NOT NULL AND NOT EXISTS (SELECT 1 FROM dim_title y WHERE y.sk_title = x.sk_title)
UNION ALL
SELECT 'fact_series_performance.sk_season_id' AS child_column, 'dim_season.sk_season_id' AS parent_column, count(*) AS orphan_rows,
       count(DISTINCT x.sk_season_id) AS orphan_values
FROM fact_series_performance x WHERE x.sk_season_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM dim_season y WHERE y.sk_season_id = x.sk_season_id)
UNION ALL
SELECT 'fact_series_performance.sk_time' AS child_column, 'dim_time.sk_time' AS parent_column, count(*) AS orphan_rows,
       count(DISTINCT x.sk_time) AS orphan_values
FROM fact_series_performance x WHERE x.sk_time IS NOT NULL AND NOT EXISTS (SELECT 1 FROM dim_time y WHERE y.sk_time = x.sk_time)
UNION ALL
SELECT 'fact_series_performance.sk_genre' AS child_column, 'dim_genres.sk_genre' AS parent_column, count(*) AS orphan_rows,
       count(DISTINCT x.sk_genre) AS orphan_values
FROM fact_series_performance x WHERE x.sk_genre IS NOT NULL AND NOT EXISTS (SELECT 1 FROM dim_genres y WHERE y.sk_genre = x.sk_genre)
