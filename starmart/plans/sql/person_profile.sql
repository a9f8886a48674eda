WITH f AS (SELECT f.sk_person, max(f.primaryName) AS primaryName, count(*) AS participations,
                  count(DISTINCT f.sk_title) AS titles, CAST(coalesce(sum(f.runtimeMinutes), 0) AS BIGINT) AS total_runtime_minutes,
                  min(t.startYear) AS first_year, max(t.startYear) AS last_year
           FROM fact_participations f JOIN dim_title t ON t.sk_title = f.sk_title GROUP BY f.sk_person),
g AS (SELECT sk_person, count(DISTINCT genre_nm) AS num_genres FROM participations_with_genres GROUP BY sk_person),
c AS (SELECT sk_person, sum(shared_titles_count) AS s
      FROM (SELECT person1_id AS sk_person, shared_titles_count FROM collaborations_by_genre
            UNION ALL SELECT person2_id AS sk_person, shared_titles_count FROM collaborations_by_genre)
      GROUP BY sk_person)
SELECT f.sk_person, f.primaryName, f.participations, f.titles, f.total_runtime_minutes,
       CAST(coalesce(g.num_genres, 0) AS BIGINT) AS num_genres, CAST(coalesce(c.s, 0) AS BIGINT) AS total_collab_strength,
       f.first_year, f.last_year
FROM f LEFT JOIN g ON g.sk_person = f.sk_person LEFT JOIN c ON c.sk_person = f.sk_person
