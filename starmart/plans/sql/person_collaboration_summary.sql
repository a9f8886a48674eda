WITH e AS (SELECT person1_id AS sk_person, person1_name AS person_name, shared_titles_count FROM collaborations_by_genre
           UNION ALL
           SELECT person2_id AS sk_person, person2_name AS person_name, shared_titles_count FROM collaborations_by_genre)
SELECT sk_person, max(person_name) AS person_name, CAST(sum(shared_titles_count) AS BIGINT) AS total_collab_strength,
       count(*) AS num_unique_pairs
FROM e GROUP BY sk_person
