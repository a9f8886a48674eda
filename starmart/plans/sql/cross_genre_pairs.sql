SELECT person1_id, person2_id, count(*) AS total_collabs, count(DISTINCT genre) AS num_genres,
       max(person1_name) AS person1_name, max(person2_name) AS person2_name
FROM collaborations_by_genre GROUP BY person1_id, person2_id HAVING count(DISTINCT genre) >= 2
