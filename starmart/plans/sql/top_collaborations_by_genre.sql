WITH r AS (SELECT e.*, row_number() OVER (PARTITION BY e.genre ORDER BY e.shared_titles_count DESC, e.person1_id,
                                          e.person2_id) AS rk
           FROM collaborations_by_genre e WHERE e.genre IN (SELECT genre FROM genres_by_pair_count))
SELECT genre, CAST(rk AS INTEGER) AS "rank", person1_id, person2_id, shared_titles_count, person1_name, person2_name
FROM r WHERE rk <= 5
