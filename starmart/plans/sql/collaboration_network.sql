WITH g AS (SELECT genre FROM (SELECT genre, row_number() OVER (ORDER BY count(*) DESC, genre) AS rk
                              FROM collaborations_by_genre GROUP BY genre) WHERE rk <= 4),
r AS (SELECT e.*, row_number() OVER (PARTITION BY e.genre ORDER BY e.shared_titles_count DESC, e.person1_id,
                                     e.person2_id) AS rk
      FROM collaborations_by_genre e WHERE e.genre IN (SELECT genre FROM g)),
t AS (SELECT * FROM r WHERE rk <= 15)
SELECT genre, CAST(rk AS INTEGER) AS "rank", person1_id, person2_id,
       coalesce(person1_name, 'ID:' || person1_id) AS label1, coalesce(person2_name, 'ID:' || person2_id) AS label2,
       shared_titles_count,
       CAST(2 AS DOUBLE) + CAST(3 AS DOUBLE) * shared_titles_count / max(shared_titles_count) OVER (PARTITION BY genre)
         AS width
FROM t
