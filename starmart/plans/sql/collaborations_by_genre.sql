WITH e AS (SELECT a.genre_nm AS genre, a.sk_person AS person1_id, b.sk_person AS person2_id,
                  count(DISTINCT a.sk_title) AS shared_titles_count
           FROM participations_with_genres a
           JOIN participations_with_genres b
             ON a.genre_nm = b.genre_nm AND a.sk_title = b.sk_title AND a.sk_person < b.sk_person
           GROUP BY ALL),
n AS (SELECT sk_person, max(primaryName) AS nm FROM fact_participations GROUP BY sk_person)
SELECT e.genre, e.person1_id, e.person2_id, e.shared_titles_count, n1.nm AS person1_name, n2.nm AS person2_name
FROM e LEFT JOIN n n1 ON n1.sk_person = e.person1_id LEFT JOIN n n2 ON n2.sk_person = e.person2_id
