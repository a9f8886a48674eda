WITH people AS (SELECT sk_episode, sk_person, max(num_votes) AS votes FROM fact_ratings
                WHERE sk_person IN (SELECT sk_person FROM bridge_profession_group) GROUP BY sk_episode, sk_person),
shares AS (SELECT sk_person, votes / count(*) OVER (PARTITION BY sk_episode) AS votes FROM people)
SELECT d.profession_nm, d.sk_profession, sum(s.votes * b.weight_factor_prf) AS allocated_votes,
       count(DISTINCT s.sk_person) AS people
FROM shares s JOIN bridge_profession_group b ON b.sk_person = s.sk_person
JOIN dim_profession d ON d.sk_profession = b.sk_profession
GROUP BY d.profession_nm, d.sk_profession
