SELECT n.nconst AS sk_person, n.primaryName, n.birthYear, n.deathYear, g.sk_profession_group
FROM name_basics n
JOIN (SELECT DISTINCT sk_person, sk_profession_group FROM bridge_profession_group) g ON n.nconst = g.sk_person
