SELECT a.titleType, a."rank", a.sk_person, a.primaryName, a.total_participations, k.sk_title, t.primaryTitle,
       t.startYear
FROM most_active_participants a
JOIN (SELECT DISTINCT sk_person, sk_title FROM bridge_kwn_titles) k ON k.sk_person = a.sk_person
JOIN dim_title t ON t.sk_title = k.sk_title
