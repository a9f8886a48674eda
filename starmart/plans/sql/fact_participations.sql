SELECT r.sk_person, p.primaryName, r.sk_title, t.titleType, t.primaryTitle, t.runtimeMinutes, t.sk_genre_group,
       r.sk_role, r.category, r.job, r.characters, p.sk_profession_group, k.sk_kwn_title_group,
       1 AS participation_count
FROM dim_roles r
JOIN dim_title t ON t.sk_title = r.sk_title
LEFT JOIN dim_person p ON p.sk_person = r.sk_person
LEFT JOIN (SELECT DISTINCT sk_person, sk_title, sk_kwn_title_group FROM bridge_kwn_titles) k
       ON k.sk_person = r.sk_person AND k.sk_title = r.sk_title
