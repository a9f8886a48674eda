SELECT DISTINCT p.tconst AS sk_title, s.titleType, s.isAdult, p.nconst AS sk_person
FROM title_principals p JOIN series s ON p.tconst = s.tconst
