-- Series in scope: non-adult TV series that started in 2000 or later.
SELECT * FROM title_basics WHERE titleType = 'tvSeries' AND isAdult = 0 AND startYear >= 2000
