-- Participations dated by the premiere year of their series, with its decade.
SELECT f.*, t.startYear, CAST(floor(t.startYear / 10) * 10 AS INTEGER) AS decade
FROM fact_participations f JOIN dim_title t ON t.sk_title = f.sk_title
WHERE t.startYear IS NOT NULL
