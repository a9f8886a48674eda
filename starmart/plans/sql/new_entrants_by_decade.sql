SELECT CAST(floor(first_year / 10) * 10 AS INTEGER) AS entry_decade, count(*) AS new_entrants
FROM (SELECT sk_person, min(startYear) AS first_year FROM fact_dated GROUP BY sk_person)
GROUP BY 1
