SELECT sk_person, count(DISTINCT sk_title) AS titles, min(startYear) AS first_year, max(startYear) AS last_year,
       CAST(max(startYear) - min(startYear) + 1 AS INTEGER) AS active_years,
       CAST(count(DISTINCT sk_title) AS DOUBLE) / (max(startYear) - min(startYear) + 1) AS titles_per_year
FROM fact_dated GROUP BY sk_person
