SELECT startYear, count(DISTINCT sk_person) AS participants, count(DISTINCT sk_title) AS series,
       count(*) AS participations
FROM fact_dated GROUP BY startYear
