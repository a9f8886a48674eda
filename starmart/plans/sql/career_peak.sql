WITH d AS (SELECT sk_person, decade, count(*) AS n FROM fact_dated GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY sk_person ORDER BY n DESC, decade) AS rn,
             min(decade) OVER (PARTITION BY sk_person) AS fd, max(decade) OVER (PARTITION BY sk_person) AS ld
      FROM d)
SELECT r.sk_person, p.primaryName, CAST(r.decade AS INTEGER) AS peak_decade, r.n AS peak_participations,
       CAST(r.fd AS INTEGER) AS first_decade, CAST(r.ld AS INTEGER) AS last_decade,
       CAST(r.ld - r.fd AS INTEGER) AS career_span_decades
FROM r LEFT JOIN dim_person p ON p.sk_person = r.sk_person
WHERE r.rn = 1
