SELECT 'peak_decade' AS measure, peak_decade AS value, count(*) AS people FROM career_peak GROUP BY peak_decade
UNION ALL
SELECT 'career_span' AS measure, career_span_decades AS value, count(*) AS people FROM career_peak
GROUP BY career_span_decades
