SELECT count(*) AS people, avg(career_span_decades) AS mean_span,
       CAST(quantile_cont(career_span_decades, 0.5) AS DOUBLE) AS median_span,
       max(career_span_decades) AS max_span,
       (SELECT peak_decade FROM career_peak GROUP BY peak_decade ORDER BY count(*) DESC, peak_decade LIMIT 1)
         AS modal_peak_decade
FROM career_peak
