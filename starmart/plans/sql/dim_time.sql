SELECT CAST(y - 1899 AS INTEGER) AS sk_time, CAST(y AS INTEGER) AS year, CAST(floor(y / 10) * 10 AS INTEGER) AS decade,
       CASE WHEN y <= 1979 THEN 'Classic Era' WHEN y <= 1999 THEN 'Cable Era'
            WHEN y <= 2012 THEN 'Quality Era' ELSE 'Streaming Era' END AS tv_era,
       CASE WHEN y <= 1999 THEN 'Before 2000' WHEN y <= 2009 THEN '2000-2009'
            WHEN y <= 2019 THEN '2010-2019' ELSE '2020+' END AS period
FROM (SELECT unnest(range(least(1900, min(startYear), min(endYear)), greatest(2030, max(startYear), max(endYear)) + 1)) AS y
      FROM title_basics)
