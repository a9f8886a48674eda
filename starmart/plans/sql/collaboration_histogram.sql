WITH v AS (SELECT shared_titles_count AS v FROM collaborations_by_genre),
s AS (SELECT min(v) AS lo, max(v) AS hi FROM v),
b AS (SELECT CAST(i AS INTEGER) AS bin, lo + (i - 1) * ((hi - lo) / 30) AS bin_start, lo + i * ((hi - lo) / 30) AS bin_end,
             lo, hi
      FROM s, range(1, 31) t(i) WHERE lo IS NOT NULL)
SELECT b.bin, CAST(b.bin_start AS DOUBLE) AS bin_start, CAST(b.bin_end AS DOUBLE) AS bin_end,
       (SELECT count(*) FROM v
        WHERE (b.lo <> b.hi AND ((v.v >= b.bin_start AND v.v < b.bin_end) OR (b.bin = 30 AND v.v = b.hi)))
           OR (b.lo = b.hi AND b.bin = 1)) AS pairs
FROM b
