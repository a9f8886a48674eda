WITH k AS (SELECT unnest(string_split(knownForTitles, ',')) AS sk_title, nconst AS sk_person
           FROM name_basics WHERE knownForTitles IS NOT NULL),
kept AS (SELECT * FROM k
         WHERE EXISTS (SELECT 1 FROM dim_filter f WHERE f.sk_title = k.sk_title AND f.sk_person = k.sk_person))
SELECT sk_title, sk_person, 'kwn_t_grp_' || CAST(dense_rank() OVER (ORDER BY sk_title) AS VARCHAR) AS sk_kwn_title_group,
       CAST(1 AS DOUBLE) / count(*) OVER (PARTITION BY sk_person) AS weighting_factor_grp
FROM kept
