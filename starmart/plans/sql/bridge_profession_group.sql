WITH named AS (SELECT nconst, primaryProfession FROM name_basics WHERE primaryProfession IS NOT NULL),
grp AS (SELECT DISTINCT nconst, dense_rank() OVER (ORDER BY nconst) AS g FROM named),
tok AS (SELECT nconst, unnest(string_split(primaryProfession, ',')) AS profession_nm FROM named
        WHERE nconst IN (SELECT sk_person FROM dim_filter)),
b AS (SELECT t.nconst AS sk_person, d.sk_profession, 'p_grp_' || CAST(g.g AS VARCHAR) AS sk_profession_group
      FROM tok t JOIN dim_profession d ON d.profession_nm = t.profession_nm JOIN grp g ON g.nconst = t.nconst)
SELECT sk_person, sk_profession, sk_profession_group,
       CAST(1 AS DOUBLE) / count(*) OVER (PARTITION BY sk_person) AS weight_factor_prf
FROM b
