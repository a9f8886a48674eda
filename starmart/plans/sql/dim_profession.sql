SELECT profession_nm, 'prf_' || CAST(row_number() OVER (ORDER BY profession_nm) AS VARCHAR) AS sk_profession
FROM (SELECT DISTINCT unnest(string_split(primaryProfession, ',')) AS profession_nm
      FROM name_basics WHERE primaryProfession IS NOT NULL)
