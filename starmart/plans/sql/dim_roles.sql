WITH c AS (
  SELECT p.tconst, p.ordering, p.nconst, p.category, p.job, f.titleType,
         CASE WHEN p.characters IS NULL THEN NULL
              WHEN regexp_full_match(p.characters, '\s*\[\s*(?:"(?:[^"\\]|\\.)*"\s*(?:,\s*"(?:[^"\\]|\\.)*"\s*)*)?\]\s*')
                   AND json_valid(p.characters)
                THEN from_json(p.characters, '["VARCHAR"]')
              ELSE [p.characters] END AS arr
  FROM title_principals p JOIN dim_filter f ON p.tconst = f.sk_title AND p.nconst = f.sk_person),
e AS (SELECT *, CASE WHEN arr IS NULL OR len(arr) = 0 THEN [NULL::VARCHAR] ELSE arr END AS arr2 FROM c),
x AS (SELECT tconst, ordering, nconst, category, job, titleType,
             unnest(arr2) AS characters, unnest(generate_series(1, len(arr2))) AS char_rank FROM e),
y AS (SELECT nconst || '_' || tconst || '_' || CAST(ordering AS VARCHAR) || '_' || CAST(char_rank AS VARCHAR) AS sk_role,
             nconst, tconst, titleType, category, job, characters, CAST(char_rank AS INTEGER) AS char_rank,
             row_number() OVER (PARTITION BY nconst || '_' || tconst || '_' || CAST(ordering AS VARCHAR) || '_' || CAST(char_rank AS VARCHAR)
                                ORDER BY category NULLS FIRST, job NULLS FIRST, characters NULLS FIRST) AS rn
      FROM x)
SELECT sk_role, nconst AS sk_person, tconst AS sk_title, titleType, category, job, characters, char_rank
FROM y WHERE rn = 1
