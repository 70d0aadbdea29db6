-- Sheet names one character away from each name that the sheet lacks, by comparing all pairs.
WITH sheet AS (
  SELECT strip_accents(upper(trim(name))) AS k, MIN(lower(trim(category))) AS lo, MAX(lower(trim(category))) AS hi
  FROM name_sheet WHERE category IS NOT NULL AND strip_accents(upper(trim(name))) <> '' GROUP BY 1
), given AS (
  SELECT strip_accents(upper(trim(replace(preusuel, '_PRENOMS_RARES', 'PRENOMS_RARES')))) AS k, CAST(SUM(nombre) AS BIGINT) AS births
  FROM nat_births WHERE annais IS DISTINCT FROM 'XXXX' GROUP BY 1
)
SELECT g.k AS name_key, CASE WHEN MIN(lo) = MAX(lo) THEN MIN(lo) ELSE 'multiple' END AS category,
       list(s.k ORDER BY s.k) AS neighbours, ANY_VALUE(g.births) AS births
FROM given g JOIN sheet s ON abs(length(g.k) - length(s.k)) <= 1 AND levenshtein(g.k, s.k) = 1
WHERE s.lo = s.hi AND g.k NOT IN ('', 'PRENOMS_RARES') AND g.k NOT IN (SELECT k FROM sheet)
GROUP BY g.k;
