-- Births and share of births per department, decade and origin category.
WITH r AS (
  SELECT dpt, preusuel, nombre,
         CASE WHEN CAST(annais AS INTEGER) BETWEEN 1900 AND 2019 THEN 'années ' || CAST(CAST(annais AS INTEGER) // 10 * 10 AS VARCHAR)
              WHEN CAST(annais AS INTEGER) = 2020 THEN 'year 2020' END AS decade
  FROM dpt_births WHERE annais IS NOT NULL AND annais <> 'XXXX' AND dpt IS NOT NULL AND dpt <> 'XX'
), lk AS (
  SELECT strip_accents(upper(trim(name))) AS name_key, lower(trim(category)) AS category FROM name_sheet
  WHERE name IS NOT NULL AND category IS NOT NULL AND strip_accents(upper(trim(name))) <> ''
), lookup AS (
  SELECT name_key, CASE WHEN MIN(category) = MAX(category) THEN MIN(category) ELSE 'multiple' END AS category
  FROM lk GROUP BY name_key
), classified AS (
  SELECT r.*, COALESCE(l.category, 'unclassified') AS category
  FROM r LEFT JOIN lookup l ON l.name_key = strip_accents(upper(trim(r.preusuel)))
), g AS (SELECT dpt, decade, category, CAST(SUM(nombre) AS BIGINT) AS births FROM classified GROUP BY dpt, decade, category),
t AS (SELECT dpt, decade, SUM(births) AS tb FROM g GROUP BY dpt, decade)
SELECT g.dpt, g.decade, g.category, g.births, CASE WHEN t.tb <> 0 THEN ROUND(g.births / t.tb, 6) END AS share
FROM g JOIN t ON g.dpt IS NOT DISTINCT FROM t.dpt AND g.decade IS NOT DISTINCT FROM t.decade;
