-- Share of births per category within each decade.
WITH clean AS (
  SELECT replace(replace(sexe, '1', 'garçon'), '2', 'fille') AS sexe,
         replace(preusuel, '_PRENOMS_RARES', 'PRENOMS_RARES') AS prenom,
         CAST(NULLIF(annais, 'XXXX') AS INTEGER) AS annee,
         nombre,
         CASE WHEN CAST(NULLIF(annais, 'XXXX') AS INTEGER) BETWEEN 1900 AND 2019
                THEN 'années ' || CAST(CAST(NULLIF(annais, 'XXXX') AS INTEGER) // 10 * 10 AS VARCHAR)
              WHEN CAST(NULLIF(annais, 'XXXX') AS INTEGER) = 2020 THEN 'year 2020' END AS decade
  FROM nat_births
  WHERE annais IS DISTINCT FROM 'XXXX'
), lk AS (
  SELECT strip_accents(upper(trim(name))) AS name_key, lower(trim(category)) AS category FROM name_sheet
  WHERE name IS NOT NULL AND category IS NOT NULL AND strip_accents(upper(trim(name))) <> ''
), lookup AS (
  SELECT name_key, CASE WHEN MIN(category) = MAX(category) THEN MIN(category) ELSE 'multiple' END AS category,
         CAST(COUNT(*) AS BIGINT) AS n_rows FROM lk GROUP BY name_key
), classified AS (
  SELECT c.*, COALESCE(l.category, 'unclassified') AS category
  FROM clean c LEFT JOIN lookup l ON l.name_key = strip_accents(upper(trim(c.prenom)))
), g AS (SELECT decade, category, CAST(SUM(nombre) AS BIGINT) AS births FROM classified GROUP BY decade, category),
t AS (SELECT decade, SUM(births) AS tb FROM g GROUP BY decade)
SELECT g.decade, g.category, g.births, CASE WHEN t.tb <> 0 THEN ROUND(g.births / t.tb, 6) END AS share
FROM g JOIN t ON g.decade IS NOT DISTINCT FROM t.decade;
