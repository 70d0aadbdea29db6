-- Spellings of a name differing only in case, accents or padding.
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
), g AS (SELECT strip_accents(upper(trim(prenom))) AS name_key, prenom, SUM(nombre) AS b FROM clean WHERE prenom IS NOT NULL GROUP BY prenom)
SELECT name_key, list_sort(list(prenom)) AS variants, CAST(SUM(b) AS BIGINT) AS births FROM g GROUP BY name_key HAVING COUNT(*) >= 2;
