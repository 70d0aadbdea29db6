-- Names given to both sexes with the girls' share.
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
), g AS (
  SELECT prenom,
         COUNT(*) FILTER (WHERE sexe = 'garçon') AS nb, COUNT(*) FILTER (WHERE sexe = 'fille') AS ng,
         CAST(SUM(nombre) FILTER (WHERE sexe = 'garçon') AS BIGINT) AS boys,
         CAST(SUM(nombre) FILTER (WHERE sexe = 'fille') AS BIGINT) AS girls
  FROM clean WHERE prenom IS NOT NULL GROUP BY prenom)
SELECT prenom, boys, girls, CASE WHEN boys + girls <> 0 THEN ROUND(girls / (boys + girls), 4) END AS girls_share
FROM g WHERE nb > 0 AND ng > 0;
