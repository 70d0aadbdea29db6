-- Among the 200 least-given names of 1950, those not given before.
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
), t AS (SELECT prenom, CAST(SUM(nombre) AS BIGINT) AS births FROM clean WHERE annee = 1950 GROUP BY prenom),
c AS (SELECT * FROM t ORDER BY births ASC NULLS LAST, prenom ASC NULLS LAST LIMIT 200)
SELECT prenom, births FROM c
WHERE prenom IS NOT NULL AND prenom NOT IN (SELECT prenom FROM clean WHERE annee < 1950);
