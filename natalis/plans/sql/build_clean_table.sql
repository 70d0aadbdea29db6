-- The cleaned table, as written.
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
)
SELECT * FROM clean;
