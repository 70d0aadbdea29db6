-- Names ranked by births, then years given.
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
  SELECT prenom, CAST(SUM(nombre) AS BIGINT) AS births, CAST(COUNT(DISTINCT annee) AS BIGINT) AS n_years
  FROM clean WHERE prenom <> 'PRENOMS_RARES' GROUP BY prenom
)
SELECT CAST(DENSE_RANK() OVER (ORDER BY births DESC NULLS FIRST, n_years DESC NULLS FIRST) AS BIGINT) AS rnk, prenom, births, n_years FROM g;
