-- Share of each year's births per name.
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
), g AS (SELECT annee, prenom, CAST(SUM(nombre) AS BIGINT) AS births FROM clean GROUP BY annee, prenom),
t AS (SELECT annee, CAST(SUM(births) AS BIGINT) AS year_births FROM g GROUP BY annee)
SELECT g.annee, g.prenom, g.births, t.year_births,
       CASE WHEN t.year_births <> 0 THEN ROUND(g.births / t.year_births, 6) END AS share
FROM g JOIN t ON g.annee IS NOT DISTINCT FROM t.annee;
