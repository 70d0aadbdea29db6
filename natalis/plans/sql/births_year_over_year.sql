-- Yearly births with the change from the previous year.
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
), y AS (SELECT annee, CAST(SUM(nombre) AS BIGINT) AS births FROM clean WHERE annee IS NOT NULL GROUP BY annee)
SELECT y.annee, y.births, p.births AS prev_births, y.births - p.births AS change,
       CASE WHEN p.births <> 0 THEN ROUND(100.0 * (y.births - p.births) / p.births, 2) END AS change_pct
FROM y LEFT JOIN y p ON p.annee = y.annee - 1;
