-- Per decade: mean, maximum, minimum and deviation of yearly births.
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
), a AS (SELECT decade, annee, SUM(nombre) AS v FROM clean GROUP BY decade, annee)
SELECT decade,
       CAST(ROUND(AVG(v)) AS BIGINT) AS avg_value,
       CAST(MAX(v) AS BIGINT) AS max_value,
       CAST(MIN(v) AS BIGINT) AS min_value,
       CAST(ROUND(STDDEV_SAMP(v)) AS BIGINT) AS stddev_value
FROM a GROUP BY decade ORDER BY decade NULLS LAST;
