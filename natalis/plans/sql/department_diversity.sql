-- Distinct names and births per department and decade.
WITH r AS (
  SELECT dpt, preusuel, nombre,
         CASE WHEN CAST(annais AS INTEGER) BETWEEN 1900 AND 2019 THEN 'années ' || CAST(CAST(annais AS INTEGER) // 10 * 10 AS VARCHAR)
              WHEN CAST(annais AS INTEGER) = 2020 THEN 'year 2020' END AS decade
  FROM dpt_births WHERE annais IS NOT NULL AND annais <> 'XXXX' AND dpt IS NOT NULL AND dpt <> 'XX')
SELECT dpt, decade, CAST(COUNT(DISTINCT preusuel) AS BIGINT) AS n_names, CAST(SUM(nombre) AS BIGINT) AS births
FROM r GROUP BY dpt, decade;
