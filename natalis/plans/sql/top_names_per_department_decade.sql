-- Ten most given names per department and decade, ties kept.
WITH r AS (
  SELECT dpt, preusuel, nombre,
         CASE WHEN CAST(annais AS INTEGER) BETWEEN 1900 AND 2019 THEN 'années ' || CAST(CAST(annais AS INTEGER) // 10 * 10 AS VARCHAR)
              WHEN CAST(annais AS INTEGER) = 2020 THEN 'year 2020' END AS decade
  FROM dpt_births WHERE annais IS NOT NULL AND annais <> 'XXXX' AND dpt IS NOT NULL AND dpt <> 'XX'
), g AS (
  SELECT dpt, decade, preusuel, CAST(SUM(nombre) AS BIGINT) AS births FROM r
  WHERE preusuel IS NOT NULL AND preusuel <> '_PRENOMS_RARES' GROUP BY dpt, decade, preusuel
  HAVING SUM(nombre) IS NOT NULL
), ranked AS (
  SELECT dpt, decade, preusuel, births,
         CAST(DENSE_RANK() OVER (PARTITION BY dpt, decade ORDER BY births DESC NULLS FIRST) AS BIGINT) AS rnk FROM g
)
SELECT dpt, decade, preusuel, births, rnk FROM ranked WHERE rnk <= 10;
