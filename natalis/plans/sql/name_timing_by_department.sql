-- Middle year of each name per department against the country's, on rebalanced regional births.
WITH t AS (SELECT annais, SUM(nombre) AS tgt FROM nat_births WHERE annais <> 'XXXX' GROUP BY annais),
r AS (SELECT d.*, tgt, SUM(nombre) OVER (PARTITION BY annais) AS s
      FROM dpt_births d LEFT JOIN t USING (annais) WHERE annais <> 'XXXX'),
b AS (SELECT *, CAST(annais AS INTEGER) >= 1969 AND nombre IS NOT NULL AND tgt IS NOT NULL AND s > 0 AS active FROM r),
k AS (SELECT *, CAST(nombre AS HUGEINT) * tgt // s AS base,
             ROW_NUMBER() OVER (PARTITION BY annais ORDER BY CAST(nombre AS HUGEINT) * tgt % s DESC, dpt, preusuel, sexe) AS place,
             tgt - SUM(CAST(nombre AS HUGEINT) * tgt // s) OVER (PARTITION BY annais) AS short
      FROM b WHERE active),
adjusted AS (
  SELECT dpt, preusuel, annais, base + CASE WHEN place <= short THEN 1 ELSE 0 END AS n FROM k
  UNION ALL SELECT dpt, preusuel, annais, COALESCE(nombre, 0) FROM b WHERE NOT active
), years AS (
  SELECT dpt, preusuel, CAST(annais AS INTEGER) AS y, SUM(n) AS n FROM adjusted WHERE preusuel <> '_PRENOMS_RARES' GROUP BY ALL
), local AS (
  SELECT *, 2 * SUM(n) OVER (PARTITION BY dpt, preusuel ORDER BY y) >= SUM(n) OVER (PARTITION BY dpt, preusuel) AS half FROM years
), country AS (
  SELECT preusuel, y, 2 * SUM(SUM(n)) OVER (PARTITION BY preusuel ORDER BY y) >= SUM(SUM(n)) OVER (PARTITION BY preusuel) AS half
  FROM years GROUP BY preusuel, y
), middle AS (SELECT preusuel, MIN(y) FILTER (half) AS country_mid_year FROM country GROUP BY preusuel)
SELECT dpt, preusuel, CAST(SUM(n) AS BIGINT) AS births, MIN(y) FILTER (half) AS mid_year, country_mid_year,
       MIN(y) FILTER (half) - country_mid_year AS lag
FROM local JOIN middle USING (preusuel) GROUP BY dpt, preusuel, country_mid_year HAVING SUM(n) > 0;
