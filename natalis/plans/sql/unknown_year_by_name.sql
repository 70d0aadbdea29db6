-- Births of each name in the suppressed year and their share.
WITH g AS (
  SELECT preusuel, COUNT(*) FILTER (WHERE annais = 'XXXX') AS nu,
         CAST(SUM(nombre) FILTER (WHERE annais = 'XXXX') AS BIGINT) AS unknown_births,
         CAST(SUM(nombre) AS BIGINT) AS total_births
  FROM nat_births WHERE preusuel IS NOT NULL GROUP BY preusuel)
SELECT preusuel, unknown_births, total_births,
       CASE WHEN total_births <> 0 THEN ROUND(unknown_births / total_births, 4) END AS unknown_share
FROM g WHERE nu > 0;
