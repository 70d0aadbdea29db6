-- Births of the suppressed year spread over each name's known years by largest remainders.
WITH pools AS (
  SELECT sexe, preusuel, SUM(nombre) FILTER (annais = 'XXXX') AS u, SUM(nombre) FILTER (annais <> 'XXXX') AS k
  FROM nat_births GROUP BY ALL
), shares AS (
  SELECT n.sexe, n.preusuel, n.annais, COALESCE(SUM(n.nombre), 0) AS births, COALESCE(ANY_VALUE(u), 0) AS u, COALESCE(ANY_VALUE(k), 0) AS k
  FROM nat_births n JOIN pools p ON n.sexe IS NOT DISTINCT FROM p.sexe AND n.preusuel IS NOT DISTINCT FROM p.preusuel
  GROUP BY n.sexe, n.preusuel, n.annais
), places AS (
  SELECT *, u * births // k AS floor_births,
         ROW_NUMBER() OVER (PARTITION BY sexe, preusuel ORDER BY u * births % k DESC, annais) AS place,
         u - SUM(u * births // k) OVER (PARTITION BY sexe, preusuel) AS left_over
  FROM shares WHERE annais <> 'XXXX' AND k > 0
), spread AS (
  SELECT sexe, preusuel, annais, births, floor_births + CASE WHEN place <= left_over THEN 1 ELSE 0 END AS extra FROM places
  UNION ALL
  SELECT sexe, preusuel, annais, births, 0 FROM shares WHERE annais IS NULL OR k = 0
)
SELECT sexe, preusuel, annais, CAST(births AS BIGINT) AS births, CAST(extra AS BIGINT) AS spread_births,
       CAST(births + extra AS BIGINT) AS total_births
FROM spread;
