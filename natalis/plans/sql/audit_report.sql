-- Extract checks, one row per figure.
WITH n AS (
  SELECT COUNT(*) AS nat_rows, SUM(nombre) AS nat_total,
         SUM(nombre) FILTER (WHERE annais <> 'XXXX') AS nat_known,
         SUM(nombre) FILTER (WHERE annais = 'XXXX') AS nat_unknown,
         COUNT(DISTINCT annais) AS nat_years FROM nat_births),
d AS (
  SELECT COUNT(*) AS dpt_rows, SUM(nombre) AS dpt_total,
         SUM(nombre) FILTER (WHERE annais <> 'XXXX') AS dpt_known,
         SUM(nombre) FILTER (WHERE annais = 'XXXX') AS dpt_unknown,
         COUNT(DISTINCT annais) AS dpt_years, COUNT(DISTINCT dpt) AS dpt_codes FROM dpt_births)
SELECT metric, CAST(value AS BIGINT) AS value FROM (
  SELECT 'nat_rows' AS metric, nat_rows AS value FROM n
  UNION ALL SELECT 'dpt_rows', dpt_rows FROM d
  UNION ALL SELECT 'nat_total', nat_total FROM n
  UNION ALL SELECT 'dpt_total', dpt_total FROM d
  UNION ALL SELECT 'total_gap', nat_total - dpt_total FROM n, d
  UNION ALL SELECT 'known_gap', nat_known - dpt_known FROM n, d
  UNION ALL SELECT 'unknown_gap', nat_unknown - dpt_unknown FROM n, d
  UNION ALL SELECT 'nat_unknown_births', nat_unknown FROM n
  UNION ALL SELECT 'nat_years', nat_years FROM n
  UNION ALL SELECT 'dpt_years', dpt_years FROM d
  UNION ALL SELECT 'dpt_codes', dpt_codes FROM d) t;
