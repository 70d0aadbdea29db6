-- National and regional totals per year and their gap, for years that both extracts have.
WITH births AS (
  SELECT annais, nombre AS national, NULL AS regional, 1 AS side FROM nat_births
  UNION ALL SELECT annais, NULL, nombre, 2 FROM dpt_births
), totals AS (
  SELECT annais, CAST(sum(national) AS BIGINT) AS total_nat, CAST(sum(regional) AS BIGINT) AS total_dpt
  FROM births WHERE annais IS NOT NULL GROUP BY annais HAVING min(side) < max(side)
), gaps AS (
  SELECT *, total_nat - total_dpt AS gap, 100 * (total_nat - total_dpt) // NULLIF(total_nat, 0) AS percent FROM totals
)
SELECT annais, total_nat, total_dpt, gap,
       CASE WHEN percent > 999 THEN ' ###%' WHEN percent < -999 THEN '-###%'
            ELSE lpad(CAST(percent AS VARCHAR), 4, ' ') || '%' END AS gap_pct_text
FROM gaps;
