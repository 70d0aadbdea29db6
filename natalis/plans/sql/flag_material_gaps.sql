-- Known years whose regional shortfall is material.
WITH a AS (SELECT annais, CAST(SUM(nombre) AS BIGINT) AS total_nat FROM nat_births WHERE annais IS NOT NULL GROUP BY annais),
b AS (SELECT annais, CAST(SUM(nombre) AS BIGINT) AS total_dpt FROM dpt_births WHERE annais IS NOT NULL GROUP BY annais),
g AS (SELECT annais, CASE WHEN total_nat <> 0 THEN (100 * (total_nat - total_dpt)) // total_nat END AS gap_pct
      FROM a JOIN b USING (annais) WHERE annais <> 'XXXX')
SELECT annais, CAST(gap_pct AS BIGINT) AS gap_pct, abs(gap_pct) >= 5 AS is_material FROM g;
