-- Known-year regional rows rescaled from 1969 to national totals by largest remainder.
WITH t AS (SELECT annais, SUM(nombre) AS tgt FROM nat_births WHERE annais IS NOT NULL AND annais <> 'XXXX' GROUP BY annais),
r AS (SELECT d.*, t.tgt FROM dpt_births d LEFT JOIN t USING (annais) WHERE d.annais IS NOT NULL AND d.annais <> 'XXXX'),
s AS (SELECT annais, SUM(nombre) AS s FROM r WHERE nombre IS NOT NULL AND CAST(annais AS INTEGER) >= 1969 GROUP BY annais),
a AS (SELECT r.*, s.s,
             CAST(annais AS INTEGER) >= 1969 AND nombre IS NOT NULL AND tgt IS NOT NULL AND COALESCE(s.s, 0) > 0 AS active
      FROM r LEFT JOIN s USING (annais)),
b AS (SELECT *, CASE WHEN active THEN (CAST(nombre AS HUGEINT) * tgt) // s END AS base,
             CASE WHEN active THEN (CAST(nombre AS HUGEINT) * tgt) % s END AS rem FROM a),
c AS (SELECT *, tgt - SUM(base) OVER (PARTITION BY annais) AS short,
             ROW_NUMBER() OVER (PARTITION BY annais ORDER BY rem DESC, dpt, preusuel, sexe) AS k FROM b WHERE active)
SELECT sexe, preusuel, annais, dpt, nombre, CAST(base + CASE WHEN k <= short THEN 1 ELSE 0 END AS BIGINT) AS nombre_adjusted FROM c
UNION ALL
SELECT sexe, preusuel, annais, dpt, nombre, CAST(nombre AS BIGINT) FROM b WHERE NOT active;
