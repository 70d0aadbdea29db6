-- Regional births per department and year with the share of the year.
WITH g AS (SELECT dpt, annais, CAST(SUM(nombre) AS BIGINT) AS births FROM dpt_births WHERE annais IS NOT NULL AND annais <> 'XXXX' AND dpt IS NOT NULL AND dpt <> 'XX' GROUP BY dpt, annais),
t AS (SELECT annais, CAST(SUM(births) AS BIGINT) AS year_births FROM g GROUP BY annais)
SELECT g.dpt, g.annais, g.births, t.year_births,
       CASE WHEN t.year_births <> 0 THEN ROUND(g.births / t.year_births, 6) END AS share
FROM g JOIN t USING (annais);
