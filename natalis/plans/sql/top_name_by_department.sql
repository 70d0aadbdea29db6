-- Most given name of each department, ties kept.
WITH g AS (SELECT dpt, preusuel, CAST(SUM(nombre) AS BIGINT) AS births FROM dpt_births
           WHERE annais IS NOT NULL AND annais <> 'XXXX' AND dpt IS NOT NULL AND dpt <> 'XX' AND preusuel IS NOT NULL AND preusuel <> '_PRENOMS_RARES' GROUP BY dpt, preusuel),
m AS (SELECT dpt, MAX(births) AS mb FROM g GROUP BY dpt)
SELECT g.dpt, g.preusuel, g.births FROM g JOIN m ON g.dpt = m.dpt AND g.births = m.mb;
