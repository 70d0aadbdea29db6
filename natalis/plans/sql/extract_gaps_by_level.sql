-- Gap between the extracts in total, per period, sex and name, ranked by size within each level.
WITH both_sides AS (
  SELECT annais, sexe, preusuel, COALESCE(nombre, 0) AS nat, 0 AS dpt FROM nat_births
  UNION ALL SELECT annais, sexe, preusuel, 0, COALESCE(nombre, 0) FROM dpt_births
), labelled AS (
  SELECT CASE WHEN annais = 'XXXX' THEN annais WHEN annais = '2020' THEN 'year 2020'
              WHEN annais BETWEEN '1900' AND '2019' THEN 'années ' || left(annais, 3) || '0' END AS period, * FROM both_sides
), levels AS (
  SELECT ['name', 'sex', '', 'period', '', '', '', 'total'][1 + GROUPING(period, sexe, preusuel)] AS level,
         period, sexe, preusuel, CAST(SUM(nat) AS BIGINT) AS births_nat, CAST(SUM(dpt) AS BIGINT) AS births_dpt
  FROM labelled GROUP BY ROLLUP (period, sexe, preusuel)
)
SELECT *, births_nat - births_dpt AS gap,
       DENSE_RANK() OVER (PARTITION BY level ORDER BY abs(births_nat - births_dpt) DESC) AS gap_rank
FROM levels;
