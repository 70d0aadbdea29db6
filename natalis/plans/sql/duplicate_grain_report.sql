-- Grains that occur on several rows of an extract.
WITH nf AS (SELECT sexe, preusuel, annais, nombre, COUNT(*) AS c FROM nat_births GROUP BY ALL),
ng AS (SELECT 'national' AS source, sexe, preusuel, annais, CAST(NULL AS VARCHAR) AS dpt,
              CAST(SUM(c) AS BIGINT) AS n_rows, CAST(SUM(CASE WHEN c >= 2 THEN c ELSE 0 END) AS BIGINT) AS n_exact,
              CAST(SUM(nombre * c) AS BIGINT) AS births
       FROM nf GROUP BY sexe, preusuel, annais HAVING SUM(c) >= 2),
rf AS (SELECT sexe, preusuel, annais, dpt, nombre, COUNT(*) AS c FROM dpt_births GROUP BY ALL),
rg AS (SELECT 'regional' AS source, sexe, preusuel, annais, dpt,
              CAST(SUM(c) AS BIGINT) AS n_rows, CAST(SUM(CASE WHEN c >= 2 THEN c ELSE 0 END) AS BIGINT) AS n_exact,
              CAST(SUM(nombre * c) AS BIGINT) AS births
       FROM rf GROUP BY sexe, preusuel, annais, dpt HAVING SUM(c) >= 2)
SELECT * FROM ng UNION ALL SELECT * FROM rg;
