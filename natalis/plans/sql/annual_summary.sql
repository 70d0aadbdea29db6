-- Mean, maximum and minimum of national yearly totals, known years.
WITH a AS (SELECT annais, SUM(nombre) AS v FROM nat_births WHERE annais <> 'XXXX' GROUP BY annais)
SELECT CAST(ROUND(AVG(v)) AS BIGINT) AS avg_value, CAST(MAX(v) AS BIGINT) AS max_value, CAST(MIN(v) AS BIGINT) AS min_value FROM a;
