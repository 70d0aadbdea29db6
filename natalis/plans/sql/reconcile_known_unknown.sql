-- Totals and gap for known years and the unknown year.
WITH s(segment) AS (VALUES ('known'), ('unknown')),
n AS (SELECT CASE WHEN annais = 'XXXX' THEN 'unknown' ELSE 'known' END AS segment, SUM(nombre) AS t FROM nat_births WHERE annais IS NOT NULL GROUP BY 1),
d AS (SELECT CASE WHEN annais = 'XXXX' THEN 'unknown' ELSE 'known' END AS segment, SUM(nombre) AS t FROM dpt_births WHERE annais IS NOT NULL GROUP BY 1)
SELECT s.segment, CAST(n.t AS BIGINT) AS total_nat, CAST(d.t AS BIGINT) AS total_dpt, CAST(n.t - d.t AS BIGINT) AS gap
FROM s LEFT JOIN n USING (segment) LEFT JOIN d USING (segment);
