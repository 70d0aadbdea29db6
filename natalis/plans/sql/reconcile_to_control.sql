-- Gap to the published yearly births for four years.
WITH gaps AS (
  SELECT annais, nb_annuel_off AS published,
         CAST((SELECT sum(n.nombre) FROM nat_births n WHERE n.annais = o.annais) AS BIGINT) - nb_annuel_off AS gap
  FROM official_totals o
  WHERE annais IN ('1985', '1995', '2005', '2015') AND EXISTS (FROM nat_births n WHERE n.annais = o.annais)
), shares AS (SELECT annais, gap, 100 * gap // NULLIF(published, 0) AS percent FROM gaps)
SELECT annais, CAST(gap AS BIGINT) AS gap,
       CASE WHEN percent > 999 THEN ' ###%' WHEN percent < -999 THEN '-###%'
            ELSE lpad(CAST(percent AS VARCHAR), 4, ' ') || '%' END AS gap_pct_text
FROM shares;
