-- Births, share and names per category as the sheet stood at the end of each month.
WITH births AS (
  SELECT strip_accents(upper(trim(replace(preusuel, '_PRENOMS_RARES', 'PRENOMS_RARES')))) AS name_key,
         COALESCE(SUM(nombre), 0) AS births
  FROM nat_births WHERE annais IS DISTINCT FROM 'XXXX' GROUP BY 1
), edited AS (
  SELECT strip_accents(upper(trim(name))) AS name_key, lower(trim(category)) AS category,
         CAST(date_trunc('month', CAST(updated_at AS TIMESTAMP)) AS DATE) AS month FROM name_sheet
), months AS (
  SELECT CAST(unnest(generate_series(MIN(month), MAX(month), INTERVAL 1 MONTH)) AS DATE) AS month FROM edited
), lookup AS (
  SELECT m.month, e.name_key, CASE WHEN MIN(category) = MAX(category) THEN MIN(category) ELSE 'multiple' END AS category
  FROM months m JOIN edited e ON e.month <= m.month
  WHERE e.name_key <> '' AND e.category IS NOT NULL GROUP BY ALL
), per AS (
  SELECT m.month, COALESCE(l.category, 'unclassified') AS category, SUM(b.births) AS births, COUNT(b.name_key) AS n_names
  FROM months m CROSS JOIN births b LEFT JOIN lookup l ON l.month = m.month AND l.name_key = b.name_key GROUP BY ALL
)
SELECT month, category, CAST(births AS BIGINT) AS births,
       CAST(births AS DOUBLE) / NULLIF(SUM(births) OVER (PARTITION BY month), 0) AS share, CAST(n_names AS BIGINT) AS n_names
FROM per;
