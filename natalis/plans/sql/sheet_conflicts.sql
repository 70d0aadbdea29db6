-- Name keys the sheet puts in several categories.
WITH lk AS (
  SELECT strip_accents(upper(trim(name))) AS name_key, lower(trim(category)) AS category FROM name_sheet
  WHERE name IS NOT NULL AND category IS NOT NULL AND strip_accents(upper(trim(name))) <> '')
SELECT name_key, list_sort(list_distinct(list(category))) AS categories, CAST(COUNT(*) AS BIGINT) AS n_rows
FROM lk GROUP BY name_key HAVING COUNT(DISTINCT category) >= 2;
