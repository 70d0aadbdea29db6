-- Names whose last year lies before 1990; rows without a name need only one such year.
WITH spans AS (
  SELECT replace(preusuel, '_PRENOMS_RARES', 'PRENOMS_RARES') AS prenom,
         min(CAST(NULLIF(annais, 'XXXX') AS INTEGER)) AS first_year, max(CAST(NULLIF(annais, 'XXXX') AS INTEGER)) AS last_year
  FROM nat_births GROUP BY 1
)
SELECT prenom FROM spans
WHERE CASE WHEN prenom IS NULL THEN first_year ELSE last_year END < 1990
ORDER BY prenom NULLS LAST;
