-- Three-character names whose first year is 2020.
WITH spans AS (
  SELECT replace(preusuel, '_PRENOMS_RARES', 'PRENOMS_RARES') AS prenom, min(CAST(NULLIF(annais, 'XXXX') AS INTEGER)) AS first_year
  FROM nat_births GROUP BY 1
)
SELECT prenom FROM spans WHERE first_year = 2020 AND length(prenom) = 3 ORDER BY prenom;
