-- Runs of consecutive years per name and the gap before each.
WITH given AS (
  SELECT nfc_normalize(trim(replace(preusuel, '_PRENOMS_RARES', 'PRENOMS_RARES'))) AS prenom,
         CAST(annais AS INTEGER) AS annee, SUM(COALESCE(nombre, 0)) AS births
  FROM nat_births
  WHERE annais <> 'XXXX' AND preusuel IS NOT NULL AND replace(preusuel, '_PRENOMS_RARES', 'PRENOMS_RARES') <> 'PRENOMS_RARES'
  GROUP BY ALL
), starts AS (
  SELECT *, annee - lag(annee) OVER (PARTITION BY prenom ORDER BY annee) AS step FROM given
), numbered AS (
  SELECT *, 1 + count_if(COALESCE(step > 1, false)) OVER (PARTITION BY prenom ORDER BY annee) AS run_no FROM starts
)
SELECT prenom, CAST(run_no AS INTEGER) AS run_no, MIN(annee) AS first_year, MAX(annee) AS last_year,
       CAST(COUNT(*) AS INTEGER) AS n_years, CAST(SUM(births) AS BIGINT) AS births,
       CAST(MAX(CASE WHEN step > 1 THEN step - 1 END) AS INTEGER) AS gap_years
FROM numbered GROUP BY prenom, run_no;
