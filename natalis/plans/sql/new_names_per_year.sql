-- Names given for the first time per year.
WITH clean AS (
  SELECT replace(replace(sexe, '1', 'garçon'), '2', 'fille') AS sexe,
         replace(preusuel, '_PRENOMS_RARES', 'PRENOMS_RARES') AS prenom,
         CAST(NULLIF(annais, 'XXXX') AS INTEGER) AS annee,
         nombre,
         CASE WHEN CAST(NULLIF(annais, 'XXXX') AS INTEGER) BETWEEN 1900 AND 2019
                THEN 'années ' || CAST(CAST(NULLIF(annais, 'XXXX') AS INTEGER) // 10 * 10 AS VARCHAR)
              WHEN CAST(NULLIF(annais, 'XXXX') AS INTEGER) = 2020 THEN 'year 2020' END AS decade
  FROM nat_births
  WHERE annais IS DISTINCT FROM 'XXXX'
), f AS (SELECT prenom, MIN(annee) AS fy FROM clean WHERE prenom IS NOT NULL AND annee IS NOT NULL GROUP BY prenom),
b AS (SELECT c.prenom, f.fy, SUM(c.nombre) AS births FROM clean c JOIN f ON c.prenom = f.prenom AND c.annee = f.fy GROUP BY c.prenom, f.fy)
SELECT fy AS annee, CAST(COUNT(*) AS BIGINT) AS n_new, CAST(SUM(births) AS BIGINT) AS births FROM b GROUP BY fy;
