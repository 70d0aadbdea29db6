-- Peak year of every name.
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
), g AS (SELECT prenom, annee, SUM(nombre) AS b FROM clean WHERE prenom IS NOT NULL GROUP BY prenom, annee),
r AS (SELECT prenom, annee, b, ROW_NUMBER() OVER (PARTITION BY prenom ORDER BY b DESC, annee ASC) AS rn
      FROM g WHERE annee IS NOT NULL AND b IS NOT NULL),
t AS (SELECT prenom, CAST(SUM(b) AS BIGINT) AS total_births FROM g GROUP BY prenom)
SELECT t.prenom, r.annee AS peak_year, CAST(r.b AS BIGINT) AS peak_births, t.total_births
FROM t LEFT JOIN r ON r.prenom = t.prenom AND r.rn = 1;
