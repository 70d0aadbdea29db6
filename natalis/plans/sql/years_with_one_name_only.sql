-- Years with HECTOR and without ZYGMUND; rows without a year count as a year of their own that never matches.
SELECT CAST(NULLIF(annais, 'XXXX') AS INTEGER) AS annee
FROM nat_births
WHERE preusuel = 'HECTOR' OR (preusuel = 'ZYGMUND' AND annais IS NOT NULL)
GROUP BY annais
HAVING annais IS DISTINCT FROM 'XXXX' AND min(preusuel) = 'HECTOR' AND (annais IS NULL OR max(preusuel) = 'HECTOR');
