-- Years with both ZYGMUND and HECTOR.
SELECT CAST(NULLIF(annais, 'XXXX') AS INTEGER) AS annee
FROM nat_births
WHERE annais <> 'XXXX' AND preusuel IN ('HECTOR', 'ZYGMUND')
GROUP BY 1
HAVING count(DISTINCT preusuel) = 2;
