-- Renamed columns.
SELECT sexe, preusuel AS prenom, annais AS annee, nombre FROM nat_births WHERE annais IS DISTINCT FROM 'XXXX';
