-- Rare bucket recoded.
SELECT replace(replace(sexe, '1', 'garçon'), '2', 'fille') AS sexe, replace(preusuel, '_PRENOMS_RARES', 'PRENOMS_RARES') AS prenom, annais AS annee, nombre FROM nat_births WHERE annais IS DISTINCT FROM 'XXXX';
