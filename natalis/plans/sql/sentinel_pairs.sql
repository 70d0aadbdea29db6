-- Pairs where the department or year is unknown.
SELECT DISTINCT dpt, annais FROM dpt_births WHERE dpt = 'XX' OR annais = 'XXXX';
