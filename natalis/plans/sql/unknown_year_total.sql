-- National births of the suppressed year.
SELECT CAST(SUM(nombre) AS BIGINT) AS births FROM nat_births WHERE annais = 'XXXX';
