-- National rows without the suppressed year.
SELECT * FROM nat_births WHERE annais IS DISTINCT FROM 'XXXX';
