-- Distinct regional year values, sorted as text.
SELECT DISTINCT annais FROM dpt_births ORDER BY annais;
