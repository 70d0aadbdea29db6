-- Distinct national year values.
SELECT DISTINCT annais FROM nat_births;
