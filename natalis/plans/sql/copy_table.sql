-- The stored national table.
SELECT * FROM nat_births;
