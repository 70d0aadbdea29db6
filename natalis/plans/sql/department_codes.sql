-- Distinct department codes, sorted as text.
SELECT DISTINCT dpt FROM dpt_births ORDER BY dpt;
