-- Row and column counts of both extracts.
SELECT 'nat_births' AS table_name, COUNT(*) AS n_rows, CAST(4 AS BIGINT) AS n_columns FROM nat_births
UNION ALL SELECT 'dpt_births', COUNT(*), CAST(5 AS BIGINT) FROM dpt_births;
