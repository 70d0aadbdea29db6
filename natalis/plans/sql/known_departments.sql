-- Known departments as integers.
SELECT DISTINCT CAST(dpt AS INTEGER) AS dpt FROM dpt_births WHERE dpt <> 'XX' ORDER BY 1;
