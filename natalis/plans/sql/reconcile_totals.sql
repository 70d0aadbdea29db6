-- Grand totals and their gap.
SELECT CAST((SELECT SUM(nombre) FROM nat_births) AS BIGINT) AS total_nat,
       CAST((SELECT SUM(nombre) FROM dpt_births) AS BIGINT) AS total_dpt,
       CAST((SELECT SUM(nombre) FROM nat_births) - (SELECT SUM(nombre) FROM dpt_births) AS BIGINT) AS gap;
