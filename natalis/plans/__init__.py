"""Named jobs.  Each takes ``(spark, data_dir)`` and returns a DataFrame.

``data_dir`` is the folder holding the stored tables (``nat_births.parquet``,
``dpt_births.parquet`` and so on).  Reference SQL for DuckDB, where a job's
result can be stated in SQL, lives in ``plans/sql/<job>.sql``.
"""
