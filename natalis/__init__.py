"""natalis: Spark jobs for tables of birth counts by first name, year and department.

The package turns raw extracts of first-name counts into audited, cleaned and
classified tables and answers ranking, cohort and trend questions over them.
Every job is a lazy DataFrame plan built from built-in Spark expressions, so the
same code runs on a laptop session or a large cluster.

Layout:

* ``sources``    reading the stored tables and loading comma-separated extracts
* ``functions``  column expressions (recoding, decade labels, name keys, text)
* ``operators``  generic relational building blocks (ranking, reconciliation,
                 cohorts, allocation, raking, lookups, list extraction)
* ``plans``      the named jobs, one function per question, taking
                 ``(spark, data_dir)`` and returning a DataFrame
* ``streaming``  Structured Streaming jobs for incremental totals and pages
"""

__version__ = "0.1.0"
