"""Jobs over a folder of tables: each takes ``(spark, folder)`` and returns a
DataFrame.  Reference SQL for DuckDB sits beside the jobs it checks, as
module constants named ``<JOB>_SQL``."""
