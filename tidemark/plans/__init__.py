"""End-to-end jobs over a folder of input tables.

Every job takes ``(spark, root)`` where ``root`` holds the input tables as
``<name>.parquet`` and returns a DataFrame.  Jobs that deliver results write
them to a result folder below the shared checkpoint folder (replaced on every
run) and return what they wrote, read back.  Reference SQL for DuckDB, over
views named like the tables, sits beside the jobs as ``*_SQL`` constants.
"""
