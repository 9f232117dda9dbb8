"""Batch jobs. Each reads the tables in the `source` directory and returns a DataFrame.

Jobs that write tables also take an `output` directory, which may be the same as `source`. If it is
omitted, they write to a new directory under `spark.checkpoint.dir`.

Each module has a companion `<module>_sql.py` with the equivalent DuckDB reference queries for the tests.
"""
