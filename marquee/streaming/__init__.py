"""Structured Streaming jobs. Each reads a stream from the `source` directory and maintains tables in `output`.

The tables hold the jobs' state, so the site can query it directly and a batch job can backfill it.
A job resumes from its checkpoint in `output` and produces the same tables regardless of micro-batch
boundaries. There are no watermarks: events are ordered by event time, however late they arrive.

Each module has a companion `<module>_sql.py` with DuckDB reference queries for the tests.
"""
