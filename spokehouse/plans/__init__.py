"""The warehouse's batch jobs, grouped by subject area.

Each module defines plain DataFrame transformations, followed by the jobs that run them. A job is a function of
`(spark, data_dir)`: it reads the raw tables in that directory and returns its result. Jobs that write tables also take
a `work_dir`, which defaults to a new directory under `spark.checkpoint.dir`.

Each subject area's `sql` module contains equivalent DuckDB queries, which are only run by the tests.
"""
