"""Batch jobs: each reads tables from a directory, applies operators and returns a DataFrame.

Jobs that write output take an ``out_dir``, which defaults to a new directory under
``spark.checkpoint.dir``. The ``*_sql`` modules compute the same results in DuckDB SQL, as
independent reference implementations for the tests.
"""
