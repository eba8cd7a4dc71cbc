"""Predefined jobs and reports over a dataset directory, each a function of ``(spark, data_dir)``.

Jobs that write output use a new scratch directory and return the data read back from it. A
``*_SQL`` constant next to a function holds the equivalent DuckDB query; the tests assert that
both return the same result.
"""
