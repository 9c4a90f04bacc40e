"""Batch jobs. Each takes a SparkSession and the input data directory, and returns its result as a DataFrame.

Jobs that write files put them under ``out_dir``, which defaults to a new directory under ``spark.checkpoint.dir``.
The ``_sql`` module next to a job module holds equivalent DuckDB queries, which the tests use as reference results.
"""
