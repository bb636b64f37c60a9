"""Batch jobs.

Each job takes a SparkSession and either an input directory or an ``Inputs``, and returns a DataFrame. Jobs that write
output also take ``output_dir``, which defaults to a new directory under ``spark.checkpoint.dir``.
The ``*_sql`` modules contain equivalent DuckDB queries that the tests use as reference implementations.
"""
