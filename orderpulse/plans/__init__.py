"""Batch jobs. Each takes a SparkSession and the input data directory, and returns its result.

Jobs with an ``output_dir`` parameter write tables there, defaulting to the shared scratch directory.
Each job module has a companion ``*_sql`` module with equivalent DuckDB reference queries, which the
tests use to validate the job results.
"""
