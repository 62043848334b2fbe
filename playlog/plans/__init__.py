"""Runnable jobs: each takes a SparkSession and a data folder and returns a DataFrame.

A data folder holds the history tables as ``<name>.parquet``. Where a job's
answer can be stated in SQL, a DuckDB statement over the same tables sits
beside it as a ``*_SQL`` constant, and the tests compare the two.
"""
