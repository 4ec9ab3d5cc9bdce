"""Runnable jobs: each reads the shop tables of a folder and returns one result.

Every job takes ``(spark, data_dir)`` where ``data_dir`` holds the Parquet
tables.  Beside each job sits an SQL text (``*_SQL``) that states the same
result for DuckDB over the same tables; the test suite compares the two.
"""
