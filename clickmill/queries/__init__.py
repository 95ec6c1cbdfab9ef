"""Predefined queries that run each job against a directory of source tables.

Each query takes ``(spark, data_dir)`` and returns a DataFrame. Queries that write data use a new
working directory on shared storage and return the results read back from it. Each module has a
companion ``_sql`` module with equivalent DuckDB SQL, which the tests use to compute expected results.
"""
