"""Predefined queries over a directory of input tables.

Each query is a function that takes ``(spark, data_dir)`` and returns a DataFrame. If a query
can be expressed in SQL, the adjacent ``<QUERY>_SQL`` constant holds a simple DuckDB reference
implementation; the tests compare the two results.
"""
