"""Predefined queries over a data directory.

Each query is a function of `(spark, data_dir)` that returns a DataFrame. Queries expressible in SQL
have an equivalent DuckDB statement named `<NAME>_SQL`, and the tests compare the two results.
"""
