"""Predefined queries over a directory of the platform's tables.

Every query takes ``(spark, data_dir)`` and returns a DataFrame. Queries that write tables, models or
checkpoints use a new directory in the shared workspace. Where the result can be expressed in SQL, a
``*_SQL`` constant next to the query holds the DuckDB equivalent, and the tests compare the two.
"""
