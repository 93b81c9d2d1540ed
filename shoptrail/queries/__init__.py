"""Predefined queries over a directory of Parquet tables. Each query is a function taking ``(spark, data_dir)``.

Queries that write files use a new directory under ``spark.checkpoint.dir``. Queries that can be expressed in SQL
have a matching ``*_SQL`` constant with the DuckDB reference query, and the tests compare the two results.
"""
