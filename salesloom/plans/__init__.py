"""Predefined queries, each taking a SparkSession and a directory of sales tables.

Queries that publish output write it to a new lake under `spark.checkpoint.dir` and return the data
read back. Most queries have a matching `*_SQL` constant: a simple DuckDB reference implementation
that is not optimized for scale. The tests compare each query's result with its reference SQL.
"""
