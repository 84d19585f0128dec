"""Predefined queries: each takes a SparkSession and a directory of input tables and returns a DataFrame.

Queries that persist intermediate tables write them to a new directory under ``spark.checkpoint.dir``.
Each module has a companion ``*_sql`` module with equivalent DuckDB SQL, used as a reference in tests.
"""
