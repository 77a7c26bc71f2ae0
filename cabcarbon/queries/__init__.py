"""Predefined queries over a directory of trip tables. Each takes ``(spark, data_dir)``.

A ``<QUERY>_SQL`` constant holds the equivalent DuckDB SQL. The library never runs it; the tests
use it as a reference for the Spark result.
"""
