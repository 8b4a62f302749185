"""Predefined queries, each a function that takes ``(spark, data_dir)`` and returns a DataFrame.

``data_dir`` contains the input tables as ``<name>.parquet`` and is treated as read-only. Queries that
write output use their own scratch directory. Each ``*_sql`` module provides DuckDB SQL reference
implementations of the corresponding module's queries, which the tests compare against.
"""
