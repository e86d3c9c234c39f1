"""Batch jobs: each reads input tables from ``data_dir``, composes operators and returns a DataFrame.

Jobs that write output accept ``out_dir``, which defaults to a new directory under ``spark.checkpoint.dir``.
The ``*_sql`` modules provide independent DuckDB SQL reference implementations for the tests to compare against.
"""
