"""Predefined queries over a data directory. Each takes ``(spark, data_dir)`` and returns a DataFrame.

A data directory contains the tables defined in :mod:`blackspot.sources.tables`. Queries that run a job write its
output to a new directory under ``spark.checkpoint.dir``. Where a query can be expressed in plain SQL, a ``*_SQL``
constant next to it holds the DuckDB equivalent, and the tests compare the two results.
"""
