"""Batch jobs and reports.

Each module has up to three layers: transformations that take DataFrames (or paths); query entry points that take
``(spark, data_dir)`` and apply them to the standard tables; and ``*_SQL`` constants, which are single-node DuckDB
reference implementations of the same queries. Queries that write their own tables also accept ``output``, a new
directory where those tables persist after the application exits.
"""
