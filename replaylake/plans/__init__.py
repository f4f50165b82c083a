"""Batch jobs, grouped by domain.

Each job has two layers: DataFrame transformations that contain the logic, and an entry point
taking ``(spark, data_dir)`` that applies them to a directory of input tables. Jobs that write
also accept ``warehouse_dir``, which defaults to a new directory in the shared scratch space.

Each ``*_sql`` module provides the DuckDB reference queries used to test its PySpark counterpart.
"""
