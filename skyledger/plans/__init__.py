"""Batch jobs that connect operators to the input tables and an output directory.

A job is a function that takes ``(spark, data_dir)`` and returns its result. Jobs that also write tables, reports or
models take an ``output_dir``, which defaults to a new directory under ``spark.checkpoint.dir``. Each module has a
companion ``_sql`` module with equivalent DuckDB reference queries, which the tests compare job results against.
"""
