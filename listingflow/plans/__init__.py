"""End-to-end jobs over the ads tables.

A job is a function of ``(spark, data_dir)`` that returns a DataFrame. Jobs that save tables, models or
reports also take ``output_dir``; without it they write to a new directory under ``spark.checkpoint.dir``.
Each ``*_sql`` module holds the DuckDB reference queries used to test the corresponding job module.
"""
