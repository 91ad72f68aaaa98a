"""Batch jobs and reports.

Each has a DataFrame transformation and a ``(spark, data_dir)`` job that applies it to the lab's
tables. A ``.sql`` file next to a job is its DuckDB reference query; the tests compare their results.
"""
