"""Batch jobs, organized into one package per subject area.

A job is a function ``(spark, data_dir)`` that returns a DataFrame; ``data_dir`` contains the input
tables as ``<name>.parquet``. Jobs that write data take an ``output`` directory, which defaults to a
path under the cluster's shared directory. Each package lists its jobs in ``__all__``.

Jobs with an exactly specifiable result have a DuckDB reference query in ``<job>.sql`` next to their
code, and the tests compare the two results.
"""
