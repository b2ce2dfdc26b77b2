"""Batch jobs over a directory of input tables.

Every job takes ``(spark, data_dir)`` and returns a DataFrame. Jobs that write output also
take ``output_dir``, which defaults to a directory under ``spark.checkpoint.dir``.
The ``*_sql`` modules provide equivalent DuckDB queries that the tests compare against.
"""
