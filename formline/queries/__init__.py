"""Entry points for all jobs and reports. Each takes a SparkSession and the folder containing the input tables.

Queries that write data also take ``output``, which defaults to a new folder under ``spark.checkpoint.dir``.
The ``sql`` folder contains DuckDB reference implementations of many queries, which the tests compare results against.
"""
