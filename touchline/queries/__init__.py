"""Predefined queries over a directory of raw Parquet tables: ``query(spark, data_dir)``.

Queries that write output accept an ``output_dir``, which defaults to a new directory under
``spark.checkpoint.dir``. Queries that can be expressed in SQL have a reference DuckDB
implementation in an adjacent ``<QUERY>_SQL`` constant, and the tests compare the two results.
"""
