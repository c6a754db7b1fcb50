"""Predefined queries that run the library against a directory of click tables.

Every public function takes ``(spark, data_dir)`` and returns a DataFrame. Queries that write data use a working
directory under ``spark.checkpoint.dir`` and return the written data. The ``_SQL`` constant next to a function
holds the equivalent DuckDB query; the tests compare their results.
"""
