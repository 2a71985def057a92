"""Predefined queries: each takes ``(spark, data_dir)`` and returns a DataFrame.

See ``dataset`` for the layout of ``data_dir``. Queries that write tables create a new lake under the
session's shared scratch folder and return the data read back from it. Each module has a companion ``_sql``
module that computes the same results in DuckDB SQL, as an independent check.
"""
