"""Predefined queries over a directory of Parquet tables. Each is a function of `(spark, data_dir)`.

Every query that can be expressed in SQL is followed by an equivalent DuckDB query over the same tables.
This reference SQL is written for clarity rather than scale, and the tests validate each query against it.
"""
