"""Predefined queries: each takes ``(spark, data_dir)`` and returns a DataFrame.

``data_dir`` contains the Parquet tables read by :mod:`ledgerlight.sources.datasets`. Queries that
write tables use a temporary warehouse scoped to the Spark application. To persist the tables,
call the same job in ``plans`` or ``streaming`` with your own warehouse.

A ``*_SQL`` constant next to a query holds the equivalent DuckDB SQL, and the tests compare the two results.
"""
