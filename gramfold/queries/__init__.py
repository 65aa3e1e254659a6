"""Built-in jobs over a data directory containing the tables in ``gramfold.schemas.TABLE_SCHEMAS``.

Each job takes ``(spark, data_dir)`` and returns a DataFrame. Jobs that write data also accept an
``output`` path, and default to the application's scratch directory.

Each ``*_sql`` module contains equivalent DuckDB SQL queries for the jobs in the matching module.
"""
