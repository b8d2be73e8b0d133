"""Built-in queries. Each takes ``(spark, data_dir)`` and returns a DataFrame.

``data_dir`` contains the tables described by :class:`tallyloom.sources.dataset.Dataset`.
It is treated as read-only: queries that run a job write its tables to a new scratch directory.

Companion ``_sql`` modules provide equivalent DuckDB SQL for the queries that SQL can express.
"""
