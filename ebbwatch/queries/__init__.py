"""Predefined queries over a folder of Parquet tables.

Each query takes ``(spark, data_dir)`` and returns a DataFrame. Queries that run a job write its output to a
scratch folder; call the job in :mod:`ebbwatch.plans` directly to keep its tables. The ``*_sql`` modules
provide reference implementations in plain DuckDB SQL, which the tests compare with the queries.
"""
