"""Predefined queries over a folder containing the tables in ``linkwalk.sources.tables``.

Each query takes ``(spark, folder)`` and returns a DataFrame. Queries that can be expressed in SQL
have an adjacent constant with the equivalent DuckDB SQL, which the tests use as a reference.
"""
