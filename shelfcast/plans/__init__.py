"""Predefined queries over a folder of retail tables.

Each query takes ``(spark, folder)`` and returns a DataFrame. Intermediate tables are written to the
application's scratch directory; call the underlying job directly to set the output location.
The ``*_sql`` modules provide equivalent DuckDB SQL, and the tests compare the results.
"""
