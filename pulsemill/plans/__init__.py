"""Predefined queries over a directory of tables.

Each is a function of ``(spark, data_dir)`` in the ``queries`` module of a domain package. Queries write
any output to a new path in the shared folder. Queries that can be expressed in SQL have a DuckDB
statement of the same name alongside them, and the tests compare the two results.
"""
