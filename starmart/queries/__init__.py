"""Predefined queries over a directory of input tables, each a function of ``(spark, data_dir)``.

Queries that persist data write to scratch space. The ``*_SQL`` constant next to a query is an
independent DuckDB reference implementation over the same tables; the tests compare their results.
"""
