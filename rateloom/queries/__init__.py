"""Predefined queries. Each takes ``(spark, data_dir)`` and runs one operator or job on the tables in that directory.

Jobs that write output use a new scratch directory and return the data read back from it. Where a result can be
expressed in SQL, the query has a DuckDB reference statement named ``<NAME>_SQL``, and tests check that the two match.
"""
