"""Predefined queries. Each takes a SparkSession and a directory of raw tables, and returns a DataFrame.

Queries that write also accept a ``store_dir``, which defaults to a scratch directory. Each module has
a companion ``<module>_sql`` with the equivalent DuckDB SQL, and the tests compare their results.
"""
