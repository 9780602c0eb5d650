"""Predefined queries. Each takes a SparkSession and a folder of Parquet tables, and returns a DataFrame.

Queries that write data use a new store in the application's scratch space and never modify their input. Each module
has a companion ``<module>_sql`` with reference implementations in DuckDB SQL, which the tests compare against.
"""
