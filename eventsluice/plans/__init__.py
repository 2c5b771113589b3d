"""Predefined queries. Each takes a SparkSession and a directory of archived tables and returns a DataFrame.

Each ``*_sql`` module holds the DuckDB reference queries for its sibling module; the tests compare their results.
"""
