"""Built-in queries. Each takes a SparkSession and a data directory and returns a DataFrame.

Queries that run a job use a scratch warehouse, so they never modify stored tables.
"""
