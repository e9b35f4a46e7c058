"""Named queries: each takes a SparkSession and a directory of input tables and returns a DataFrame.

Queries that write use a new warehouse under the shared scratch directory, so inputs are never modified.
A query's ``_SQL`` constant is its reference implementation in plain DuckDB SQL, not tuned for scale;
the tests compare the Spark result against it.
"""
