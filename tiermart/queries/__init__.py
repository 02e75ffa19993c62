"""Predefined queries that take a SparkSession and a directory of source datasets.

Each runs one job or report over the full datasets as of `inputs.LOAD_DATE`. Queries that write
tables use a new lake in the shared scratch directory and return the data read back from it.
`sql/` contains independent DuckDB implementations of the same queries.
"""
