"""Parquet tables that can be overwritten safely, and their storage layout."""
