"""Readers for the data lake's source systems: files, API responses and databases."""
