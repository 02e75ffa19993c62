"""Layered retail analytics on Spark: Bronze ingestion, Silver cleansing and a Gold star schema."""

__version__ = "0.1.0"
