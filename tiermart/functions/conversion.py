"""Strict parsing of source strings into declared types.

Spark's casts are lenient: they accept '1e3' as a decimal and '2023' as a date. Ingestion should
not guess, so these conversions accept one format per type and return null for anything else.
"""

from pyspark.sql import Column
from pyspark.sql.functions import when

from tiermart.functions.dates import strict_date, zoned_time

_INTEGER = r"\A[+-]?[0-9]+\z"
_PLAIN_DECIMAL = r"\A[+-]?[0-9]+(?:\.[0-9]+)?\z"


def from_text(text: Column, data_type: str) -> Column:
    """Parse `text` as `data_type`, returning null if it is malformed or out of range."""
    if data_type == "string":
        return text
    if data_type == "date":
        return strict_date(text)
    if data_type == "timestamp_ntz":
        return zoned_time(text)
    if data_type in ("int", "bigint"):
        return when(text.rlike(_INTEGER), text.try_cast(data_type))
    if data_type.startswith("decimal"):
        return when(text.rlike(_PLAIN_DECIMAL), text.try_cast(data_type))
    raise ValueError(f"no conversion from text to {data_type}")
