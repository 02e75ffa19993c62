"""High-water marks for incrementally reading source rows changed since the last run."""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnull, lit

from tiermart.functions.dates import to_utc_ntz


def parse_watermark(text: str) -> datetime:
    """Parse an ISO 8601 string to a naive UTC datetime, assuming UTC if it has no offset."""
    timestamp = datetime.fromisoformat(text)
    return (
        timestamp.astimezone(UTC).replace(tzinfo=None)
        if timestamp.tzinfo
        else timestamp
    )


def format_watermark(timestamp: datetime) -> str:
    """Format a UTC timestamp for the control table without losing precision."""
    return f"{timestamp.isoformat(timespec='microseconds')}Z"


def _get_timestamp_type(df: DataFrame, column: str) -> str:
    data_type = dict(df.dtypes).get(column)
    if data_type not in ("timestamp", "timestamp_ntz"):
        raise ValueError(
            f"the watermark column {column!r} is not a timestamp column of the source"
        )
    return data_type


def get_change_time(df: DataFrame, column: str) -> Column:
    """Return the watermark column as a UTC `timestamp_ntz`."""
    return (
        to_utc_ntz(col(column))
        if _get_timestamp_type(df, column) == "timestamp"
        else col(column)
    )


def filter_changed_since(
    df: DataFrame, column: str, watermark: datetime | None, *, or_undated: bool = False
) -> DataFrame:
    """Return rows strictly after the watermark, or all rows if there is no watermark yet.

    The bound is cast to the column's type to allow predicate pushdown to a database. For Parquet,
    Spark skips row groups only for `timestamp` columns; with `timestamp_ntz` it reads them all.
    """
    data_type = _get_timestamp_type(df, column)
    if watermark is None:
        return df
    is_newer = col(column) > lit(format_watermark(watermark)).cast(data_type)
    return df.filter(is_newer | isnull(column) if or_undated else is_newer)
