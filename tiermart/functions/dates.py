"""Date and time helpers. None depend on the session time zone or raise on malformed strings."""

from datetime import UTC, date, datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    dayofmonth,
    lit,
    month,
    regexp_replace,
    substring,
    timestamp_add,
    trim,
    trunc,
    unix_micros,
    when,
    year,
)

# Range of the date dimension. Dates outside it are placeholders or data entry errors.
CALENDAR_START = date(2020, 1, 1)
CALENDAR_END = date(2030, 12, 31)

_ISO_DAY = r"[0-9]{4}-[0-9]{2}-[0-9]{2}"
_HOUR_MINUTE = r"(?:[01][0-9]|2[0-3]):[0-5][0-9]"
_OFFSET = r"(?:Z|[+-][0-9]{2}(?::?[0-9]{2})?)"


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime, matching how tables store timestamps."""
    return datetime.now(UTC).replace(tzinfo=None)


def timestamp_literal(value: date | datetime) -> Column:
    """Return a `timestamp_ntz` literal, treating a date as midnight."""
    return lit(value.isoformat()).cast("timestamp_ntz")


def day_of(timestamp_col: str) -> Column:
    """Extract the date from a `timestamp_ntz` column."""
    return col(timestamp_col).cast("date")


def to_utc_ntz(timestamp: Column) -> Column:
    """Convert a timezone-aware timestamp to `timestamp_ntz` in UTC."""
    return timestamp_add(
        "MICROSECOND", unix_micros(timestamp), timestamp_literal(date(1970, 1, 1))
    )


def strict_date(text: Column) -> Column:
    """Parse `text` as exactly yyyy-MM-dd, returning null if invalid. Year 0 is rejected."""
    return when(text.rlike(rf"\A(?!0000){_ISO_DAY}\z"), text.try_cast("date"))


def lenient_date(text: Column) -> Column:
    """Parse like `strict_date`, also accepting padding, dd/MM/yyyy, yyyyMMdd and ISO date-times."""
    iso_text = trim(text)
    for pattern, replacement in (
        (r"([0-9]{2})/([0-9]{2})/([0-9]{4})", "$3-$2-$1"),
        (r"([0-9]{4})([0-9]{2})([0-9]{2})", "$1-$2-$3"),
        (rf"({_ISO_DAY})T{_HOUR_MINUTE}:[0-5][0-9]", "$1"),
    ):
        iso_text = regexp_replace(iso_text, rf"\A{pattern}\z", replacement)
    return coalesce(strict_date(text), strict_date(iso_text))


def zoned_time(text: Column) -> Column:
    """Parse an ISO 8601 timestamp ending in Z or an offset to UTC, returning null otherwise."""
    is_valid = text.rlike(
        rf"\A(?!0000){_ISO_DAY}T{_HOUR_MINUTE}(?::[0-5][0-9](?:\.[0-9]+)?)?{_OFFSET}\z"
    )
    with_seconds = regexp_replace(text, rf"(T{_HOUR_MINUTE})(?!:)", "$1:00")
    return when(is_valid, to_utc_ntz(with_seconds.try_cast("timestamp_ltz")))


def date_key(date_col: Column) -> Column:
    """Convert a date to its date dimension key, an integer in yyyyMMdd format."""
    return year(date_col) * 10000 + month(date_col) * 100 + dayofmonth(date_col)


def in_calendar(date_col: Column) -> Column:
    """Check whether a date is within the range of the date dimension."""
    return date_col.between(CALENDAR_START, CALENDAR_END)


def calendar_year_month(key: Column) -> dict[str, Column]:
    """Derive the date dimension's `year` and `month` from a date key without a join."""
    in_range = key.between(date_key(lit(CALENDAR_START)), date_key(lit(CALENDAR_END)))
    return {
        "year": when(in_range, (key / 10000).cast("int")),
        "month": when(in_range, substring(key.cast("string"), 5, 2).cast("int")),
    }


def month_start(date_col: Column) -> Column:
    """Truncate a date to the first day of its month."""
    return trunc(date_col, "month")


def calendar_months_between(start: Column, end: Column) -> Column:
    """Return the number of calendar months from `start` to `end`, ignoring the day of month."""
    return (year(end) - year(start)) * 12 + month(end) - month(start)


def hours_between(start: Column, end: Column) -> Column:
    """Return the fractional hours from `start` to `end`, both `timestamp_ntz` columns."""
    return (end - start).cast("decimal(18,6)").cast("double") / 3600
