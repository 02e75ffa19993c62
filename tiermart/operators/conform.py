"""Cast rows to a declared schema and validate column constraints."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    inline,
    length,
    lit,
    struct,
    when,
)

REJECT_REASON = "reject_reason"


@dataclass(frozen=True)
class Field:
    """A column definition. `if_null` is the reject reason for nulls; None makes it nullable."""

    name: str
    data_type: str
    max_length: int | None = None
    default: Any = None
    if_null: str | None = "missing_value"

    def offered(self) -> Column:
        """Return the input value, with nulls replaced by the default if one is set."""
        value = col(self.name)
        return value if self.default is None else coalesce(value, lit(self.default))

    def fitted(self) -> Column:
        """Cast to the declared type. Decimals round half away from zero; failed casts are null."""
        return self.offered().try_cast(self.data_type)


def conform_to_schema(df: DataFrame, fields: Sequence[Field]) -> DataFrame:
    """Cast each row to `fields` and record its first constraint violation in `reject_reason`.

    Lengths are checked first ('too_long'), then required columns in their declared order, then
    ranges ('overflow'). The reason is null for valid rows.
    """
    length_checks = [
        when(length(field.name) > field.max_length, "too_long")
        for field in fields
        if field.max_length
    ]
    null_checks = [
        when(field.offered().isNull(), field.if_null)
        for field in fields
        if field.if_null
    ]
    overflow_checks = [
        when(field.offered().isNotNull() & field.fitted().isNull(), "overflow")
        for field in fields
    ]
    return df.select(
        *(field.fitted().alias(field.name) for field in fields),
        coalesce(*length_checks, *null_checks, *overflow_checks).alias(REJECT_REASON),
    )


def find_length_violations(
    df: DataFrame, fields: Sequence[Field], id_col: str
) -> DataFrame:
    """Return one row per value that exceeds its column's maximum length in code points."""
    lengths = [
        struct(
            lit(field.name).alias("column_name"),
            lit(field.max_length).alias("max_length"),
            length(field.name).alias("actual_length"),
        )
        for field in fields
        if field.max_length
    ]
    return df.select(col(id_col).alias("natural_id"), inline(array(*lengths))).filter(
        col("actual_length") > col("max_length")
    )
