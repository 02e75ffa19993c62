"""Record validation: required fields and named data quality rules."""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    count,
    count_if,
    inline,
    lit,
    struct,
    try_divide,
    when,
)

MISSING_FIELD = "missing_mandatory_field"


def is_complete(required_cols: Sequence[str]) -> Column:
    """Return whether all required columns are non-null. The result is never null."""
    return reduce(and_, (col(name).isNotNull() for name in required_cols))


def get_incomplete_rows(
    df: DataFrame, required_cols: Sequence[str], quarantine_ts: Column
) -> DataFrame:
    """Return incomplete rows, adding the quarantine reason, missing fields and timestamp."""
    missing_fields = [when(col(name).isNull(), name) for name in required_cols]
    return df.filter(~is_complete(required_cols)).withColumns(
        {
            "quarantine_reason": lit(MISSING_FIELD),
            "missing_fields": concat_ws(",", *missing_fields),
            "quarantine_ts": quarantine_ts,
        }
    )


def build_rule_report(
    df: DataFrame,
    failure_conditions: Mapping[str, Column],
    max_failure_rate: float = 0.0,
) -> DataFrame:
    """Count the rows that match each named failure condition in a single pass."""
    failure_counts = [
        struct(lit(name).alias("rule_name"), count_if(condition).alias("rows_failed"))
        for name, condition in failure_conditions.items()
    ]
    rows_checked = col("rows_checked")
    rows_failed = col("rows_failed")
    return (
        df.agg(count("*").alias("rows_checked"), array(*failure_counts).alias("rules"))
        .select(rows_checked, inline("rules"))
        .select(
            "rule_name",
            rows_checked,
            rows_failed,
            try_divide(rows_failed, rows_checked).alias("failure_rate"),
            (rows_failed > rows_checked * max_failure_rate).alias("alert"),
        )
    )
