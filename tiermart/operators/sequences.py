"""Detect value changes in each key's time-ordered events."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lag, lead, row_number

from tiermart.operators.ordering import BLOCK, repartition_by_block, sort_into_blocks
from tiermart.operators.skew import find_hot_keys


def _run_starts(
    events_df: DataFrame,
    partition_cols: Sequence[str],
    known_start: Column | None = None,
) -> DataFrame:
    """Return the first event of each run of equal values, with the prior run's value and start."""
    # The hash comes first because it sorts faster than IDs with a common prefix.
    event_window = Window.partitionBy("hash", *partition_cols).orderBy("time", "tie")
    is_run_start = ~lag("value").over(event_window).eqNullSafe(col("value"))
    if known_start is not None:
        is_run_start = is_run_start | known_start
    return (
        events_df.withColumn("starts", is_run_start)
        .filter("starts")
        .withColumns(
            {
                "from_value": lag("value").over(event_window),
                "from_time": lag("time").over(event_window),
            }
        )
    )


def _run_starts_in_blocks(events_df: DataFrame) -> DataFrame:
    """Compute `_run_starts` for hot keys with too many events for one task.

    Within a sorted block, run starts from the third onward are independent of other blocks. A
    second pass resolves the boundaries using only each block's first two run starts and its last.
    """
    block_window = Window.partitionBy("hash", "key", BLOCK).orderBy("time", "tie")
    blocks_df = repartition_by_block(
        sort_into_blocks(events_df.distinct(), ["key", "time", "tie"])
    )
    starts_df = _run_starts(blocks_df, ["key", BLOCK]).withColumns(
        {
            "nth": row_number().over(block_window),
            "last": lead("tie").over(block_window).isNull(),
        }
    )
    run_number = col("nth")
    boundary_df = _run_starts(
        starts_df.filter((run_number <= 2) | col("last")),
        ["key"],
        known_start=run_number > 1,
    )
    return starts_df.filter(run_number > 2).unionByName(
        boundary_df.filter(run_number <= 2)
    )


def value_changes(
    events_df: DataFrame, key: str, value_col: str, time_col: str, tiebreaker: str
) -> DataFrame:
    """Return one row for each change in a key's `value_col`.

    Events are ordered by `time_col`, then `tiebreaker`, which uniquely identifies an event. All
    four columns must be non-null. The result has `key`, `from_value`, `to_value`, and the times at
    which the two values were first seen, `from_time` and `to_time`.
    """
    events_df = events_df.select(F.hash(key), key, value_col, time_col, tiebreaker)
    events_df = events_df.toDF("hash", "key", "value", "time", "tie")
    if hot_keys := find_hot_keys(events_df, ["key"]):
        skewed_df, non_skewed_df = hot_keys.split(events_df)
        starts_df = _run_starts(non_skewed_df, ["key"]).unionByName(
            _run_starts_in_blocks(skewed_df), allowMissingColumns=True
        )
    else:
        starts_df = _run_starts(events_df, ["key"])
    return starts_df.filter(col("from_value").isNotNull()).select(
        col("key").alias(key),
        "from_value",
        col("value").alias("to_value"),
        "from_time",
        col("time").alias("to_time"),
    )
