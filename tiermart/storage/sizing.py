"""Choose an execution strategy based on estimated input size."""

from pyspark.sql import DataFrame

from tiermart.storage.scratch import pin


def is_small(rows: DataFrame) -> bool:
    """Return whether Spark's size estimate for `rows` is within the session's broadcast threshold.

    The estimate is based on file sizes and assumes that filters and aggregations remove no rows.
    """
    estimated_bytes = rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return (
        int(str(estimated_bytes))
        <= rows.sparkSession._jconf.autoBroadcastJoinThreshold()
    )


def materialize(df: DataFrame) -> DataFrame:
    """Checkpoint a shuffle result, unless it is small, for cheap reuse and accurate size stats."""
    return df if is_small(df) else pin(df)


def compact_partitions(filtered_df: DataFrame) -> DataFrame:
    """Rebalance a small subset of a large table to avoid writing a tiny file per input split."""
    return filtered_df if is_small(filtered_df) else filtered_df.hint("rebalance")
