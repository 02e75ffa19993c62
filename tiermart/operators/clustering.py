"""Z-order clustering, and metrics for the file skipping it enables."""

from collections.abc import Mapping, Sequence
from functools import reduce
from math import ceil, log2
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_get,
    col,
    count,
    get,
    inline,
    lit,
    rand,
    shiftleft,
    spark_partition_id,
    struct,
    when,
)

from tiermart.functions.arrays import literal_array
from tiermart.operators.blocks import repartition_in_blocks
from tiermart.operators.ordering import compute_running_totals
from tiermart.operators.skew import repartition_by_balanced_range
from tiermart.schemas import quoted
from tiermart.storage.sizing import is_small

# Each column is split into up to 2**MAX_BITS quantile buckets. The boundaries are estimated from a
# sample with at least _SAMPLE_ROWS_PER_BUCKET rows per bucket.
MAX_BITS = 12
_SAMPLE_ROWS_PER_BUCKET = 64
# Extra bits per column that make the grid finer than the file layout, so files cover whole cells.
_EXTRA_BITS = 3
# Minimum rows per output file in the same sample, so that file sizes are roughly equal.
_SAMPLE_ROWS_PER_PARTITION = 300


def _sample_rows(df: DataFrame, row_count: int, sample_size: int) -> DataFrame:
    """Sample about `sample_size` rows and materialise them for reuse without another scan."""
    sample = df.sample(fraction=min(1.0, sample_size / max(row_count, 1)), seed=0)
    return df.sparkSession.createDataFrame(sample.toArrow(), sample.schema)


def _estimate_quantile_boundaries(
    sample: DataFrame, columns: Sequence[str], num_buckets: int
) -> dict[str, list]:
    """Estimate the lower bounds of `num_buckets` equal-frequency buckets for each column."""
    rows = sample.select(*columns).collect()
    boundaries = {}
    for column in columns:
        values = sorted(row[column] for row in rows if row[column] is not None) or [
            None
        ]
        boundaries[column] = [
            values[i * len(values) // num_buckets] for i in range(num_buckets)
        ]
    return boundaries


def _with_bucket(
    df: DataFrame, column: str, boundaries: list, output_col: str
) -> DataFrame:
    """Add the index of the last boundary at or below each value, by binary search; 0 for null."""
    boundary_array = literal_array(boundaries, dict(df.dtypes)[column])
    index = col(output_col)
    step = 2 ** ceil(log2(len(boundaries))) // 2
    df = df.withColumn(output_col, lit(0))
    while step:
        can_advance = get(boundary_array, index + step) <= col(column)
        df = df.withColumn(output_col, when(can_advance, index + step).otherwise(index))
        step //= 2
    return df


def interleave_bits(values: Sequence[Column], bits: int) -> Column:
    """Interleave each value's low `bits` bits into a Morton code, first value most significant."""
    shifted_bits = (
        shiftleft(bit_get(value, lit(bit)).cast("long"), bit * len(values) + offset)
        for offset, value in enumerate(reversed(values))
        for bit in range(bits)
    )
    return reduce(add, shifted_bits)


def _repartition_by_z_value(
    df: DataFrame, sample: DataFrame, num_partitions: int
) -> DataFrame:
    """Range-partition by `_z` into evenly sized partitions. A grid cell may span partitions."""
    if is_small(df):
        return repartition_by_balanced_range(df, "_z", num_partitions)
    jitter = F.hash(spark_partition_id(), *map(quoted, df.columns)) / 2**32
    jittered_df = df.withColumn("_position", col("_z") + jitter)
    # The hash is uniform within a cell, so the sample can use rand() without the other columns.
    jittered_sample = sample.withColumn("_position", col("_z") + rand(seed=0) - 0.5)
    (boundaries,) = _estimate_quantile_boundaries(
        jittered_sample, ["_position"], num_partitions
    ).values()
    bucketed_df = _with_bucket(jittered_df, "_position", boundaries, "_part").drop(
        "_position"
    )
    return repartition_in_blocks(bucketed_df, num_partitions, "_part", "_z").drop(
        "_part"
    )


def z_order(
    df: DataFrame, columns: Sequence[str], row_count: int, num_partitions: int
) -> DataFrame:
    """Z-order rows into evenly sized partitions that each cover a narrow range of `columns`.

    Buckets are quantiles, so skewed columns, dates and strings cluster equally well. A single scan
    of the clustering columns provides both the bucket and the partition boundaries.
    """
    missing = [column for column in columns if column not in df.columns]
    if missing or not columns:
        raise ValueError(
            f"cannot cluster by {missing or 'nothing'}; there are {df.columns}"
        )
    bits = min(
        ceil(log2(num_partitions) / len(columns)) + _EXTRA_BITS,
        MAX_BITS,
        63 // len(columns),
    )
    bucket_cols = {column: f"_bucket_{column}" for column in columns}
    sample_size = max(
        2**bits * _SAMPLE_ROWS_PER_BUCKET, num_partitions * _SAMPLE_ROWS_PER_PARTITION
    )
    sample = _sample_rows(df.select(*bucket_cols), row_count, sample_size)
    boundaries = _estimate_quantile_boundaries(sample, columns, 2**bits)
    z_value = interleave_bits(
        [col(bucket_col) for bucket_col in bucket_cols.values()], bits
    )

    def with_z_value(input_df: DataFrame) -> DataFrame:
        bucketed_df = input_df
        for column, bucket_col in bucket_cols.items():
            bucketed_df = _with_bucket(
                bucketed_df, column, boundaries[column], bucket_col
            )
        return bucketed_df.select(*input_df.columns, z_value.alias("_z"))

    # Coalesce the sample so tasks compute its Z-values; otherwise Spark interprets it row by row.
    partitioned_df = _repartition_by_z_value(
        with_z_value(df), with_z_value(sample.coalesce(num_partitions)), num_partitions
    )
    return partitioned_df.sortWithinPartitions("_z").drop("_z")


def _unpivot_filter_values(values: Mapping[str, Column]) -> Column:
    """Unpivot `values` into (`filter_column`, `filter_value`) rows, casting values to string."""
    pairs = (
        struct(
            lit(name).alias("filter_column"), value.cast("string").alias("filter_value")
        )
        for name, value in values.items()
    )
    return inline(array(*pairs))


def count_files_to_read(
    layouts: Mapping[str, DataFrame], columns: Sequence[str]
) -> DataFrame:
    """For each value of each column, count the files whose min/max range includes it.

    `layouts` maps output column names to file scans of the same rows. The columns must keep their
    sort order when cast to string, as dates and strings do.

    A sweep line avoids joining values to files: range starts (+1), values and range ends (-1) are
    sorted together, and the running total at a value is the number of ranges that contain it.
    """
    start_kind, value_kind, end_kind = 0, 1, 2
    events = (
        next(iter(layouts.values()))
        .select(_unpivot_filter_values({column: col(column) for column in columns}))
        .groupBy("filter_column", "filter_value")
        .agg(count("*").alias("matching_rows"), lit(value_kind).alias("kind"))
    )
    for name, scan in layouts.items():
        file_ranges = scan.groupBy(col("_metadata.file_path").alias("file")).agg(
            struct(*(F.min(column).alias(column) for column in columns)).alias("least"),
            struct(*(F.max(column).alias(column) for column in columns)).alias("most"),
        )
        for bound, kind, delta in (("least", start_kind, 1), ("most", end_kind, -1)):
            bound_events = file_ranges.select(
                _unpivot_filter_values(
                    {column: col(bound)[column] for column in columns}
                ),
                lit(kind).alias("kind"),
                lit(delta).alias(f"_{name}"),
            )
            events = events.unionByName(bound_events, allowMissingColumns=True)
    running_totals = compute_running_totals(
        events.filter(col("filter_value").isNotNull()),
        ["filter_column", "filter_value", "kind"],
        {name: col(f"_{name}") for name in layouts},
    )
    return running_totals.rows.filter(col("kind") == value_kind).select(
        "filter_column", "filter_value", "matching_rows", *layouts
    )
