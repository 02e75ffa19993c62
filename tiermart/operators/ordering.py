"""Global ranks and running totals that avoid a single-partition window.

Rows are range-partitioned into sorted blocks, one per task. Each block is processed independently,
then offset by the totals of the preceding blocks. Only those totals, one row per block, are
collected to the driver.
"""

from collections.abc import Mapping, Sequence
from decimal import localcontext
from itertools import accumulate
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    get,
    lit,
    monotonically_increasing_id,
    posexplode,
    spark_partition_id,
    when,
)

from tiermart.functions.arrays import literal_array
from tiermart.storage.scratch import pin
from tiermart.storage.sizing import is_small

BLOCK = "_block"
POSITION = "_position"

# `monotonically_increasing_id` stores the row index within a partition in this many low bits.
_POSITION_BITS = 33
# Spark's maximum decimal precision, which exceeds Python's default.
_DECIMAL_DIGITS = 38


class RunningTotals(NamedTuple):
    """A DataFrame with running total columns, and the grand total of each."""

    rows: DataFrame
    overall: dict[str, Any]


def sort_into_blocks(df: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    """Sort `df` and add each row's `BLOCK` and zero-based `POSITION` within that block.

    Spark recomputes the range boundaries on each evaluation, so the result is materialized.
    """
    position = monotonically_increasing_id().bitwiseAND(2**_POSITION_BITS - 1)
    blocks_df = df.coalesce(1) if is_small(df) else df.repartitionByRange(*order_by)
    sorted_df = blocks_df.sortWithinPartitions(*order_by)
    return pin(sorted_df.withColumns({BLOCK: spark_partition_id(), POSITION: position}))


def repartition_by_block(blocks_df: DataFrame) -> DataFrame:
    """Repartition `sort_into_blocks` output for a per-block window, avoiding hash collisions."""
    return blocks_df.repartitionById(len(blocks_df.inputFiles()) + 1, BLOCK)


def _with_block_offsets(
    blocks_df: DataFrame, sums: Mapping[str, Column]
) -> RunningTotals:
    """Add a column for each entry in `sums` with its total over all preceding blocks."""
    totals_df = blocks_df.groupBy(BLOCK).agg(
        *(F.sum(sums[name]).alias(name) for name in sums)
    )
    collected_rows = totals_df.collect()
    dtypes = dict(totals_df.dtypes)
    offset_cols, grand_totals = {}, {}
    for name in sums:
        totals = {row[BLOCK]: row[name] for row in collected_rows}
        ordered_totals = (
            totals.get(block) or 0 for block in range(max(totals, default=0) + 1)
        )
        with localcontext(prec=_DECIMAL_DIGITS):
            *offsets, grand_totals[name] = accumulate(ordered_totals, initial=0)
        offset_cols[name] = get(literal_array(offsets, dtypes[name]), BLOCK)
    return RunningTotals(blocks_df.withColumns(offset_cols), grand_totals)


def number_rows(
    df: DataFrame, order_by: Sequence[Column | str], output_col: str, start: int = 1
) -> DataFrame:
    """Assign consecutive row numbers by `order_by`, which should have no ties."""
    blocks_df = sort_into_blocks(df, order_by)
    row_number = col(POSITION) + start
    # Each block is written to separate files, so a single file needs no block offsets.
    if len(blocks_df.inputFiles()) > 1:
        blocks_df = _with_block_offsets(blocks_df, {output_col: lit(1)}).rows
        row_number = row_number + col(output_col)
    return blocks_df.withColumn(output_col, row_number).drop(BLOCK, POSITION)


def compute_running_totals(
    df: DataFrame, order_by: Sequence[Column | str], sums: Mapping[str, Column]
) -> RunningTotals:
    """Add an inclusive running total for each entry in `sums`, ordered by `order_by`."""
    offset_df, grand_totals = _with_block_offsets(sort_into_blocks(df, order_by), sums)
    running_window = (
        Window.partitionBy(BLOCK)
        .orderBy(POSITION)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    running_totals = {
        name: col(name) + coalesce(F.sum(value).over(running_window), lit(0))
        for name, value in sums.items()
    }
    totals_df = repartition_by_block(offset_df).withColumns(running_totals)
    return RunningTotals(totals_df.drop(BLOCK, POSITION), grand_totals)


def with_quantile_scores(
    df: DataFrame, measures: Mapping[str, Column], levels: int
) -> DataFrame:
    """Score every row from 1 to `levels` on each non-null measure; higher values score higher.

    The score is 1 + floor(levels * w / n), where w of the n rows are strictly lower. It needs only
    `levels` - 1 exact quantile cutoffs per measure, which avoids joining ranks back to the rows.
    """
    values = [value.cast("decimal(38,6)") for value in measures.values()]
    histogram_df = (
        df.select(posexplode(array(*values)).alias("measure", "value"))
        .groupBy("measure", "value")
        .count()
    )
    cumulative_df, grand_totals = compute_running_totals(
        histogram_df, ["measure", "value"], {"upto": col("count")}
    )
    row_count = grand_totals["upto"] // len(measures)
    cumulative_count = col("upto") - col("measure").cast("long") * row_count
    cutoff_exprs = (
        F.min(when(cumulative_count * levels >= level * row_count, col("value")))
        for level in range(1, levels)
    )
    cutoffs = dict(cumulative_df.groupBy("measure").agg(array(*cutoff_exprs)).collect())
    return df.withColumns(
        {
            name: sum(
                ((value > cutoff).cast("int") for cutoff in cutoffs.get(index, ())),
                lit(1),
            )
            for index, (name, value) in enumerate(zip(measures, values))
        }
    )
